import os

from pyspark.sql import functions as F

from postsift.llm import licenses

SCHEMA = "doc_id bigint, text string, licenses string, license int"
NOTICE = """Copyright (c) 2001 Someone. All rights reserved.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""


def test_rules_in_order_and_odd_rows(spark):
    texts = ["Intro text. Released under the MIT License.\nLicensed under CC BY-NC 4.0.", NOTICE + "3. Neither the name of X may be used to endorse or promote products.", NOTICE]
    texts += ["This work is licensed under the GNU General Public License, version 3.", "A license to drive is required.", None, "", "license " * 100_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    got = {r.doc_id: [x.license for x in r.licenses] for r in found}
    assert got == {0: ["MIT", "CC-BY-NC-4.0"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: ["GPL-3.0"], 4: [], 5: [], 6: [], 7: []}
    first = next(r for r in found if r.doc_id == 0).licenses[0]
    assert texts[0][first.start : first.end] == "Released under the MIT License."
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_notice_line_of_the_documents_is_named(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    line = r"(?m)^(This work is licensed|Licensed|Released) under .*\.$"
    lines = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.regexp_count("text", F.lit(line)).alias("n"))
    found = licenses.document_licenses(spark, root).select("doc_id", F.size("licenses").alias("found"))
    assert lines.join(found, "doc_id").where("n != found").count() == 0
    assert found.where("found > 0").count() > 100


def licences_of(spark, notices):
    found = licenses.find_licenses(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(notices)], SCHEMA)).collect()
    return {notices[r.doc_id]: [x.license for x in r.licenses] for r in found}


def test_short_notices_alone_in_a_text(spark):
    notices = {
        "Released under CC BY 4.0.": "CC-BY-4.0",
        "This data is released under CC0 1.0.": "CC0-1.0",
        "This text is dedicated to the public\ndomain.": "CC0-1.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the GNU General Public License v3.": "GPL-3.0",
    }
    assert licences_of(spark, list(notices)) == {t: [name] for t, name in notices.items()}


def test_common_licences(spark):
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n"
    notices = {
        gnu.format(""): ["GPL-3.0"],
        gnu.format("Affero "): ["AGPL-3.0"],
        " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.\n": ["LGPL-2.1"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Released under the BSD 2-Clause License": ["BSD-2-Clause"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Licensed under the GPLv3.": ["GPL-3.0"],
        "Released under the LGPL v2.1 or later.": ["LGPL-2.1"],
        "This work is licensed under a Creative\nCommons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;": ["MIT", "Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\n": ["GPL-2.0-only"],
        "Apache and Mozilla are foundations. They publish free software under a license.": [],
    }
    assert licences_of(spark, list(notices)) == notices


def test_notices_in_comments_and_readmes(spark):
    mit = """/*
 * Copyright (c) 2019 Someone
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files, to deal in the Software
 * without restriction, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in
 * all copies or substantial portions of the Software.
 */
int main() {}"""
    zlib = """This software is provided 'as-is', without any express or implied warranty.
Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
    notices = {
        mit: ["MIT"],
        mit.replace("/*", "#").replace(" */", "#").replace(" *", "#"): ["MIT"],
        zlib: ["Zlib"],
        "The code is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "License: MIT": ["MIT"],
        "# My tool\n\nLicense: Apache 2.0\n": ["Apache-2.0"],
        "License: BSD 3-Clause": ["BSD-3-Clause"],
        "Released under the MIT License or the Apache License 2.0.": ["MIT", "Apache-2.0"],
        "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)": ["BSL-1.0"],
        "This module is released under the Artistic License 2.0.": ["Artistic-2.0"],
        "Released under the PostgreSQL License.": ["PostgreSQL"],
        "Permission is granted to copy, distribute and/or modify this document\nunder the terms of the GNU Free Documentation License, Version 1.3\nor any later version published by the Free Software Foundation": ["GFDL-1.3"],
        "You need a license: ask the office. Fish and the driving license are not sold here.": [],
    }
    assert licences_of(spark, list(notices)) == notices


def test_notices_of_any_length_and_number_of_parts(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License."
    holders = ", ".join(f"Contributor {i}" for i in range(400))
    notices = {
        "Our tool is free software.\n" + "\n".join(w.capitalize() for w in gnu.split()[5:]): ["GPL-3.0"],
        "This work is licensed under the\nGNU\nGeneral\nPublic\nLicense\n,\n(\nVersion\n3\n)\nOr\nAny\nLater\nVersion": ["GPL-3.0"],
        "Licensed under\n" + "\n".join("The Terms Of The Mozilla Public License Version 2.0".split()): ["MPL-2.0"],
        f"The software by {holders} is released under the MIT License.": ["MIT"],
        # Too far apart to be one notice: another paragraph, or a licence of its own between.
        "GNU is free software.\n" + "Words.\n" * 12 + "\nReleased under the MIT License.": ["MIT"],
        "The GNU tools are old.\n" + "Words.\n" * 12 + "Released under the MIT License.\n" + "Words.\n" * 12 + "Licensed under the Apache License 2.0.": ["MIT", "Apache-2.0"],
    }
    assert licences_of(spark, list(notices)) == notices
