import hashlib
import os
import re
import time

from pyspark.sql import functions as F

from postsift.llm import disclosure

SCHEMA = "doc_id bigint, text string, _terms string, term int, kind string"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]


def base(rows):
    return {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r._spans if s.kind != "term"] for r in rows}


def test_forms_match_plain_search(spark):
    # All addresses and numbers here are made up for the test.
    texts = [None, "", "é😀 a.b@mail.example.com_x@y.com, x@a.b@c.de 1.2.3.4.5.6.7.8 300.1.1.1 001.0.0.255", "@a.b a@b a@b. q%+@w-.e-"]
    texts += ["4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "+1 (377) 555-0271. +4 9+49 170 1234567) +1-----2", "1" * 30_000, "9.9.9." * 3000 + "9"]
    texts += ["😀" * 50 + "0000 0000 0000 0000 0000", "00000000000000000000256.1.1.1 99999999999999999.1.2.3"]
    want = {i: plain(t) for i, t in enumerate(texts)}
    # The plain search would take minutes for such a long word, which holds no match.
    texts.append("x" * 300_000 + " a@b.cd " + "5" * 5 + "\n+12345678901")
    want[len(texts) - 1] = ["email:300001:300007", "phone:300014:300026"]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    assert base(disclosure.find(docs).collect()) == want


def test_terms_that_reveal_and_redaction(spark):
    # The person and address are made up for the test.
    rows = [(i, f"a note{'abcdefgh'[i]} by Zorblatt at zb@mail.example.com for the {w}", "x", 1, None) for i, w in enumerate(["day", "week", "month", "year"])]
    rows += [(10 + i, f"the day number {i} by itself at home for the dog", "x", 1, None) for i in range(20)]
    rows += [(50, "Only ZORBLATT wrote this.", "x", 1, None), (50, "Only ZORBLATT wrote this.", "x", 1, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    got = [(r.doc_id, r.text) for r in clean.collect()]
    assert got.count((50, "Only <term> wrote this.")) == 2 and (None, None) in got
    assert (1, "a noteb by <term> at <email> for the week") in got and (10, rows[4][1]) in got


def test_terms_far_from_an_address_in_footers_and_at_the_edge(spark):
    # The people and addresses are made up for the test.
    footer = "Kind regards from the office of Quibbleton, who reads all of his letters himself, at qb@mail.example.com or by post, every day of the week, all year round"
    topics = ["rain", "snow", "wind", "hail"]
    texts = [f"The {w} was heavy. {footer}" for w in topics]
    texts += [f"Vandersnoot saw the {w}. {'It was a long day and all was well. ' * 5}Write to vs@mail.example.com" for w in topics]
    texts += ["Zorblatt zb@mail.example.com", "Zorblatt zb@mail.example.com again", "zb@mail.example.com Zorblatt"]
    texts += ["Quibbleton, Vandersnoot and Zorblatt met."]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    clean = [r.text for r in disclosure.sanitise(docs).orderBy("doc_id").collect()]
    assert not [t for t in clean if "Quibbleton" in t or "Vandersnoot" in t or "Zorblatt" in t]
    assert clean[8] == "<term> <email>"


def test_names_with_dotted_capitals_and_short_ones(spark):
    # The people and addresses are made up for the test.
    texts = [f"{w} İnözü wrote from zb@mail.example.com about Zorblatt" for w in ("Today", "Once", "Later", "Then")]
    texts += [f"{w} Xq called +49 170 1234567" for w in ("Today", "Once", "Later", "Then")]
    texts += [f"{w} about nothing wrote from called number {i}" for i, w in enumerate(["Today", "Once", "Later", "Then"] * 5)]
    texts += ["Met İnözü and XQ."]
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    clean = [r.text for r in disclosure.sanitise(docs).orderBy("doc_id").collect()]
    assert clean[0] == "Today <term> wrote from <email> about <term>" and clean[4] == "Today <term> called <phone>"
    assert clean[-1] == "Met <term> and <term>." and clean[8] == texts[8]


def test_very_many_findings(spark):
    # The address is made up for the test.
    n = 100_000
    text = "é a@b.cd 1.2.3.4," * (n // 2) + " end"
    docs = spark.createDataFrame([(1, text, "x", 1, None)], SCHEMA)
    want = plain(text)
    began = time.monotonic()
    assert base(disclosure.find(docs).collect())[1] == want
    assert disclosure.sanitise(docs).first().text == "é <email> <ip>," * (n // 2) + " end"
    assert time.monotonic() - began < 120


def test_empty_table(spark):
    assert disclosure.find(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table_matches_plain_search(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    for r in disclosure.document_findings(spark, root).collect():
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)
