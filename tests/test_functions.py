"""Scalar functions: edge rows and properties against Python's own string functions."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsift.functions import columns as C
from postsift.functions import unicode as U


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_month_bucket(spark):
    values = ["2019-03-07", "2019-03-07 10:00", "2019-03-07-", "a-b-c", "2019-03-", "1-2-3-4", None, "n/a", "", "2019/03/07", "-03-07", "---"]
    assert one_column(spark, values, C.month_bucket) == [
        "2019-03", "2019-03", "2019-03", "a-b", "unknown", "unknown", "null", "unknown", "unknown", "unknown", "-03", "unknown",
    ]
    assert one_column(spark, [None, "2019-03-"], lambda c: C.month_bucket(c, None))[:2] == ["unknown", "unknown"]


def test_single_line(spark):
    values = ["\t a\r\n\tb  c \n", "a \n b", "\x00x\x1f", "", None, "a b "]
    assert one_column(spark, values, C.single_line) == ["a b  c", "a   b", "x", "", None, "a b"]


def test_collapse_whitespace(spark):
    values = [" a \n b\u0085", "a​b", "  ", None, "x\x1cy", "　z　"]
    assert one_column(spark, values, C.collapse_whitespace) == ["a b", "a​b", "", None, "x y", "z"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab İIıiß\t\n  \u0085​\x1ççŞ")), max_size=12), min_size=1, max_size=8))
def test_collapse_whitespace_matches_python(spark, texts):
    assert one_column(spark, texts, C.collapse_whitespace) == [" ".join(t.split()) for t in texts]


def test_to_count(spark):
    assert one_column(spark, ["12", "", None, "x1", " 7"], C.to_count)[:4] == [12, None, None, None]


def test_record_fields(spark):
    lines = ["b, uzun,10,20,true", "a,10,20,false", "x\u0085y,1,2,true", "no fields"]
    assert one_column(spark, lines, C.record_text) == ["b, uzun", "a", "x\u0085y", ""]
    assert one_column(spark, lines, C.record_is_verified) == [True, False, True, False]


def test_render_record(spark):
    df = spark.createDataFrame([("a", 10, 20, True), ("b", 1, 2, False)], "t string, f long, g long, v boolean")
    assert [r[0] for r in df.select(C.render_record("t", "f", "g", "v")).collect()] == ["a,10,20,true", "b,1,2,false"]


NORMALIZE_CASES = [
    ("  ISPARTA   İzmir ", "ısparta izmir"),
    ("ÇİĞ Straße", "çiğ strasse"),
    ("ç q́", "ç q"),
    ("ﬁ ❤️", "fi ❤️"),
]


def test_normalize_text_examples(spark):
    got = one_column(spark, [a for a, _ in NORMALIZE_CASES] + [None], U.normalize_text)
    assert got == [b for _, b in NORMALIZE_CASES] + [None]


def test_normalize_nfkd_drops_dot_before_turkish_mapping(spark):
    assert one_column(spark, ["İzmir çay"], lambda c: U.normalize_text(c, form="NFKD")) == ["ızmir cay"]


def test_unicode_forms(spark):
    text = "ﬁ ＡＢＣ ç"
    for form in U.FORMS:
        assert one_column(spark, [text], lambda c: U.unicode_normalize(c, form)) == [unicodedata.normalize(form, text)]
    with pytest.raises(ValueError):
        U.unicode_normalize("s", "NFX")


def test_strip_combining(spark):
    assert one_column(spark, ["ç ç ş İ ❤️", None], U.strip_combining) == ["c ç ş İ ❤️", None]


def test_fold_case(spark):
    assert one_column(spark, ["ISPARTA İzmir Straße Ç"], U.fold_case) == ["ısparta izmir strasse ç"]
    assert one_column(spark, ["ISPARTA"], lambda c: U.fold_case(c, turkish=False)) == ["isparta"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aIİıiSßΣς ﬁＡḉ̧ ")), max_size=10), min_size=1, max_size=6))
def test_fold_case_properties(spark, texts):
    once = one_column(spark, texts, U.fold_case)
    assert once == [t.replace("I", "ı").replace("İ", "i").casefold() for t in texts]
    assert all("I" not in t and "İ" not in t for t in once)
    assert one_column(spark, once, U.fold_case) == once


def test_normalize_failure_keeps_raw_text(spark):
    def broken():
        def fn(text):
            if "boom" in text:
                raise ValueError("cannot normalise")
            return text

        return fn

    df = spark.createDataFrame([("Fine  text",), (" boom  Boom\n",), (None,)], "t string")
    out = df.select(U.normalize_text_struct("t", sentence_factory=broken).alias("n")).collect()
    assert [(r.n.text, r.n.failed) for r in out] == [("fine text", False), (" boom  Boom\n", True), (None, False)]


def java_month(s):
    """Month label by the split rule: split on '-', drop trailing empty pieces, three pieces needed."""
    if s is None:
        return "null"
    parts = s.split("-")
    while parts and parts[-1] == "":
        parts.pop()
    return f"{parts[0]}-{parts[1]}" if len(parts) == 3 else "unknown"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123-/ an\n")), max_size=12)), min_size=1, max_size=10))
def test_month_bucket_matches_split_rule(spark, values):
    assert one_column(spark, values, C.month_bucket) == [java_month(v) for v in values]
