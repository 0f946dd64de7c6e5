"""Unicode normalisation and case folding, which Spark has no built-in for.

Each function is an Arrow-batched ``pandas_udf``: Spark ships column batches
to a Python worker, the per-row work is one call into ``unicodedata`` or
``str.casefold``, and the result returns as a batch. The Turkish dotted and
dotless I mapping runs JVM-side with ``translate`` before the fold.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.functions.columns import col_of, collapse_whitespace

FORMS = ("NFC", "NFKC", "NFD", "NFKD")

# Turkish capital I (U+0049) lower-cases to dotless ı (U+0131), and capital
# dotted İ (U+0130) to plain i (U+0069).
TURKISH_UPPER = "Iİ"
TURKISH_LOWER = "ıi"


def _check_form(form: str) -> str:
    if form not in FORMS:
        raise ValueError(f"form must be one of {FORMS}, not {form!r}")
    return form


def _map(values: pd.Series, fn) -> pd.Series:
    return values.map(lambda v: None if v is None else fn(v))


def _normalizer(form: str):
    @F.pandas_udf(T.StringType())
    def normalize(values: pd.Series) -> pd.Series:
        return _map(values, lambda v: unicodedata.normalize(form, v))

    return normalize


def _casefolder():
    @F.pandas_udf(T.StringType())
    def casefold(values: pd.Series) -> pd.Series:
        return _map(values, str.casefold)

    return casefold


@cache
def _mark_ranges() -> list[tuple[int, int]]:
    """First and last of each run of code points whose canonical combining class is not 0."""
    marks = [i for i in range(sys.maxunicode + 1) if unicodedata.combining(chr(i))]
    starts = [i for i in marks if not unicodedata.combining(chr(i - 1))]
    ends = [i for i in marks if not unicodedata.combining(chr(i + 1))]
    return list(zip(starts, ends))


def unicode_normalize(c: Column | str, form: str = "NFKC") -> Column:
    """The text in Unicode normalisation form NFC, NFKC, NFD or NFKD."""
    return _normalizer(_check_form(form))(col_of(c))


def strip_combining(c: Column | str) -> Column:
    """Delete every code point whose canonical combining class is not 0."""
    marks = "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in _mark_ranges())
    return F.regexp_replace(col_of(c), f"[{marks}]+", "")


def fold_case(c: Column | str, turkish: bool = True) -> Column:
    """Full Unicode case folding, after the Turkish I mapping when ``turkish``."""
    c = col_of(c)
    if turkish:
        c = F.translate(c, TURKISH_UPPER, TURKISH_LOWER)
    return _casefolder()(c)


def _normalize_one(text: str, form: str, lower: bool, turkish: bool, marks: re.Pattern | None, sentence_fn) -> str:
    out = unicodedata.normalize(form, text)
    if marks:
        out = marks.sub("", out)
    if sentence_fn is not None:
        out = sentence_fn(out)
    if lower:
        if turkish:
            out = out.replace("I", "ı").replace("İ", "i")
        out = out.casefold()
    return out


def _text_normalizer(form: str, lower: bool, turkish: bool, strip_marks: bool, sentence_factory):
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("failed", T.BooleanType())])
    marks = re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in _mark_ranges()) + "]+") if strip_marks else None

    @F.pandas_udf(schema)
    def normalize(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sentence_fn = sentence_factory() if sentence_factory is not None else None
        for values in batches:
            texts, failed = [], []
            for v in values:
                try:
                    texts.append(None if v is None else _normalize_one(v, form, lower, turkish, marks, sentence_fn))
                    failed.append(False)
                except Exception:
                    texts.append(None)
                    failed.append(True)
            yield pd.DataFrame({"text": pd.Series(texts, dtype=object), "failed": failed})

    return normalize


def normalize_text_struct(
    c: Column | str,
    collapse: bool = True,
    form: str = "NFKC",
    lower: bool = True,
    turkish: bool = True,
    strip_marks: bool = True,
    sentence_factory=None,
) -> Column:
    """Normalise a text and say whether it failed, as ``struct<text, failed>``.

    Steps, in order: white space collapsed (JVM-side), Unicode form, combining
    marks removed, an optional per-text spelling step, then Turkish I mapping
    and full case folding. ``sentence_factory`` returns a ``str -> str``
    function; it is called once per task, so heavy normalisers load only once
    there. A row whose normalisation raises keeps its input text, white space
    included, and is flagged ``failed``. Under NFD or NFKD, ``İ`` loses its dot
    before the Turkish mapping and ends as ``ı``.
    """
    raw = col_of(c)
    source = collapse_whitespace(raw) if collapse else raw
    done = _text_normalizer(_check_form(form), lower, turkish, strip_marks, sentence_factory)(source)
    return F.struct(F.when(done["failed"], raw).otherwise(done["text"]).alias("text"), done["failed"].alias("failed"))


def normalize_text(c: Column | str, **options) -> Column:
    """Full normalisation of a text; see :func:`normalize_text_struct` for the steps."""
    return normalize_text_struct(c, **options)["text"]
