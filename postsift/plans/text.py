"""Text normalisation jobs over post texts.

Each job maps ``tweet_text`` of every flagged post to a cleaned ``text``
(null stays null), keeping ``tweetid``: white-space collapsing, Unicode
normalisation, combining-mark removal, Turkish case folding, and the full
normalisation that chains the four. ``normalize_training_corpus`` applies the
full normalisation to every labelled candidate of both classes and keeps the
raw text of a row whose normalisation fails, flagging it.

White-space collapsing and mark removal are JVM regular expressions. The other
Unicode steps run in Arrow-batched Python UDFs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.columns import collapse_whitespace
from postsift.functions.unicode import fold_case, normalize_text_struct, strip_combining, unicode_normalize
from postsift.plans import training
from postsift.sources import tables
from postsift.sources.workspace import fresh_dir

log = logging.getLogger("postsift")

def transform_texts(posts: DataFrame, fn) -> DataFrame:
    return posts.select("tweetid", fn(F.col("tweet_text")).alias("text"))


def collapse_whitespace_texts(spark: SparkSession, root: str) -> DataFrame:
    return transform_texts(tables.flagged_posts(spark, root), collapse_whitespace)


def unicode_normalize_texts(spark: SparkSession, root: str, form: str = "NFKC") -> DataFrame:
    return transform_texts(tables.flagged_posts(spark, root), lambda c: unicode_normalize(c, form))


def strip_combining_texts(spark: SparkSession, root: str) -> DataFrame:
    return transform_texts(tables.flagged_posts(spark, root), strip_combining)


def fold_case_texts(spark: SparkSession, root: str, turkish: bool = True) -> DataFrame:
    return transform_texts(tables.flagged_posts(spark, root), lambda c: fold_case(c, turkish))


def normalize_texts(spark: SparkSession, root: str) -> DataFrame:
    return transform_texts(tables.flagged_posts(spark, root), lambda c: normalize_text_struct(c)["text"])


def normalize_candidates(candidates: DataFrame) -> DataFrame:
    """``label, tweet, normalized, failed`` for labelled candidates (``tweet``, ``label``)."""
    norm = normalize_text_struct("tweet")
    return candidates.select("label", "tweet", norm.alias("n")).select(
        "label", "tweet", F.col("n.text").alias("normalized"), F.col("n.failed").alias("failed")
    )


def normalize_training_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every candidate text of both classes with its normalised form, before balancing.

    The table under ``out`` also flags the rows that failed; their number is logged.
    """
    out = out or fresh_dir(spark, "normalize_training_corpus")
    normalize_candidates(training.candidates(spark, root)).write.mode("errorifexists").parquet(out)
    rows = spark.read.parquet(out)
    log.info("normalize_training_corpus: %d rows failed and keep their raw text", rows.where("failed").count())
    return rows.select("label", "tweet", "normalized")


def distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that set the flagged corpus apart from the verified one, by their odds ratio.

    A word counts once per text. Half a text is added to each count, so the
    ratio stays finite for words that only one class uses.
    """
    texts = normalize_candidates(training.candidates(spark, root)).select("label", "normalized")
    sizes = training.candidates(spark, root).agg(F.count_if(F.col("label") == 1).alias("A"), F.count_if(F.col("label") == 0).alias("B"))
    words = texts.select("label", F.explode(F.array_distinct(F.split("normalized", " "))).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("flagged_texts"), F.count_if(F.col("label") == 0).alias("verified_texts")
    )
    odds = lambda with_word, texts: (with_word + 0.5) / (texts - with_word + 0.5)
    ratio = odds(F.col("flagged_texts"), F.col("A")) / odds(F.col("verified_texts"), F.col("B"))
    # ``sizes`` is a single row.
    return counts.join(F.broadcast(sizes)).select("word", "flagged_texts", "verified_texts", ratio.alias("odds_ratio"))


# --------------------------------------------------------------------------
# The same result in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

# Unicode White_Space plus U+001C..U+001F, collapsed to one space, ends stripped.
COLLAPSED_WHITESPACE_SQL = r"""
SELECT tweetid,
       regexp_replace(
         regexp_replace(tweet_text,
           '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g'),
         '^ | $', '', 'g') AS text
FROM flagged_posts
"""
