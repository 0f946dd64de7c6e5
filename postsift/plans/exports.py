"""Plain-text exports of the class corpora and the reports taken from them.

* ``export_flagged_text``: each original flagged post's cleaned text, one per line.
* ``export_archive_text``: per hour bucket, each original archive post as
  ``text,followers,friends,verified``.
* ``collect_flagged_text`` / ``export_line_count``: the complete flagged export
  merged into one file, and its line count.
* ``collect_verified_text`` / ``export_report``: the verified authors' texts of
  the complete archive export in one file, and the export's totals.

Texts are made single-line before export: characters U+0000..U+0020 are
trimmed from both ends and each run of line feeds, carriage returns and tabs
becomes one space. Only folders marked complete are read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.columns import record_is_verified, record_text
from postsift.operators import filters
from postsift.operators.projections import archive_record_line, flagged_text_line
from postsift.sources import buckets as bucket_io
from postsift.sources import lines as line_io
from postsift.sources import tables
from postsift.sources.workspace import fresh_dir

log = logging.getLogger("postsift")


def flagged_text_lines(posts: DataFrame, language: str = "tr") -> DataFrame:
    """Cleaned texts of original flagged posts in ``language``, all months, null texts dropped."""
    return flagged_text_line(posts.where(filters.flagged_original(language) & filters.has_text("tweet_text")))


def exported(archive: DataFrame, language: str = "tr"):
    """Archive posts that become export lines: original, in ``language``, every field set.

    A null short ``text`` drops the post even when its long text is set.
    """
    complete = filters.require_fields("text", "user.followers_count", "user.friends_count", "user.verified", "lang")
    return complete & filters.archive_original(archive, language)


def archive_text_lines(archive: DataFrame, language: str = "tr") -> DataFrame:
    """``day, hour, line`` of the archive posts :func:`exported` keeps."""
    return archive_record_line(archive.where(exported(archive, language)))


def export_flagged_text(posts: DataFrame, path: str, language: str = "tr") -> None:
    line_io.write_lines(flagged_text_lines(posts, language), path)


def export_archive_text(archive: DataFrame, path: str, language: str = "tr") -> None:
    """Write one text folder per hour bucket of ``archive``; every bucket is marked complete."""
    counts = bucket_io.bucket_summary(archive, exported(archive, language))
    line_io.write_lines(archive_text_lines(archive, language), path, buckets=sorted(counts), counts=counts)


def export_totals(spark: SparkSession, path: str) -> DataFrame:
    """Verified lines, all lines, complete hours and whole days of an archive export."""
    lines = line_io.read_complete_lines(spark, path, bucketed=True)
    line_counts = lines.agg(
        F.count_if(record_is_verified("line")).alias("verified_lines"), F.count(F.lit(1)).alias("lines")
    ).select(F.lit(1).alias("k"), "*")
    hours = line_io.complete_buckets(spark, path).agg(F.count(F.lit(1)).alias("hours")).select(F.lit(1).alias("k"), "*")
    # Two one-row aggregates placed side by side on a constant key.
    return line_counts.join(hours, "k").select(
        F.col("verified_lines").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("hours").cast("bigint"),
        F.floor(F.col("hours") / 24).cast("bigint").alias("days"),
    )


def verified_texts(spark: SparkSession, path: str) -> DataFrame:
    """Texts of the verified lines of the complete buckets of an archive export."""
    lines = line_io.read_complete_lines(spark, path, bucketed=True)
    return lines.where(record_is_verified("line")).select(record_text("line").alias("text"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def run_export_flagged_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "export_flagged_text")
    export_flagged_text(tables.flagged_posts(spark, root), out)
    return line_io.read_complete_lines(spark, out)


def run_export_line_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the flagged texts, then count the lines of the complete export (0 if incomplete)."""
    out = out or fresh_dir(spark, "export_line_count")
    export_flagged_text(tables.flagged_posts(spark, root), out)
    return line_io.read_complete_lines(spark, out).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def run_collect_flagged_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the flagged texts, merge the complete export into one file and return its lines."""
    out = out or fresh_dir(spark, "collect_flagged_text")
    export = f"{out}/export"
    merged = f"{out}/merged"
    export_flagged_text(tables.flagged_posts(spark, root), export)
    lines = line_io.read_complete_lines(spark, export)
    line_io.consolidate_lines(lines, merged)
    back = spark.read.schema(line_io.LINE_SCHEMA).text(merged).select(F.col("value").alias("line"))
    log.info("collect_flagged_text: %s lines", back.count())
    return back


def run_export_archive_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "export_archive_text")
    export_archive_text(tables.archive_posts(spark, root), out)
    return line_io.read_complete_lines(spark, out, bucketed=True).select("day", "hour", "line")


def run_export_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "export_report")
    export_archive_text(tables.archive_posts(spark, root), out)
    return export_totals(spark, out)


def run_collect_verified_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the archive, gather verified texts of complete buckets into one file, return them."""
    out = out or fresh_dir(spark, "collect_verified_text")
    export = f"{out}/export"
    merged = f"{out}/merged"
    export_archive_text(tables.archive_posts(spark, root), export)
    line_io.consolidate_lines(verified_texts(spark, export).select(F.col("text").alias("line")), merged)
    texts = spark.read.schema(line_io.LINE_SCHEMA).text(merged).select(F.col("value").alias("text"))
    # The manifest knows the lines of each hour, so the export isn't read again for the totals.
    hours = line_io.complete_buckets(spark, export).agg(F.count(F.lit(1)).alias("n"), F.sum("rows").alias("lines")).first()
    log.info(
        "collect_verified_text: %s verified lines of %s, %s hours, %s days",
        texts.count(), hours["lines"] or 0, hours["n"], hours["n"] // 24,
    )
    return texts


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

# Java-style trim (U+0000..U+0020 at both ends), then LF/CR/tab runs to one space.
_SINGLE_LINE = r"""regexp_replace(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\n\r\t]+', ' ', 'g')"""

FLAGGED_TEXT_LINES_SQL = f"""
SELECT {_SINGLE_LINE.format(c='tweet_text')} AS line
FROM flagged_posts
WHERE tweet_language = 'tr' AND is_retweet = 'false' AND tweet_text IS NOT NULL
"""

FLAGGED_LINE_COUNT_SQL = """
SELECT count(*) AS lines FROM flagged_posts
WHERE tweet_language = 'tr' AND is_retweet = 'false' AND tweet_text IS NOT NULL
"""

_ARCHIVE_LINE_WHERE = """
WHERE text IS NOT NULL AND "user".followers_count IS NOT NULL AND "user".friends_count IS NOT NULL
  AND "user".verified IS NOT NULL AND lang = 'tr' AND retweeted_status IS NULL
"""

ARCHIVE_TEXT_LINES_SQL = f"""
SELECT day, hour,
       {_SINGLE_LINE.format(c='coalesce(extended_tweet.full_text, text)')}
         || ',' || CAST("user".followers_count AS VARCHAR)
         || ',' || CAST("user".friends_count AS VARCHAR)
         || ',' || CASE WHEN "user".verified THEN 'true' ELSE 'false' END AS line
FROM archive_posts
{_ARCHIVE_LINE_WHERE}
"""

VERIFIED_TEXTS_SQL = f"""
SELECT {_SINGLE_LINE.format(c='coalesce(extended_tweet.full_text, text)')} AS text
FROM archive_posts
{_ARCHIVE_LINE_WHERE}  AND "user".verified
"""

EXPORT_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE "user".verified) AS verified_lines,
       count(*) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT day, hour FROM archive_posts)) AS hours,
       (SELECT count(*) FROM (SELECT DISTINCT day, hour FROM archive_posts)) // 24 AS days
FROM archive_posts
{_ARCHIVE_LINE_WHERE}
"""
