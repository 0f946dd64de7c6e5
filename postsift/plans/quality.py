"""Data-quality jobs over the collected archive: repeated lines and re-sent posts.

The collector sometimes writes a line twice in the same hour, and sometimes
receives a post again in a later hour with the same id and content. Corpora
built straight from the archive keep both; these jobs size the effect and
give a deduplicated view.

* ``archive_repeat_report``: per hour bucket, lines, posts, lines that repeat
  an earlier identical line of the same hour, and posts whose id was already
  collected in an earlier hour.
* ``dedupe_archive_posts``: one row per post id, the copy collected first.
* ``apply_delete_notices``: the archive without posts whose deletion the
  service announced, and without reposts that carry their text.

Both are aggregations keyed by content hash or post id; partial aggregation
folds a hot key (a post repeated very often) before any shuffle, and nothing
is joined back to the full archive.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift import schemas
from postsift.sources import tables
from postsift.sources.workspace import fresh_dir

log = logging.getLogger("postsift")

# The fields that make two archive lines identical: the whole line as
# received, which excludes only the collector's own receive time.
LINE_FIELDS = [f.name for f in schemas.POST_FIELDS] + ["delete", schemas.CORRUPT_RECORD]


def line_hash() -> F.Column:
    return F.xxhash64(*[F.col(c) for c in LINE_FIELDS])


def archive_repeat_report(archive: DataFrame) -> DataFrame:
    """``day, hour, lines, posts, repeated_lines, resent_posts`` per hour bucket with lines."""
    keyed = archive.select("day", "hour", "id", line_hash().alias("_line"))
    distinct_lines = keyed.groupBy("day", "hour", "_line").agg(F.count(F.lit(1)).alias("_n"))
    repeats = distinct_lines.groupBy("day", "hour").agg(
        F.sum("_n").alias("lines"), F.sum(F.col("_n") - 1).alias("repeated_lines")
    )
    # Posts per (id, bucket) first, so a post sent many times is one row per
    # bucket it reached; the first bucket of each id is then a window over
    # those few rows, with no join back to the full archive.
    per_bucket = keyed.where(F.col("id").isNotNull()).groupBy("id", "day", "hour").agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.concat("day", "hour")
    first = F.min(bucket).over(Window.partitionBy("id"))
    resent = (
        per_bucket.withColumn("_later", bucket > first)
        .groupBy("day", "hour")
        .agg(F.sum("_n").alias("posts"), F.sum(F.when(F.col("_later"), F.col("_n")).otherwise(0)).alias("resent_posts"))
    )
    return repeats.join(resent, ["day", "hour"], "left").select(
        "day",
        "hour",
        F.col("lines").cast("bigint"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.col("repeated_lines").cast("bigint"),
        F.coalesce("resent_posts", F.lit(0)).cast("bigint").alias("resent_posts"),
    )


def dedupe_posts(archive: DataFrame) -> DataFrame:
    """One row per post id: the copy with the smallest ``(collected_at, day, hour, ...)``.

    ``min`` over a struct led by the receive time picks the first collected
    copy, and among copies received at the same instant the smallest by the
    remaining fields, so the choice does not depend on partitioning.
    """
    posts = archive.where(F.col("id").isNotNull())
    order = ["collected_at", "day", "hour"] + [c for c in schemas.ARCHIVE_POST_COLUMNS if c not in ("collected_at", "day", "hour")]
    first = posts.groupBy("id").agg(F.min(F.struct(*order)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in schemas.ARCHIVE_POST_COLUMNS])


def without_deleted(archive: DataFrame) -> DataFrame:
    """Posts of the archive whose id, and whose reposted id, no delete notice names.

    A notice counts wherever it was collected, before or after the post.
    """
    deleted = archive.select(F.col("delete.status.id").alias("_deleted")).where(F.col("_deleted").isNotNull()).distinct()
    # An original post is looked up by its own id again, so that no null key gathers in one task.
    reposted = F.coalesce(F.col("retweeted_status.id"), F.col("id"))
    return (
        archive.where(F.col("id").isNotNull())
        .join(deleted, F.col("id") == F.col("_deleted"), "left_anti")
        .join(deleted, reposted == F.col("_deleted"), "left_anti")
        .select(*schemas.ARCHIVE_POST_COLUMNS)
    )


def apply_delete_notices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the archive's posts without deleted ones as Parquet and return them as read back."""
    out = out or fresh_dir(spark, "apply_delete_notices")
    archive = tables.archive_posts(spark, root)
    without_deleted(archive).write.mode("errorifexists").parquet(out)
    back = spark.read.parquet(out)
    log.info("apply_delete_notices: read %s rows, kept %s", archive.count(), back.count())
    return back


def archive_repeat_report_table(spark: SparkSession, root: str) -> DataFrame:
    return archive_repeat_report(tables.archive_posts(spark, root))


def dedupe_archive_posts(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_posts(tables.archive_posts(spark, root))


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

ARCHIVE_REPEAT_REPORT_SQL = """
WITH lines AS (
  SELECT day, hour, id,
         hash(id, id_str, created_at, timestamp_ms, text, truncated, lang, source, in_reply_to_status_id,
              in_reply_to_user_id, quoted_status_id, "user", extended_tweet, retweeted_status, entities,
              "delete", _corrupt_record) AS h
  FROM archive_posts
),
rep AS (SELECT day, hour, count(*) AS lines, count(*) - count(DISTINCT h) AS repeated_lines FROM lines GROUP BY 1, 2),
firsts AS (SELECT id, min(day || hour) AS first FROM lines WHERE id IS NOT NULL GROUP BY id),
res AS (SELECT l.day, l.hour, count(*) AS posts, count(*) FILTER (WHERE l.day || l.hour > f.first) AS resent_posts
        FROM lines l JOIN firsts f USING (id) GROUP BY 1, 2)
SELECT rep.day, rep.hour, rep.lines, coalesce(res.posts, 0) AS posts, rep.repeated_lines,
       coalesce(res.resent_posts, 0) AS resent_posts
FROM rep LEFT JOIN res USING (day, hour)
"""

UNDELETED_POSTS_SQL = """
WITH deleted AS (SELECT DISTINCT "delete".status.id AS id FROM archive_posts WHERE "delete".status.id IS NOT NULL)
SELECT id, id_str, created_at, timestamp_ms, text, truncated, lang, source,
       in_reply_to_status_id, in_reply_to_user_id, quoted_status_id,
       "user", extended_tweet, retweeted_status, entities, day, hour,
       collected_at AT TIME ZONE 'UTC' AS collected_at
FROM archive_posts
WHERE id IS NOT NULL AND id NOT IN (FROM deleted)
  AND (retweeted_status.id IS NULL OR retweeted_status.id NOT IN (FROM deleted))
"""
