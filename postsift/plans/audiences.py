"""Who is in the archive: posts and authors by language, status and day, and active authors.

* ``archive_breakdown``: different posts and authors by language, verified
  flag and day, with every subtotal.
* ``save_hours``, ``active_authors``, ``authors_between``: one small summary of
  the authors of each hour, saved once, from which the authors of any period of
  whole hours are estimated without reading the archive again.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.sources import buckets as bucket_io
from postsift.sources import tables
from postsift.sources.workspace import fresh_dir

log = logging.getLogger("postsift")

LEVELS = {"lang": "all_langs", "verified": "all_verified", "day": "all_days"}

#: Base-2 logarithm of a summary's registers: a standard error of 0.4 %, and next to none below 6,000 authors.
SUMMARY_SIZE = 16


def _counted_once(rows: DataFrame, key: str, counted: str) -> DataFrame:
    """Different values of ``key`` for each combination of the columns in ``LEVELS`` and each subtotal.

    The combinations of a key are gathered first, which is the only shuffle of
    all rows. Each subtotal then counts a key once for what is left of them,
    and is summed before anything is sent on.
    """
    combination = F.struct(*LEVELS)
    by_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(combination).alias("found"))

    def level(totals: tuple[bool, ...]):
        def keep(x):
            values = [F.lit(None).cast(rows.schema[c].dataType) if total else x[c] for c, total in zip(LEVELS, totals)]
            return F.struct(*(v.alias(c) for c, v in zip(LEVELS, values)), *(F.lit(t).alias(f) for f, t in zip(LEVELS.values(), totals)))

        return F.array_distinct(F.transform("found", keep))

    levels = F.flatten(F.array(*(level(t) for t in product((False, True), repeat=len(LEVELS)))))
    return by_key.select(F.explode(levels).alias("at")).select("at.*").groupBy(*LEVELS, *LEVELS.values()).agg(F.count(F.lit(1)).alias(counted))


def breakdown(archive: DataFrame) -> DataFrame:
    """``lang, verified, day``, a flag for each that is true in its subtotals, ``posts`` and ``authors``.

    A subtotal's column is null, and so is that of rows whose value is null; only
    the flags tell them apart. Posts and authors count once at every level.
    """
    lines = archive.where(F.col("id").isNotNull()).select(
        "id", F.col("user.id").alias("user_id"), "lang", F.col("user.verified").alias("verified"), "day"
    )
    posts, authors = _counted_once(lines, "id", "posts"), _counted_once(lines, "user_id", "authors")
    both = posts.unionByName(authors, allowMissingColumns=True)
    return both.groupBy(*LEVELS, *LEVELS.values()).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("posts", "authors")))


def archive_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return breakdown(tables.archive_posts(spark, root))


def save_hours(archive: DataFrame, path: str, buckets: list[tuple[str, str]] | None = None) -> None:
    """Add a summary of the authors of each collection hour of ``archive`` to the table at ``path``.

    With ``buckets`` only these ``(day, hour)`` pairs are read. An hour saved
    again replaces its older summary.
    """
    lines = archive.where(bucket_io.bucket_condition(buckets)) if buckets is not None else archive
    lines = lines.where(F.col("id").isNotNull() & F.col("user.id").isNotNull())
    hour = F.floor(F.unix_seconds("collected_at") / 3600)
    saved = F.lit(datetime.now(timezone.utc).timestamp())
    summaries = lines.groupBy(hour.alias("hour")).agg(F.hll_sketch_agg("user.id", F.lit(SUMMARY_SIZE)).alias("authors"))
    summaries.withColumn("saved", saved).write.mode("append").parquet(path)


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """``hour`` (hours since 1970, UTC) and ``authors``, the newest summary of each hour."""
    return spark.read.parquet(path).groupBy("hour").agg(F.max_by("authors", "saved").alias("authors"))


def authors_between(spark: SparkSession, path: str, start: datetime, end: datetime) -> float:
    """Different authors from the hour of ``start`` up to that of ``end``, which is left out."""
    first, last = (int(t.replace(tzinfo=t.tzinfo or timezone.utc).timestamp()) // 3600 for t in (start, end))
    chosen = read_hours(spark, path).where((F.col("hour") >= first) & (F.col("hour") < last))
    return float(chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0))).first()[0])


def active_authors(spark: SparkSession, path: str) -> DataFrame:
    """``date, authors_day, authors_week, authors_month`` of each UTC date with authors, from saved summaries.

    A week is the date and the 6 days before, a month the date and the 29 before.
    """
    periods = {"authors_day": 1, "authors_week": 7, "authors_month": 30}
    days = read_hours(spark, path).groupBy(F.floor(F.col("hour") / 24).alias("day")).agg(F.hll_union_agg("authors").alias("authors"))
    # A day's summary counts towards every date whose month it lies in.
    reached = days.select(F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1))).alias("back"), "day", "authors")
    reached = reached.withColumn("date", F.col("day") + F.col("back"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("authors")))).cast("double").alias(name)
        for name, n in periods.items()
    ]
    found = reached.groupBy("date").agg(F.min("back").alias("nearest"), *counts).where("nearest = 0")
    return found.select(F.date_from_unix_date(F.col("date").cast("int")).alias("date"), *periods)


def run_active_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the hourly summaries of the archive in ``root`` and count active authors from them alone."""
    out = out or fresh_dir(spark, "active_authors")
    save_hours(tables.archive_posts(spark, root), out)
    return active_authors(spark, out)


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

ARCHIVE_BREAKDOWN_SQL = """
SELECT lang, "user".verified AS verified, day,
       grouping(lang) = 1 AS all_langs, grouping("user".verified) = 1 AS all_verified, grouping(day) = 1 AS all_days,
       count(DISTINCT id) AS posts, count(DISTINCT "user".id) AS authors
FROM archive_posts WHERE id IS NOT NULL
GROUP BY CUBE (lang, "user".verified, day)
HAVING count(*) > 0
"""
