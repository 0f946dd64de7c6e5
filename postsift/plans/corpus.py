"""Corpus preparation: the shrink job and the two class extracts.

* ``shrink_archive`` keeps original posts in one language from the hourly
  archive, every field and the hour bucket intact.
* ``extract_verified`` builds the negative class: original posts by verified
  authors, flattened to the six canonical columns.
* ``extract_flagged`` builds the positive class: the flagged network's
  original posts in one month, in the same six columns.

The DataFrame functions are pure plans; the ``run_*`` functions read the
tables from a folder, write the job's files and return the result as read
back, logging how many rows were read and kept.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift import schemas
from postsift.operators import filters
from postsift.operators.projections import canonical_from_flat, canonical_from_nested
from postsift.sources import buckets as bucket_io
from postsift.sources import tables
from postsift.sources.csv import escape_markers, read_corpus_csv, write_quoted_csv
from postsift.sources.workspace import fresh_dir

log = logging.getLogger("postsift")

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("user_profile_description", T.StringType()),
        T.StructField("follower_count", T.LongType()),
        T.StructField("following_count", T.LongType()),
        T.StructField("account_creation_date", T.StringType()),
        T.StructField("tweet_text", T.StringType()),
        T.StructField("tweet_time", T.StringType()),
    ]
)


# --------------------------------------------------------------------------
# Plans
# --------------------------------------------------------------------------


def flagged_condition(language: str = "tr", period: str | None = "2020-01"):
    cond = filters.flagged_original(language)
    if period is not None:
        cond = cond & filters.in_period("tweet_time", period)
    return cond


def extract_flagged(posts: DataFrame, language: str = "tr", period: str = "2020-01") -> DataFrame:
    """Original flagged posts in ``language`` whose time contains ``period``, six columns."""
    return canonical_from_flat(posts.where(flagged_condition(language, period)))


def verified_condition(archive: DataFrame, language: str = "tr"):
    return filters.archive_original(archive, language) & filters.is_verified("user.verified")


def extract_verified(archive: DataFrame, language: str = "tr") -> DataFrame:
    """Original archive posts in ``language`` by verified authors, six columns."""
    return canonical_from_nested(archive.where(verified_condition(archive, language)))


def shrink_archive(archive: DataFrame, language: str = "tr") -> DataFrame:
    """Original archive posts in ``language``, every column unchanged."""
    return archive.where(filters.archive_original(archive, language))


def canonical_corpus(posts: DataFrame, archive: DataFrame, language: str = "tr", period: str = "2020-01") -> DataFrame:
    """Both class corpora in the six canonical columns, tagged by ``source``; a bag union."""
    flagged = extract_flagged(posts, language, period).withColumn("source", F.lit("flagged"))
    verified = extract_verified(archive, language).withColumn("source", F.lit("verified"))
    return flagged.unionByName(verified)


def extract_flagged_by_month(posts: DataFrame, language: str = "tr") -> DataFrame:
    """The positive-class extract for every month at once, with its ``period``.

    The period of a post is the first seven characters of its time, so each
    period's rows equal :func:`extract_flagged` run for that period on the
    posts whose time starts with it.
    """
    kept = posts.where(flagged_condition(language, None) & F.col("tweet_time").isNotNull())
    six = canonical_from_flat(kept)
    return six.select(*six.columns, F.substring("tweet_time", 1, 7).alias("period"))


def funnel(df: DataFrame, steps: list[tuple[str, object]]) -> DataFrame:
    """Rows passing every filter up to each step, in one pass over ``df``.

    ``steps`` is a list of ``(name, Column)``; step 0 is every row. The counts
    come from one aggregate whose partial counts combine map-side, then are
    turned into one row per step with ``stack``.
    """
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("s0")]
    for i, (_, c) in enumerate(steps, start=1):
        cond = cond & c
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"s{i}"))
    names = ["read"] + [n for n, _ in steps]
    stack = ", ".join(f"{i}, '{n}', s{i}" for i, n in enumerate(names))
    return df.agg(*aggs).select(
        F.expr(f"stack({len(names)}, {stack})").alias("step", "name", "rows")
    ).select(F.col("step").cast("int"), "name", F.col("rows").cast("bigint"))


def flagged_filter_funnel(posts: DataFrame, language: str = "tr", period: str = "2020-01") -> DataFrame:
    return funnel(
        posts,
        [
            ("language", filters.in_language("tweet_language", language)),
            ("original", filters.is_original_flat("is_retweet")),
            ("period", filters.in_period("tweet_time", period)),
        ],
    )


def archive_filter_funnel(archive: DataFrame, language: str = "tr") -> DataFrame:
    return funnel(
        archive,
        [
            ("language", filters.in_language("lang", language)),
            ("original", filters.is_original_nested(archive)),
            ("verified", filters.is_verified("user.verified")),
        ],
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def write_extract(source: DataFrame, condition, project, out: str, name: str) -> dict:
    """Filter, project and write one class corpus as quoted CSV, then report rows read and kept.

    The counts are one aggregate that reads only the filter columns. (Spark's
    ``observe`` would count during the write, but once used it leaves the
    session unable to ship fitted MLlib models to tasks.)
    """
    write_quoted_csv(project(source.where(condition)), out)
    row = source.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.coalesce(condition, F.lit(False))).alias("kept")).first()
    counts = {"read": row["read"], "kept": row["kept"]}
    log.info("%s: read %s rows, kept %s", name, counts["read"], counts["kept"])
    return counts


def run_extract_flagged(
    spark: SparkSession, root: str, out: str | None = None, language: str = "tr", period: str = "2020-01"
) -> DataFrame:
    """Write the positive-class corpus from ``root`` as CSV and return it as read back."""
    out = out or fresh_dir(spark, "extract_flagged")
    write_extract(
        tables.flagged_posts(spark, root),
        flagged_condition(language, period),
        canonical_from_flat,
        out,
        "extract_flagged",
    )
    return read_corpus_csv(spark, out, CANONICAL_SCHEMA)


def run_extract_verified(spark: SparkSession, root: str, out: str | None = None, language: str = "tr") -> DataFrame:
    """Write the negative-class corpus from ``root`` as CSV and return it as read back."""
    out = out or fresh_dir(spark, "extract_verified")
    archive = tables.archive_posts(spark, root)
    write_extract(archive, verified_condition(archive, language), canonical_from_nested, out, "extract_verified")
    return read_corpus_csv(spark, out, CANONICAL_SCHEMA)


def run_canonical_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one canonical table for both sources and return it as read back."""
    out = out or fresh_dir(spark, "canonical_corpus")
    corpus = canonical_corpus(tables.flagged_posts(spark, root), tables.archive_posts(spark, root))
    corpus.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def run_extract_flagged_by_month(spark: SparkSession, root: str, out: str | None = None, language: str = "tr") -> DataFrame:
    """Write one CSV folder per month (``period=YYYY-MM``) and return every row with its period."""
    out = out or fresh_dir(spark, "extract_flagged_by_month")
    rows = extract_flagged_by_month(tables.flagged_posts(spark, root), language)
    (
        escape_markers(rows).write.mode("errorifexists")
        .options(header="true", quote='"', escape='"', quoteAll="true", nullValue="\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .partitionBy("period")
        .csv(out)
    )
    schema = T.StructType(CANONICAL_SCHEMA.fields + [T.StructField("period", T.StringType())])
    # The folder name can't hold an empty period, so it is taken from the time again.
    back = read_corpus_csv(spark, out, schema).withColumn("period", F.substring("tweet_time", 1, 7))
    for r in back.groupBy("period").count().orderBy("period").collect():
        log.info("extract_flagged_by_month: %s kept %s", r["period"], r["count"])
    return back


def flagged_filter_funnel_table(spark: SparkSession, root: str) -> DataFrame:
    return flagged_filter_funnel(tables.flagged_posts(spark, root))


def archive_filter_funnel_table(spark: SparkSession, root: str) -> DataFrame:
    return archive_filter_funnel(tables.archive_posts(spark, root))


def _jobs(buckets: list[tuple[str, str]], counts: dict[tuple[str, str], int], most: int) -> list[list[tuple[str, str]]]:
    """Sorted buckets in groups of whole days; a group ends with the day that brings it to ``most`` rows."""
    jobs: list[list[tuple[str, str]]] = []
    rows = most
    for i, bucket in enumerate(buckets):
        if rows >= most and (not i or bucket[0] != buckets[i - 1][0]):
            jobs.append([])
            rows = 0
        jobs[-1].append(bucket)
        rows += counts[bucket]
    return jobs


def run_shrink_archive(
    spark: SparkSession,
    archive: DataFrame,
    out: str,
    language: str = "tr",
    buckets: list[tuple[str, str]] | None = None,
    resume: bool = False,
    fmt: str = "parquet",
    rows_per_job: int = 20_000_000,
) -> list[tuple[str, str]]:
    """Shrink the archive into hour buckets under ``out`` and record finished ones.

    ``buckets`` limits the run to the listed ``(day, hour)`` pairs (a listed
    pair with no lines is simply finished with 0 rows); by default every
    bucket of the input is processed. Whole days go into one Spark job until it
    keeps about ``rows_per_job`` rows; then the manifest records its buckets, so
    a stopped run loses one job at most. Files of earlier runs are left alone;
    the manifest says which run's files count. Buckets that an earlier run
    finished count as unfinished from the start of a rerun until they are
    written again.
    With ``resume`` the buckets the manifest already lists are skipped, and
    unfinished ones are redone. Returns the buckets processed.
    """
    started = time.monotonic()
    kept_rows = filters.archive_original(archive, language)
    if buckets is None:
        counts = bucket_io.bucket_summary(archive, kept_rows)
    else:
        listed = sorted(set(buckets))
        present = bucket_io.bucket_summary(archive.where(bucket_io.bucket_condition(listed)), kept_rows)
        counts = {b: present.get(b, 0) for b in listed}
    todo = sorted(counts)
    done = set(bucket_io.finished_buckets(spark, out))
    if resume:
        todo = [b for b in todo if b not in done]
    elif rewritten := done.intersection(todo):
        bucket_io.record_buckets(out, dict.fromkeys(rewritten), spark)
    run = bucket_io.new_run()
    for group in _jobs(todo, counts, rows_per_job):
        kept = shrink_archive(archive.where(bucket_io.bucket_condition(group)), language)
        bucket_io.write_bucket_data(kept.select(*schemas.ARCHIVE_POST_COLUMNS), out, fmt, run)
        bucket_io.record_buckets(out, {b: counts[b] for b in group}, spark, run)
        log.info("shrink_archive: finished days %s to %s, %d buckets", group[0][0], group[-1][0], len(group))
    elapsed = time.monotonic() - started
    log.info("shrink_archive: %d buckets in %.1f s", len(todo), elapsed)
    print(f"shrink_archive: {len(todo)} buckets in {elapsed:.1f} s")
    return todo


def read_shrunk(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """The finished buckets of a shrink output, columns in post order."""
    return bucket_io.read_buckets(spark, out, schemas.ARCHIVE_POST, fmt).select(*schemas.ARCHIVE_POST_COLUMNS)


def run_shrink_archive_table(spark: SparkSession, root: str, out: str | None = None, language: str = "tr") -> DataFrame:
    """Shrink every bucket of the archive in ``root`` and return the output as read back."""
    out = out or fresh_dir(spark, "shrink_archive")
    run_shrink_archive(spark, tables.archive_posts(spark, root), out, language)
    return read_shrunk(spark, out)


# Buckets the reprocessing run lists by default: ten days of January 2020, every hour.
REPROCESS_DAYS = ["02", "06", "08", "10", "13", "17", "18", "23", "25", "28"]
REPROCESS_HOURS = [f"{h:02d}" for h in range(24)]


def run_reprocess_archive_buckets(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    days: list[str] | None = None,
    hours: list[str] | None = None,
    language: str = "tr",
) -> DataFrame:
    """Shrink only the listed days and hours into ``out``; other buckets stay as they are.

    Returns the rows of the listed buckets as stored in ``out``.
    """
    out = out or fresh_dir(spark, "reprocess_archive_buckets")
    listed = [(d, h) for d in (days or REPROCESS_DAYS) for h in (hours or REPROCESS_HOURS)]
    run_shrink_archive(spark, tables.archive_posts(spark, root), out, language, buckets=listed)
    return read_shrunk(spark, out).where(bucket_io.bucket_condition(listed))


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

FLAGGED_JANUARY_EXTRACT_SQL = """
SELECT user_profile_description,
       TRY_CAST(follower_count AS BIGINT) AS follower_count,
       TRY_CAST(following_count AS BIGINT) AS following_count,
       account_creation_date, tweet_text, tweet_time
FROM flagged_posts
WHERE tweet_language = 'tr' AND is_retweet = 'false' AND contains(tweet_time, '2020-01')
"""

VERIFIED_EXTRACT_SQL = """
SELECT "user".description AS user_profile_description,
       "user".followers_count AS follower_count,
       "user".friends_count AS following_count,
       "user".created_at AS account_creation_date,
       coalesce(extended_tweet.full_text, text) AS tweet_text,
       created_at AS tweet_time
FROM archive_posts
WHERE lang = 'tr' AND retweeted_status IS NULL AND "user".verified
"""

SHRUNK_ARCHIVE_SQL = """
SELECT id, id_str, created_at, timestamp_ms, text, truncated, lang, source,
       in_reply_to_status_id, in_reply_to_user_id, quoted_status_id,
       "user", extended_tweet, retweeted_status, entities, day, hour,
       collected_at AT TIME ZONE 'UTC' AS collected_at
FROM archive_posts
WHERE lang = 'tr' AND retweeted_status IS NULL
"""

REPROCESSED_BUCKETS_SQL = (
    SHRUNK_ARCHIVE_SQL
    + """  AND day IN ('02','06','08','10','13','17','18','23','25','28')
  AND hour IN ('00','01','02','03','04','05','06','07','08','09','10','11',
               '12','13','14','15','16','17','18','19','20','21','22','23')
"""
)

CANONICAL_CORPUS_SQL = f"""
SELECT *, 'flagged' AS source FROM ({FLAGGED_JANUARY_EXTRACT_SQL})
UNION ALL
SELECT *, 'verified' AS source FROM ({VERIFIED_EXTRACT_SQL})
"""

FLAGGED_EXTRACT_BY_MONTH_SQL = """
SELECT user_profile_description,
       TRY_CAST(follower_count AS BIGINT) AS follower_count,
       TRY_CAST(following_count AS BIGINT) AS following_count,
       account_creation_date, tweet_text, tweet_time,
       substr(tweet_time, 1, 7) AS period
FROM flagged_posts
WHERE tweet_language = 'tr' AND is_retweet = 'false' AND tweet_time IS NOT NULL
"""

FLAGGED_FUNNEL_SQL = """
SELECT * FROM (VALUES
  (0, 'read', (SELECT count(*) FROM flagged_posts)),
  (1, 'language', (SELECT count(*) FROM flagged_posts WHERE tweet_language = 'tr')),
  (2, 'original', (SELECT count(*) FROM flagged_posts WHERE tweet_language = 'tr' AND is_retweet = 'false')),
  (3, 'period', (SELECT count(*) FROM flagged_posts WHERE tweet_language = 'tr' AND is_retweet = 'false'
                 AND contains(tweet_time, '2020-01')))
) AS t(step, name, rows)
"""

ARCHIVE_FUNNEL_SQL = """
SELECT * FROM (VALUES
  (0, 'read', (SELECT count(*) FROM archive_posts)),
  (1, 'language', (SELECT count(*) FROM archive_posts WHERE lang = 'tr')),
  (2, 'original', (SELECT count(*) FROM archive_posts WHERE lang = 'tr' AND retweeted_status IS NULL)),
  (3, 'verified', (SELECT count(*) FROM archive_posts WHERE lang = 'tr' AND retweeted_status IS NULL
                   AND "user".verified))
) AS t(step, name, rows)
"""
