"""Profiling jobs: what the sources hold, before any extract runs.

* ``profile_accounts``: the roster's schema, size and accounts created per month.
* ``profile_dataset``: roster size next to the accounts seen in the posts.
* ``posts_per_account``, ``flagged_posts_per_month``, ``top_posting_accounts``:
  how posting is spread over accounts and months, to choose the extract period.
* ``describe_sources``: every source's columns, types and row count.
* ``archive_bucket_report``: per hour bucket, lines, posts, notices, corrupt
  lines and what each extract keeps.
* ``approx_*``: the distinct counts above estimated with HLL sketches, for
  inputs where an exact distinct would shuffle too much.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.operators import aggregations as agg
from postsift.sources import tables

log = logging.getLogger("postsift")


def describe(df: DataFrame, source: str) -> DataFrame:
    """One row per top-level column: position, name, short SQL type, and the row count.

    The column list comes from the schema (bounded by the column count); the
    row count is an aggregate over the data, attached by a union and a ``max``
    over the source's rows (a few dozen), so no join or collect is involved.
    """
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(source, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "source string, position int, column_name string, data_type string",
    )
    count = df.agg(F.count(F.lit(1)).alias("rows"))
    with_rows = columns.withColumn("rows", F.lit(None).cast("bigint")).unionByName(
        count.select(
            F.lit(source).alias("source"),
            F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("data_type"),
            "rows",
        )
    )
    total = F.max("rows").over(Window.partitionBy("source"))
    return with_rows.withColumn("rows", total).where(F.col("position").isNotNull())


def log_schema(df: DataFrame, name: str) -> None:
    log.info("%s schema: %s", name, df.schema.simpleString())


def profile_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created per month; missing dates are ``null``, malformed ones ``unknown``."""
    accounts = tables.flagged_accounts(spark, root)
    log_schema(accounts, "flagged_accounts")
    log.info("flagged_accounts rows: %s", accounts.count())
    return agg.accounts_per_month(accounts)


def accounts_per_month_single_label(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created per month, with missing and malformed dates both ``unknown``."""
    return agg.accounts_per_month(tables.flagged_accounts(spark, root), null_label=None)


def profile_dataset(spark: SparkSession, root: str) -> DataFrame:
    accounts = tables.flagged_accounts(spark, root)
    posts = tables.flagged_posts(spark, root)
    log_schema(accounts, "flagged_accounts")
    log_schema(posts, "flagged_posts")
    return agg.account_coverage(accounts, posts)


def approx_account_coverage(spark: SparkSession, root: str) -> DataFrame:
    return agg.approx_account_coverage(tables.flagged_accounts(spark, root), tables.flagged_posts(spark, root))


def posts_per_account(spark: SparkSession, root: str) -> DataFrame:
    return agg.posts_per_account(tables.flagged_posts(spark, root))


def flagged_posts_per_month(spark: SparkSession, root: str) -> DataFrame:
    return agg.posts_per_month(tables.flagged_posts(spark, root))


def top_posting_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return agg.top_accounts(tables.flagged_posts(spark, root), k)


def describe_sources(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        describe(tables.read_table(spark, root, name), name)
        for name in (tables.ARCHIVE_POSTS, tables.FLAGGED_POSTS, tables.FLAGGED_ACCOUNTS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive_bucket_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.archive_bucket_report(tables.archive_posts(spark, root))


def approx_authors_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return agg.approx_authors_per_hour(tables.archive_posts(spark, root))


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

# Month of a date string: split on '-' after dropping trailing dashes; three
# pieces give 'piece1-piece2'.
_MONTH = """CASE WHEN {c} IS NULL THEN {null_label}
     WHEN len(string_split(regexp_replace({c}, '-+$', ''), '-')) = 3
       THEN string_split({c}, '-')[1] || '-' || string_split({c}, '-')[2]
     ELSE 'unknown' END"""

ACCOUNTS_PER_MONTH_SQL = f"""
SELECT {_MONTH.format(c='account_creation_date', null_label="'null'")} AS month, count(*) AS accounts
FROM flagged_accounts GROUP BY 1 ORDER BY 1
"""

ACCOUNTS_PER_MONTH_SINGLE_LABEL_SQL = f"""
SELECT {_MONTH.format(c='account_creation_date', null_label="'unknown'")} AS month, count(*) AS accounts
FROM flagged_accounts GROUP BY 1 ORDER BY 1
"""

ACCOUNT_COVERAGE_SQL = """
SELECT (SELECT count(*) FROM flagged_accounts) AS roster_rows,
       (SELECT count(*) FROM (SELECT DISTINCT userid, account_creation_date FROM flagged_posts)) AS post_accounts
"""

POSTS_PER_ACCOUNT_SQL = """
SELECT userid, account_creation_date, count(*) AS posts
FROM flagged_posts GROUP BY userid, account_creation_date
"""

FLAGGED_POSTS_PER_MONTH_SQL = f"""
SELECT {_MONTH.format(c='tweet_time', null_label="'null'")} AS month,
       count(*) AS posts, count(DISTINCT userid) AS accounts
FROM flagged_posts GROUP BY 1
"""

TOP_POSTING_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, userid ASC) AS INTEGER) AS rank, userid, posts
FROM (SELECT userid, count(*) AS posts FROM flagged_posts GROUP BY userid)
ORDER BY posts DESC, userid ASC LIMIT 20
"""

ARCHIVE_BUCKET_REPORT_SQL = """
SELECT day, hour, count(*) AS lines, count(id) AS posts,
       count("delete") AS deletes, count(_corrupt_record) AS corrupt,
       count(*) FILTER (WHERE lang = 'tr' AND retweeted_status IS NULL) AS kept,
       count(*) FILTER (WHERE lang = 'tr' AND retweeted_status IS NULL AND "user".verified) AS verified_kept
FROM archive_posts GROUP BY day, hour
"""
