"""Readers for the typed Parquet tables the batch jobs start from.

``archive_posts`` holds every collected archive line (posts, delete notices
and unparseable lines, each with its ``day``/``hour`` folder and
``collected_at``). ``flagged_posts`` and ``flagged_accounts`` hold the flagged
release with every column a string, as read from its CSV files.
``score_requests`` holds texts sent in for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsift.sources.workspace import table_path

ARCHIVE_POSTS = "archive_posts"
FLAGGED_POSTS = "flagged_posts"
FLAGGED_ACCOUNTS = "flagged_accounts"
SCORE_REQUESTS = "score_requests"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def archive_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVE_POSTS)


def flagged_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLAGGED_POSTS)


def flagged_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLAGGED_ACCOUNTS)


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCORE_REQUESTS)
