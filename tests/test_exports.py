"""Plain-text exports, completion markers and the reports read from them."""

import pytest
from pyspark.sql import functions as F

from postsift.plans import exports
from tests.helpers import assert_same


def test_exports_match_sql(spark, sf_dir, con):
    assert_same(exports.run_export_flagged_text(spark, sf_dir), con, exports.FLAGGED_TEXT_LINES_SQL)
    assert_same(exports.run_export_line_count(spark, sf_dir), con, exports.FLAGGED_LINE_COUNT_SQL)
    assert_same(exports.run_collect_flagged_text(spark, sf_dir), con, exports.FLAGGED_TEXT_LINES_SQL)
    assert_same(exports.run_export_archive_text(spark, sf_dir), con, exports.ARCHIVE_TEXT_LINES_SQL)
    assert_same(exports.run_export_report(spark, sf_dir), con, exports.EXPORT_TOTALS_SQL)
    assert_same(exports.run_collect_verified_text(spark, sf_dir), con, exports.VERIFIED_TEXTS_SQL)


def test_single_line_cleanup(spark):
    posts = spark.createDataFrame(
        [("tr", "false", " a\r\nb\t "), ("tr", "false", ""), ("tr", "false", None), ("TR", "false", "x")],
        "tweet_language string, is_retweet string, tweet_text string",
    )
    assert sorted(r.line for r in exports.flagged_text_lines(posts).collect()) == ["", "a b"]


def test_archive_line_needs_short_text(spark):
    rows = spark.createDataFrame(
        [
            ("02", "00", None, "full", "tr", None, 1, 2, True),
            ("02", "00", "t", "uzun, metin", "tr", None, 1, 2, False),
        ],
        "day string, hour string, text string, full string, lang string, rt string, f long, g long, v boolean",
    )
    archive = rows.select(
        "day", "hour", "text", "lang",
        F.struct(F.col("full").alias("full_text")).alias("extended_tweet"),
        F.col("rt").alias("retweeted_status"),
        F.struct(F.col("f").alias("followers_count"), F.col("g").alias("friends_count"), F.col("v").alias("verified")).alias("user"),
    )
    assert [r.line for r in exports.archive_text_lines(archive).collect()] == ["uzun, metin,1,2,false"]
