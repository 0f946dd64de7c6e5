"""Coordinated accounts, posting bursts and audiences of reposts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postsift.plans import behaviour
from tests.helpers import assert_same, duck

START = datetime(2020, 1, 2, 9, 59, 0)
SCHEMA = (
    "id bigint, created_at string, text string, user struct<id: bigint, followers_count: bigint>, "
    "extended_tweet struct<full_text: string>, retweeted_status struct<id: bigint, user: struct<id: bigint>>"
)


def line(i, author, seconds, text="t", followers=1, reposted=None):
    posted = (START + timedelta(seconds=seconds)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return (i, posted, text, (author, followers), None, (1, (reposted,)) if reposted else None)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_queries_match_sql(spark, sf_dir, odd_dir, name):
    root = odd_dir if name == "odd" else sf_dir
    con = duck(root)
    assert_same(behaviour.find_coordinated_accounts(spark, root), con, behaviour.COORDINATED_ACCOUNTS_SQL)
    assert_same(behaviour.find_posting_bursts(spark, root), con, behaviour.POSTING_BURSTS_SQL)
    assert_same(behaviour.find_repost_audience(spark, root), con, behaviour.REPOST_AUDIENCE_SQL)


def test_shared_texts_at_the_edges_of_a_minute_and_an_hour(spark):
    rows = [
        line(1, 1, 0, "a"), line(2, 2, 60, "a"),  # a minute apart, across the full hour
        line(3, 3, 121, "a"),  # 61 seconds after the one before
        line(4, 4, 0, "b"), line(4, 4, 1, "b"), line(5, 4, 2, "b"),  # an account never matches itself
        line(6, 5, 0, "c"), line(7, 1, 90_000, "c"),
        line(8, 6, 0, ""), line(9, 7, 0, None),
    ]
    got = {r.user_id: tuple(r)[1:] for r in behaviour.coordinated_accounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (2, 2, 1), 2: (1, 1, 1), 3: (1, 1, 0), 4: (2, 0, 0), 5: (1, 1, 0)}


def test_a_text_of_a_third_of_all_accounts_stays_spread(spark):
    """The window over a shared text never sees more rows than an hour and its edges have seconds."""
    n = 30_000
    rows = spark.range(n).select(
        "id",
        F.date_format(F.timestamp_seconds(F.lit(1577959200) + F.col("id") * 7), "'Thu' MMM dd HH:mm:ss '+0000' yyyy").alias("created_at"),
        F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"),
        F.struct(F.col("id"), F.lit(1).cast("long").alias("followers_count")).alias("user"),
        F.lit(None).cast("struct<full_text: string>").alias("extended_tweet"),
        F.lit(None).cast("struct<id: bigint, user: struct<id: bigint>>").alias("retweeted_status"),
    )
    found = behaviour.coordinated_accounts(rows)
    assert found.agg(F.sum("posts"), F.sum("shared_posts"), F.sum("synced_posts")).first()[:] == (n, n // 3, n // 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    windows = [part for part in plan.splitlines() if "Window [" in part]
    assert windows and all("hour" in part.split("], [")[1] for part in windows)


def test_week_before_an_hour(spark):
    hours = [0, 0, 1, 168, 169, 170]
    rows = [line(i, 1, h * 3600) for i, h in enumerate(hours)] + [line(0, 1, 0), line(90, 2, 3600), line(91, None, 0), (92, None, "t", (1, 1), None, None)]
    got = behaviour.posting_bursts(spark.createDataFrame(rows, SCHEMA)).where("user_id = 1").orderBy("hour_start").collect()
    assert [(r.posts, round(r.week_mean * 168)) for r in got] == [(2, 0), (1, 2), (1, 3), (1, 2), (1, 2)]


@pytest.mark.parametrize("cell", [1, 10, 3600])
def test_audience_is_the_last_one_before(spark, cell):
    rows = [
        line(1, 1, 0, followers=10), line(2, 1, 5, followers=30), line(3, 1, 5, followers=20), line(4, 1, 9000, followers=40),
        line(10, 2, 0, reposted=1), line(11, 2, 5, reposted=1), line(12, 2, 6, reposted=1), line(13, 2, 8999, reposted=1),
        line(14, 2, 9001, reposted=1), line(14, 2, 9001, reposted=1), line(15, 2, 9, reposted=77),
        (16, None, "t", (2, 1), None, (1, (1,))),
    ]
    got = behaviour.repost_audience(spark.createDataFrame(rows, SCHEMA), cell).collect()
    assert sorted((r.id, r.followers) for r in got if r.followers) == [(11, 10), (12, 30), (13, 30), (14, 40), (14, 40)]
    assert sorted(r.id for r in got if not r.followers and r.seen_at is None) == [10, 15, 16]
