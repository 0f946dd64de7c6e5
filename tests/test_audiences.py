"""Subtotals of the archive and active authors from saved summaries."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postsift.plans import audiences
from postsift.sources import buckets as bucket_io
from tests.helpers import assert_same, duck, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_breakdown_matches_sql(spark, sf_dir, odd_dir, name):
    root = odd_dir if name == "odd" else sf_dir
    assert_same(audiences.archive_breakdown(spark, root), duck(root), audiences.ARCHIVE_BREAKDOWN_SQL)


def authors_by_day(archive):
    found = defaultdict(set)
    rows = archive.where("id IS NOT NULL AND user.id IS NOT NULL")
    for r in rows.select(F.date_format("collected_at", "yyyy-MM-dd").alias("day"), "user.id").distinct().collect():
        found[date.fromisoformat(r.day)].add(r.id)
    return found


def test_active_authors_equal_a_plain_count(spark, sf_dir):
    days = authors_by_day(spark.read.parquet(f"{sf_dir}/archive_posts.parquet"))
    got = {r.date: r for r in audiences.run_active_authors(spark, sf_dir).collect()}
    assert got.keys() == days.keys()
    for day, row in got.items():
        for n, estimate in ((1, row.authors_day), (7, row.authors_week), (30, row.authors_month)):
            true = len(set().union(*(days.get(day - timedelta(i), set()) for i in range(n))))
            assert abs(estimate - true) <= (0.02 * true if true >= 100 else 0)


def test_many_authors_stay_within_two_percent(spark, tmp_path):
    hours = 48
    lines = spark.range(600_000).select(
        "id", F.struct((F.col("id") % 400_000).alias("id")).alias("user"),
        F.timestamp_seconds(F.lit(1577836800) + F.col("id") % hours * 3600).alias("collected_at"),
    )
    audiences.save_hours(lines, str(tmp_path / "hours"))
    first, second = (r.authors_day for r in audiences.active_authors(spark, str(tmp_path / "hours")).orderBy("date").collect())
    true = lines.groupBy(F.to_date("collected_at")).agg(F.count_distinct("user.id").alias("n")).orderBy("n").collect()
    assert all(abs(x / r.n - 1) < 0.02 for x, r in zip(sorted((first, second)), true))
    both = audiences.authors_between(spark, str(tmp_path / "hours"), datetime(2020, 1, 1), datetime(2020, 1, 3))
    assert abs(both / 400_000 - 1) < 0.02


def test_hours_added_one_at_a_time(spark, odd_dir, tmp_path):
    archive = spark.read.parquet(f"{odd_dir}/archive_posts.parquet").where("day IN ('03', '04')")
    buckets = bucket_io.list_buckets(archive)
    whole, single = str(tmp_path / "whole"), str(tmp_path / "single")
    audiences.save_hours(archive, whole)
    for bucket in [*buckets[:5], buckets[0]]:  # the first hour twice
        audiences.save_hours(archive, single, [bucket])
    audiences.save_hours(archive, single, buckets[5:])
    assert spark_rows(audiences.active_authors(spark, single)) == spark_rows(audiences.active_authors(spark, whole))
