"""Physical plans: filters reach the scan, columns are pruned, no Python or
single-task stage sits over unaggregated rows."""

import contextlib
import io

from pyspark.sql import functions as F

from postsift.operators import aggregations as agg
from postsift.operators import metrics
from postsift.plans import corpus
from postsift.sources import tables


def plan_of(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def scan_line(plan: str) -> str:
    return next(line for line in plan.splitlines() if "FileScan" in line)


def test_flagged_extract_pushes_filters_and_prunes(spark, sf_dir):
    plan = plan_of(corpus.extract_flagged(tables.flagged_posts(spark, sf_dir)))
    scan = scan_line(plan)
    assert "EqualTo(tweet_language,tr)" in scan and "EqualTo(is_retweet,false)" in scan
    assert "hashtags" not in scan and "userid" not in scan
    assert "EvalPython" not in plan and "Exchange" not in plan


def test_verified_extract_pushes_nested_filters(spark, sf_dir):
    plan = plan_of(corpus.extract_verified(tables.archive_posts(spark, sf_dir)))
    scan = scan_line(plan)
    assert "EqualTo(lang,tr)" in scan and "IsNull(retweeted_status)" in scan and "user.verified" in scan
    assert "entities" not in scan and "EvalPython" not in plan


def test_counts_combine_before_the_shuffle(spark, sf_dir):
    archive = tables.archive_posts(spark, sf_dir)
    plan = plan_of(agg.archive_bucket_report(archive))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(day" in line)
    assert any("partial_count" in line for line in lines[exchange:])


def test_top_accounts_is_a_distributed_top_k(spark, sf_dir):
    plan = plan_of(agg.top_accounts(tables.flagged_posts(spark, sf_dir), 20))
    assert "TakeOrderedAndProject" in plan


def test_roc_windows_run_per_score_range(spark):
    scored = spark.range(2000).select((F.col("id") % 97 / 97.0).alias("score"), (F.col("id") % 2).cast("int").alias("label"))
    plan = plan_of(metrics.cumulative_counts(scored, bins=20))
    assert "Exchange hashpartitioning(range" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
