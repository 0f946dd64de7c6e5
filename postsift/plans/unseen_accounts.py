"""Does the classifier recognise accounts that it never saw in training?

A few accounts write most of both corpora, so a split by posts lets a
classifier pass its test by knowing the authors. Here whole accounts are kept
apart: they are dealt to folds, and each fold is judged by a classifier that
learned from the other folds only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.columns import full_text
from postsift.operators import metrics, model as lr, sampling
from postsift.plans.corpus import flagged_condition, verified_condition
from postsift.plans.training import SEED, encoded
from postsift.sources import tables
from postsift.sources.workspace import fresh_dir

# Keeps the hash that deals accounts to folds apart from those that choose and split rows.
ACCOUNT_SALT = 0xACC7


def account_examples(posts: DataFrame, archive: DataFrame, language: str = "tr", period: str = "2020-01") -> DataFrame:
    """``account, tweet, label`` of both class corpora; null texts dropped, repeats kept."""
    flagged = posts.where(flagged_condition(language, period)).select(
        F.col("userid").alias("account"), F.col("tweet_text").alias("tweet"), F.lit(1).alias("label")
    )
    verified = archive.where(verified_condition(archive, language)).select(
        F.col("user.id").cast("string").alias("account"), full_text().alias("tweet"), F.lit(0).alias("label")
    )
    return flagged.unionByName(verified).where(F.col("tweet").isNotNull())


def judge_by_account(examples: DataFrame, out: str, folds: int = 5, seed: int = SEED, parallelism: int = 2) -> DataFrame:
    """``fold, accounts, flagged_rows, verified_rows, auc``: one row per fold, empty ones too.

    ``examples`` holds ``account, tweet, label``. A seeded hash deals each
    account, with all its rows, to a fold; all rows without an account are one
    account. The rows are written to ``out`` by fold, so each fit reads only
    the folds it learns from, cut to equal classes, and the fold it is tested
    on. ``auc`` is null where the fold or its training rows lack a class.
    """
    spark = examples.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(seed), F.lit(ACCOUNT_SALT), "account"), F.lit(folds)).cast("int")
    dealt = examples.select("account", "tweet", "label", fold.alias("fold"))
    dealt.write.partitionBy("fold").parquet(out)
    stored = spark.read.schema(dealt.schema).parquet(out)

    def area(fold: int) -> tuple[int, float | None]:
        chosen, _, quota = sampling.balance_classes(stored.where(F.col("fold") != fold), seed=seed)
        if not quota:
            return fold, None
        features = encoded(chosen).persist(StorageLevel.MEMORY_AND_DISK)
        classifier = lr.fit(features, 0.01, max_iter=10000, tol=1e-12)
        features.unpersist()
        scored = lr.positive_probability(classifier, encoded(stored.where(F.col("fold") == fold)))
        return fold, metrics.area_under_roc(scored).first()["area"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        areas = spark.createDataFrame(list(pool.map(area, range(folds))), "fold int, auc double")
    counts = stored.groupBy("fold").agg(
        F.countDistinct(F.struct("account")).alias("accounts"),
        F.count_if(F.col("label") == 1).alias("flagged_rows"),
        F.count_if(F.col("label") == 0).alias("verified_rows"),
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accounts", "flagged_rows", "verified_rows")]
    return areas.join(counts, "fold", "left").select("fold", *numbers, "auc")


def judge_unseen_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    examples = account_examples(tables.flagged_posts(spark, root), tables.archive_posts(spark, root))
    return judge_by_account(examples, out or fresh_dir(spark, "unseen_accounts"))
