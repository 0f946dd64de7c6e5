"""Counting operators over posts, accounts and archive buckets.

Every aggregate here combines partial results map-side before the shuffle, so
a key holding a large share of the rows (one prolific account, one busy hour)
costs one partial row per task, not a hot partition. Distinct counts shuffle
distinct keys only; the approximate ones shuffle fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.columns import month_bucket
from postsift.operators import filters

# log2 of the register count of the HLL sketches. 2^14 registers keep the
# relative standard error near 0.8%, and the sketch stays exact while a group
# holds few distinct values (it keeps them as a list until it fills).
HLL_LG_K = 14


def accounts_per_month(
    accounts: DataFrame, column: str = "account_creation_date", null_label: str | None = "null", bad_label: str = "unknown"
) -> DataFrame:
    """Roster rows per creation month, repeats counted, ordered by month (binary order)."""
    return (
        accounts.groupBy(month_bucket(column, null_label, bad_label).alias("month"))
        .agg(F.count(F.lit(1)).alias("accounts"))
        .orderBy("month")
    )


def posts_per_account(posts: DataFrame) -> DataFrame:
    """Posts per ``(userid, account_creation_date)``; a null date is a value of its own."""
    return posts.groupBy("userid", "account_creation_date").agg(F.count(F.lit(1)).alias("posts"))


def pair_key(a: Column | str, b: Column | str) -> Column:
    """One 64-bit key per ``(a, b)`` pair that tells a null ``b`` from any string."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.xxhash64(a, F.coalesce(b, F.lit("")), b.isNull())


def _labelled_counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Turn single-row, single-column counts into one row with a column each.

    The counts are unioned as ``(name, n)`` rows and pivoted by a global
    aggregate, so no join is needed to place them side by side.
    """
    rows = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("name"), F.col(df.columns[0]).cast("bigint").alias("n"))
        rows = one if rows is None else rows.unionByName(one)
    return rows.agg(*[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name, _ in parts])


def account_coverage(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Roster size next to the number of distinct ``(userid, date)`` pairs in the posts."""
    pairs = posts.select("userid", "account_creation_date").distinct().agg(F.count(F.lit(1)))
    return _labelled_counts([("roster_rows", accounts.agg(F.count(F.lit(1)))), ("post_accounts", pairs)])


def approx_account_coverage(accounts: DataFrame, posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Like :func:`account_coverage`, with the distinct pairs estimated by an HLL sketch.

    Each task folds its rows into one sketch of 2^lg_k registers, so the
    shuffle is one small sketch per task whatever the number of accounts.
    """
    estimate = posts.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair_key("userid", "account_creation_date"), lg_k))
    )
    return _labelled_counts([("roster_rows", accounts.agg(F.count(F.lit(1)))), ("post_accounts_estimate", estimate)])


def posts_per_month(posts: DataFrame, time: str = "tweet_time", author: str = "userid") -> DataFrame:
    """Posts and distinct posting accounts per month of the posting time."""
    return posts.groupBy(month_bucket(time, "null", "unknown").alias("month")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct(author).alias("accounts")
    )


def top_accounts(posts: DataFrame, k: int = 20, author: str = "userid") -> DataFrame:
    """The ``k`` authors with most posts, ranked 1..k; ties go to the smaller id.

    Counting combines map-side; the ordered ``limit`` keeps the top ``k`` per
    task and merges those, so only ``k`` rows per task reach one place.
    """
    counts = posts.groupBy(author).agg(F.count(F.lit(1)).alias("posts"))
    top = counts.orderBy(F.desc("posts"), F.asc(author)).limit(k)
    ranked = Window.orderBy(F.desc("posts"), F.asc(author))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), F.col(author).alias("userid"), "posts")


def archive_bucket_report(archive: DataFrame, language: str = "tr") -> DataFrame:
    """Per hour bucket: lines, posts, delete notices, corrupt lines and what the extracts keep."""
    kept = F.coalesce(filters.archive_original(archive, language), F.lit(False))
    verified = kept & F.coalesce(filters.is_verified("user.verified"), F.lit(False))
    return archive.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("id").alias("posts"),
        F.count("delete").alias("deletes"),
        F.count("_corrupt_record").alias("corrupt"),
        F.count_if(kept).alias("kept"),
        F.count_if(verified).alias("verified_kept"),
    )


def approx_authors_per_hour(archive: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Posts and an HLL estimate of distinct authors per hour bucket."""
    return (
        archive.where(filters.is_post("id"))
        .groupBy("day", "hour")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user.id"), lg_k)).alias("authors_estimate"),
        )
    )


def class_counts(examples: DataFrame, label: str = "label", labels: tuple[int, int] = (0, 1)) -> DataFrame:
    """Rows per class (an empty class still gets a row) and the smaller of the counts."""
    counts = examples.agg(*[F.count_if(F.col(label) == v).alias(f"c{v}") for v in labels])
    stack = ", ".join(f"{v}, c{v}" for v in labels)
    minority = F.least(*[F.col(f"c{v}") for v in labels])
    return counts.select(F.expr(f"stack({len(labels)}, {stack})").alias("label", "examples"), minority.alias("minority")).select(
        F.col("label").cast("int"), F.col("examples").cast("bigint"), F.col("minority").cast("bigint")
    )
