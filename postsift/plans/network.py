"""The flagged network seen as accounts: who is listed, who posts, and whom it amplifies.

* ``match_roster_to_posts``: every account of the roster or of the posts, with
  its number of posts and their first and last time.
* ``rank_amplified_accounts``: accounts by their share of the network's
  reposts, direct ones and those of accounts that are themselves reposted.
* ``top_hashtags_per_day``: the hashtags that most authors of the archive used
  on each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.unicode import fold_case
from postsift.sources import tables
from postsift.sources.workspace import checkpoint_root


def roster_matches(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """``userid, listed, posts, first_post, last_post`` for every account of either table.

    Copies of a post count once; times compare as text.
    """
    active = posts.groupBy("userid").agg(
        F.countDistinct("tweetid").alias("posts"),
        F.min("tweet_time").alias("first_post"),
        F.max("tweet_time").alias("last_post"),
    )
    roster = accounts.select("userid", F.lit(True).alias("listed")).distinct()
    return roster.join(active, "userid", "full").select(
        "userid",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        "first_post",
        "last_post",
    )


def amplified_accounts(posts: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, rounds: int = 100) -> DataFrame:
    """``userid, reposts, reposters, influence`` of every account that reposts or is reposted.

    Influence is what a reader holds who keeps following reposts from account
    to account, and with probability ``1 - damping``, or where an account
    reposts nobody, starts again anywhere. It sums to 1.

    An account that reposts nobody passes nothing on, so only links between
    reposting accounts are iterated; the others get their share in one last
    step. Weights start at 1 and grow towards their limit, and stop when none
    grows by more than ``tolerance`` of itself. Scaling them to the sum 1 at the
    end accounts for all restarts. Every round of four steps ends in a checkpoint.
    The steps shuffle all links again and again, so in them a number stands for
    each account in place of its much longer id.
    """
    reposts = posts.where(F.col("retweet_userid").isNotNull()).dropDuplicates(["tweetid"])
    links = (
        reposts.groupBy(F.col("userid").alias("reposter"), F.col("retweet_userid").alias("reposted"))
        .agg(F.count(F.lit(1)).alias("reposts"))
        .checkpoint()
    )
    accounts = (
        links.groupBy("reposter")
        .agg(F.sum("reposts").alias("made"))
        .withColumn("source", F.monotonically_increasing_id())
        .checkpoint()
    )
    inner = (
        links.join(accounts, "reposter")
        .select("source", F.col("reposted").alias("reposter"), (F.col("reposts") / F.col("made")).alias("share"))
        .join(accounts.select("reposter", F.col("source").alias("target")), "reposter")
        .select("source", "target", "share")
        .checkpoint()
    )
    weights = accounts.select("source", F.lit(1.0).alias("weight"))

    for _ in range(rounds):
        for _ in range(4):
            passed = (
                inner.join(weights.select("source", "weight"), "source")
                .groupBy(F.col("target").alias("source"))
                .agg(F.sum(F.col("share") * F.col("weight")).alias("passed"))
            )
            weights = weights.join(passed, "source", "left").select(
                "source",
                (1 + damping * F.coalesce("passed", F.lit(0.0))).alias("weight"),
                F.col("weight").alias("before"),
            )
        weights = weights.checkpoint()
        growth = weights.agg(F.max(F.col("weight") / F.col("before") - 1)).first()[0]
        if growth is None or growth <= tolerance:
            break
    else:
        raise RuntimeError(f"influence did not settle within {rounds} rounds")

    weighted = accounts.join(weights.select("source", "weight"), "source").select("reposter", "made", "weight").checkpoint()
    received = (
        links.join(weighted, "reposter")
        .groupBy(F.col("reposted").alias("userid"))
        .agg(
            F.sum("reposts").alias("reposts"),
            F.count(F.lit(1)).alias("reposters"),
            F.sum(F.col("reposts") / F.col("made") * F.col("weight")).alias("passed"),
        )
    )
    scored = (
        weighted.select(F.col("reposter").alias("userid"))
        .join(received, "userid", "full")
        .select(
            "userid",
            F.coalesce("reposts", F.lit(0)).cast("bigint").alias("reposts"),
            F.coalesce("reposters", F.lit(0)).cast("bigint").alias("reposters"),
            (1 + damping * F.coalesce("passed", F.lit(0.0))).alias("weight"),
        )
        .checkpoint()
    )
    total = scored.agg(F.sum("weight")).first()[0] or 1.0
    return scored.select("userid", "reposts", "reposters", (F.col("weight") / total).alias("influence"))


def top_hashtags(archive: DataFrame, most: int = 10) -> DataFrame:
    """``day, rank, hashtag, authors, posts``: each day's hashtags by number of authors.

    Hashtags are compared after Turkish case folding. Ties go to the smaller
    hashtag.
    """
    used = (
        archive.where(F.col("id").isNotNull() & F.col("user.id").isNotNull())
        .select("day", "id", F.col("user.id").alias("author"), F.explode("entities.hashtags").alias("raw"))
        .where(F.col("raw") != "")
        .select("day", "id", "author", fold_case("raw").alias("hashtag"))
    )
    counts = used.groupBy("day", "hashtag").agg(
        F.countDistinct("author").alias("authors"), F.countDistinct("id").alias("posts")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("authors"), "hashtag"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= most).select("day", "rank", "hashtag", "authors", "posts")


def match_roster_to_posts(spark: SparkSession, root: str) -> DataFrame:
    return roster_matches(tables.flagged_accounts(spark, root), tables.flagged_posts(spark, root))


def rank_amplified_accounts(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return amplified_accounts(tables.flagged_posts(spark, root))


def top_hashtags_per_day(spark: SparkSession, root: str) -> DataFrame:
    return top_hashtags(tables.archive_posts(spark, root))


# The same result in plain SQL (DuckDB dialect), over the tables as views.
ROSTER_MATCHES_SQL = """
SELECT coalesce(a.userid, p.userid) AS userid, a.userid IS NOT NULL AS listed,
       coalesce(p.posts, 0) AS posts, p.first_post, p.last_post
FROM (SELECT DISTINCT userid FROM flagged_accounts) a
FULL JOIN (SELECT userid, count(DISTINCT tweetid) AS posts, min(tweet_time) AS first_post, max(tweet_time) AS last_post
           FROM flagged_posts GROUP BY userid) p ON a.userid = p.userid
"""
