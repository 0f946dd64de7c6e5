"""Posts joined with their reposts, replies and quotes into threads.

Shows what spread furthest and among how many authors. A post names the posts
it answers, repeats or quotes; whatever is connected by such references, over
any number of steps, is one thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.components import connected_components
from postsift.sources import tables
from postsift.sources.workspace import checkpoint_root


def threads(archive: DataFrame) -> DataFrame:
    """``thread_id, posts, reposts, authors``: one row per thread.

    ``thread_id`` is the thread's smallest post id, which may belong to a post
    that was referred to but never collected; such posts are not counted. Lines
    without an id are left out, and a post collected several times counts once,
    as a repost if any of its lines says so. References may run in a circle.

    Lines are folded before they meet their thread, and distinct counts spread
    a thread's posts over tasks, so one thread may hold a large share of all posts.
    """
    posts = archive.where(F.col("id").isNotNull()).select(
        "id",
        F.col("user.id").alias("author"),
        F.col("retweeted_status.id").alias("repeats"),
        "in_reply_to_status_id",
        "quoted_status_id",
    )
    references = F.array_compact(F.array("repeats", "in_reply_to_status_id", "quoted_status_id"))
    groups = connected_components(posts.select(F.col("id").alias("a"), F.explode(references).alias("b")))
    folded = posts.select("id", "author", F.when(F.col("repeats").isNotNull(), F.col("id")).alias("repost")).distinct()
    placed = folded.join(groups, F.col("id") == F.col("node"), "left")
    return placed.groupBy(F.coalesce("component", "id").alias("thread_id")).agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("repost").alias("reposts"),
        F.countDistinct("author").alias("authors"),
    )


def group_threads(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return threads(tables.archive_posts(spark, root))
