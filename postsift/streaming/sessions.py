"""Sessions of continuous posting, kept up to date as lines arrive in any order.

A session ends when its author is silent for longer than a gap. The stream
keeps each author's activity in its state, in cells of time as long as the gap.
Posts in one cell can't be further apart than that, so a cell always belongs
to one session: its first and last time and its post ids are all a session
needs, whatever order they came in. A late line changes its cell, and with it
extends a session or joins two.

Every batch appends the cells that it changed to a log. :func:`read_sessions`
joins the newest version of neighbouring cells into sessions. A batch that runs
again after a stop appends the same cells again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift.functions.columns import posted_second

GAP_SECONDS = 600


def activity_cells(lines: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """``user_id, cell, first, last, ids`` of the posts in ``lines``, a stream or a table."""
    second = posted_second()
    posts = lines.where(F.col("id").isNotNull() & F.col("user.id").isNotNull() & second.isNotNull())
    # Whole seconds that share a cell of ``gap`` + 1 are at most ``gap`` apart.
    keys = F.col("user.id").alias("user_id"), F.floor(second / (gap + 1)).alias("cell")
    return posts.groupBy(*keys).agg(F.min(second).alias("first"), F.max(second).alias("last"), F.collect_set("id").alias("ids"))


def start_posting_sessions(lines: DataFrame, out: str, checkpoint: str, gap: int = GAP_SECONDS) -> StreamingQuery:
    """Keep the cells of all authors in state and append changed ones to ``out``.

    No line is too late, so the state holds the ids of all posts. It is spread
    over authors and time; for months of data use the RocksDB state store, which
    keeps it on disk. ``gap`` must stay the same for one checkpoint.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(out)

    return (
        activity_cells(lines, gap)
        .writeStream.queryName("stream_posting_sessions")
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .foreachBatch(publish)
        .start()
    )


def sessions_from(cells: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """``user_id, started, ended, posts`` from one row for each cell.

    Only times pass through the window over an author, one row for each cell, so
    an author with very many posts is as cheap as any. Ids are counted apart:
    one that an author's posts carry at several times counts once in a session.
    """
    by_time = Window.partitionBy("user_id").orderBy("cell")
    begins = F.col("first") - F.lag("last").over(by_time) > gap
    times = cells.select("user_id", "cell", "first", "last").withColumn("start", F.when(F.coalesce(begins, F.lit(True)), F.col("first")))
    placed = times.withColumn("start", F.last("start", ignorenulls=True).over(by_time))
    ids = placed.join(cells.select("user_id", "cell", "ids"), ["user_id", "cell"]).select("user_id", "start", "last", F.explode("ids").alias("id"))
    once = ids.groupBy("user_id", "start", "id").agg(F.max("last").alias("last"))
    found = once.groupBy("user_id", "start").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("posts"))
    return found.select("user_id", F.timestamp_seconds("start").alias("started"), F.timestamp_seconds("last").alias("ended"), "posts")


def read_sessions(spark: SparkSession, out: str, gap: int = GAP_SECONDS) -> DataFrame:
    """All sessions as of the last batch that :func:`start_posting_sessions` finished."""
    newest = F.max_by(F.struct("first", "last", "ids"), "batch").alias("newest")
    return sessions_from(spark.read.parquet(out).groupBy("user_id", "cell").agg(newest).select("user_id", "cell", "newest.*"), gap)
