"""Delete notices matched with the posts they concern, as both arrive.

The service announces a deletion before or after the collector has stored the
post. A join of two streams keeps posts without a notice and notices without a
post in its state, and writes a match in the batch that completes it, so that
the post can be removed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def matches(lines: DataFrame, gap: str = "31 days", late: str = "31 days") -> DataFrame:
    """``id, collected_at, noticed_at`` of each line of a post and each notice of its deletion.

    Both sides leave the state once no partner at most ``gap`` away can arrive.
    ``late`` says how much older than the newest line an arriving one may be.
    """
    posts = lines.where(F.col("id").isNotNull()).select("id", "collected_at").withWatermark("collected_at", late)
    notices = (
        lines.where(F.col("delete.status.id").isNotNull())
        .select(F.col("delete.status.id").alias("deleted"), F.col("collected_at").alias("noticed_at"))
        .withWatermark("noticed_at", late)
    )
    near = F.expr(f"noticed_at BETWEEN collected_at - INTERVAL {gap} AND collected_at + INTERVAL {gap}")
    return posts.join(notices, (F.col("id") == F.col("deleted")) & near).drop("deleted")


def start_match_deletions(lines: DataFrame, out: str, checkpoint: str, gap: str = "31 days", late: str = "31 days") -> StreamingQuery:
    """Append every match to ``out`` as soon as both sides have arrived."""
    return (
        matches(lines, gap, late)
        .writeStream.queryName("stream_match_deletions")
        .option("checkpointLocation", checkpoint)
        .format("parquet")
        .outputMode("append")
        .start(out)
    )


def read_deletions(spark: SparkSession, out: str) -> DataFrame:
    """One row for each deleted post: when it and its notice were first collected.

    A post or notice that was sent again has several matches, which are folded here.
    """
    found = spark.read.schema("id bigint, collected_at timestamp, noticed_at timestamp").parquet(out)
    return found.groupBy("id").agg(F.min("collected_at").alias("collected_at"), F.min("noticed_at").alias("noticed_at"))
