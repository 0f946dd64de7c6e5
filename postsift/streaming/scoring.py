"""Streaming scoring of submitted texts with a saved classifier.

Requests land as Parquet files in a folder; the stream scores each arriving
row with the model saved by training (its encoder spec included) and appends
``request_id, received_at, probability`` to a Parquet sink. The model is
loaded once when the query starts; its weights travel inside the query plan,
and a Python encoder keeps one loaded model per worker process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postsift.operators import model as lr

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("client", T.StringType()),
    ]
)


def read_request_stream(spark: SparkSession, root: str, files_per_trigger: int = 16) -> DataFrame:
    return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(root)


def start_score_requests(requests: DataFrame, model_path: str, out: str, checkpoint: str) -> StreamingQuery:
    model = lr.load_model(model_path)
    scored = lr.score_texts(model, requests, "text").select("request_id", "received_at", "probability")
    return (
        scored.writeStream.queryName("stream_score_requests")
        .option("checkpointLocation", checkpoint)
        .format("parquet")
        .outputMode("append")
        .start(out)
    )
