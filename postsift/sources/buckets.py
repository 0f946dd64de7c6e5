"""Hour-bucketed outputs: ``run=ID/day=DD/hour=HH`` folders plus a bucket manifest.

Every run writes into a folder of its own and never touches files of an earlier
one. Next to the data, the ``_buckets`` table records each processed bucket
(``day``, ``hour``, ``rows`` written, the ``run`` that holds them, when it
finished). It is an append-only log written after the data of those buckets has
been committed, and the newest entry of a bucket counts. The manifest therefore
says which files are the output. Left out are

* buckets a job never finished (a stop between the data and manifest write),
* what earlier runs wrote for buckets that a later run processed again, even if
  that one kept no rows.

Text exports use the same manifest for folders that are written only once.

Spark's file listing skips ``_``-prefixed folders, so the manifest never
appears as data. The manifest has one row per hour bucket, so its size is
bounded by the time span the output covers, not by the data volume; that is
what makes broadcasting it in readers safe.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_COLUMNS = ["day", "hour"]
MANIFEST = "_buckets"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("run", T.StringType()),
    ]
)


def manifest_path(path: str) -> str:
    return f"{path.rstrip('/')}/{MANIFEST}"


def bucket_condition(buckets: list[tuple[str, str]]) -> Column:
    """A pushable predicate selecting the listed ``(day, hour)`` buckets.

    Written as one ``day = d AND hour IN (...)`` term per day, so it prunes
    ``day=/hour=`` folders at listing time and Parquet row groups by statistics.
    """
    by_day: dict[str, set[str]] = {}
    for day, hour in buckets:
        by_day.setdefault(day, set()).add(hour)
    cond = F.lit(False)
    for day, hours in sorted(by_day.items()):
        cond = cond | ((F.col("day") == day) & F.col("hour").isin(sorted(hours)))
    return cond


def bucket_table(spark: SparkSession, buckets: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(sorted(set(buckets)), "day string, hour string")


def list_buckets(df: DataFrame) -> list[tuple[str, str]]:
    """The distinct ``(day, hour)`` buckets of a DataFrame, sorted.

    At most 24 per day of data, so collecting them is bounded by the span.
    """
    rows = df.select(*BUCKET_COLUMNS).distinct().collect()
    return sorted((r["day"], r["hour"]) for r in rows)


def bucket_summary(df: DataFrame, kept: Column) -> dict[tuple[str, str], int]:
    """Rows of ``df`` passing ``kept`` in each of its hour buckets (0 where none pass).

    One aggregate gives both the list of buckets and what each will hold; the
    result has one entry per hour, so it is bounded by the span, not the data.
    """
    rows = df.groupBy(*BUCKET_COLUMNS).agg(F.count_if(F.coalesce(kept, F.lit(False))).alias("rows")).collect()
    return {(r["day"], r["hour"]): int(r["rows"]) for r in rows}


def new_run() -> str:
    """A name for a run's own folder."""
    return uuid.uuid4().hex[:12]


def write_bucket_data(df: DataFrame, path: str, fmt: str = "parquet", run: str | None = None) -> None:
    """Write rows into the ``day=/hour=`` folders of a run, by default one of its own.

    They are no part of the output until :func:`record_buckets` names them. The
    ``rebalance`` hint, at the session's shuffle width, hashes each bucket to one
    writing task (one file per bucket, not one per input task), and adaptive
    execution splits a bucket holding a large share of the rows across several
    tasks.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.hint("rebalance", width, *BUCKET_COLUMNS)
        .write.mode("append")
        .partitionBy(*BUCKET_COLUMNS)
        .format(fmt)
        .save(f"{path.rstrip('/')}/run={run or new_run()}")
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest manifest entry of every finished bucket, or ``None`` when there is none.

    The manifest is an append-only log; a rerun appends newer entries, and the
    newest entry of a bucket is the one that counts.
    """
    try:
        log = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(path))
    except AnalysisException:
        return None
    latest = log.groupBy(*BUCKET_COLUMNS).agg(
        F.max_by("rows", "finished_at").alias("rows"), F.max_by("run", "finished_at").alias("run"), F.max("finished_at").alias("finished_at")
    )
    return latest.where(F.col("rows").isNotNull())


def finished_buckets(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    manifest = read_manifest(spark, path)
    if manifest is None:
        return []
    return list_buckets(manifest)


def record_buckets(path: str, counts: DataFrame | dict, spark: SparkSession | None = None, run: str | None = None) -> None:
    """Append manifest entries for newly finished buckets, whose rows lie in the folder of ``run``.

    ``counts`` is a DataFrame of ``day, hour, rows`` or a ``{(day, hour): rows}``
    dict (then ``spark`` is needed to write it). Null ``rows`` mark a bucket as
    unfinished again, as a job does before it rewrites the bucket. Counts are
    finished by tasks of their own before one task writes them to a file.
    """
    finished = datetime.now(timezone.utc).replace(tzinfo=None)
    if isinstance(counts, dict):
        counts = spark.createDataFrame(
            [(d, h, n) for (d, h), n in sorted(counts.items())], "day string, hour string, rows bigint"
        )
    entries = counts.select(
        "day", "hour", F.col("rows").cast("bigint").alias("rows"), F.lit(finished).cast("timestamp").alias("finished_at"),
        F.lit(run).cast("string").alias("run"),
    )
    entries.repartition(1).write.mode("append").parquet(manifest_path(path))


def bucket_counts(spark: SparkSession, rows: DataFrame, buckets: list[tuple[str, str]]) -> DataFrame:
    """``day, hour, rows``: rows per listed bucket, 0 for a listed bucket ``rows`` lacks.

    Counted from the plan that produced the written rows, which reads only the
    columns its filter needs; the listed buckets join as a broadcast table
    bounded by the hours listed.
    """
    counts = rows.groupBy(*BUCKET_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return F.broadcast(bucket_table(spark, buckets)).join(counts, BUCKET_COLUMNS, "left").select(
        *BUCKET_COLUMNS, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Rows of the finished, non-empty buckets of a bucketed output.

    ``schema`` must include ``day`` and ``hour`` as strings so ``02`` is not read as 2.
    """
    manifest = read_manifest(spark, path)
    if manifest is None:
        return spark.createDataFrame([], schema)
    live = manifest.where(F.col("rows") > 0).select("run", *BUCKET_COLUMNS)
    runs = [r["run"] for r in live.select("run").distinct().collect()]  # no more than there are buckets
    if not runs:
        return spark.createDataFrame([], schema)
    data = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).format(fmt).load(path)
    return data.where(F.col("run").isin(runs)).join(F.broadcast(live), ["run", *BUCKET_COLUMNS], "left_semi").drop("run")
