"""Differences between two saved runs of a corpus extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.plans.corpus import CANONICAL_SCHEMA
from postsift.sources.csv import read_corpus_csv

log = logging.getLogger("postsift")


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each different row of ``old`` whose number of copies differs in ``new``, with both as ``old_rows`` and ``new_rows``.

    Rows are the same when all columns of ``old`` are equal; null equals null,
    but not an empty string. Copies are counted before they are shuffled.
    """
    columns = old.columns
    copies = lambda df, a, b: df.select(*columns, F.lit(a).alias("old_rows"), F.lit(b).alias("new_rows"))
    counted = copies(old, 1, 0).unionByName(copies(new, 0, 1)).groupBy(*columns)
    return counted.agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")).where("old_rows <> new_rows")


def difference_totals(differences: DataFrame) -> dict[str, int]:
    """How many rows the new run ``added`` and how many it ``removed``, copies included."""
    change = F.col("new_rows") - F.col("old_rows")
    totals = differences.agg(F.sum(F.greatest(change, F.lit(0))).alias("added"), F.sum(F.greatest(-change, F.lit(0))).alias("removed"))
    return {name: n or 0 for name, n in totals.first().asDict().items()}


def compare_runs(spark: SparkSession, old: str, new: str, out: str) -> DataFrame:
    """Compare two corpora that an extract job saved as CSV; write, report and return their differences."""
    runs = [read_corpus_csv(spark, path, CANONICAL_SCHEMA) for path in (old, new)]
    row_differences(*runs).write.mode("errorifexists").parquet(out)
    differences = spark.read.parquet(out)
    log.info("compare_runs: %s", difference_totals(differences))
    return differences
