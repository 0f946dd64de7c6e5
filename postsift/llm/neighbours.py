"""Approximate nearest vectors along shifted space-filling curves.

Each ordering projects the vectors onto a few random directions, shifts them
and sorts them along a Hilbert curve, which keeps most near vectors near in
order. An ordering is cut into ranges. A query is compared with its own range
and with those beside it, as far as a fixed share of the table reaches; the
candidates of all orderings are merged and ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.joins import broadcast_if_small
from postsift.llm.vectors import matrix, usable_vectors

#: Directions of an ordering, bits of each, and bits that part vectors in the same place.
DIRECTIONS, BITS, TIES = 6, 9, 8
#: Share of the table that a query meets on either side in each ordering. Twelve orderings of vectors without clusters need 0.035 to 0.039 for a recall of 0.93, whatever their number.
REACH = 0.04
#: Queries whose scores are held at once.
QUERIES_AT_ONCE = 32


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of each row of non-negative integers below ``2 ** bits``."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ flip:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def _with_keys(vectors: DataFrame, orderings: int, seed: int) -> DataFrame:
    """``id, vector, tie, keys``: the place of each vector in every ordering."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1))
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            rng, keys = np.random.default_rng(seed), []
            for _ in range(orderings):
                axes = np.linalg.qr(rng.normal(size=(rows.shape[1], min(DIRECTIONS, rows.shape[1]))))[0]
                shifted = (unit @ axes * np.sqrt(rows.shape[1]) / 6 + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])).clip(0, 1 - 1e-9)
                keys.append(hilbert_keys((shifted * (1 << BITS)).astype(np.int64), BITS) << TIES | batch.column(2).to_numpy())
            listed = pa.ListArray.from_arrays(np.arange(0, len(rows) * orderings + 1, orderings), np.array(keys).T.ravel()) if len(rows) else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], names=["id", "vector", "tie", "keys"])

    tied = vectors.withColumn("tie", F.pmod(F.xxhash64("id"), F.lit(1 << TIES)))
    return tied.mapInArrow(of_batches, "id bigint, vector array<double>, tie bigint, keys array<bigint>")


def nearest(
    table: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", orderings: int = 12, window: int = 4096, seed: int = 42
) -> DataFrame:
    """``query_id, rank, id, score``: up to ``k`` of the other vectors with the largest inner product.

    Queries are the rows for which the SQL condition ``is_query`` on ``id``
    holds. Ties go to the smaller id. Rows that cannot be compared take no part,
    as in ``usable_vectors``; rows that repeat an id count as one. A table of
    at most ``window`` rows is searched in full. In larger tables a range has
    ``window`` rows or more, and a query meets the same share of the rows
    however many there are, so recall does not fall as the table grows, and
    time grows with the number of queries times that of rows.
    """
    keyed = _with_keys(usable_vectors(table, id_col, vector_col), orderings, seed).checkpoint()
    rows = keyed.count()
    # Longer ranges mean fewer copies of each query; 16 windows still fit into a task's memory.
    ranges = max(1, ceil(rows / min(max(window, rows * REACH / 2), 16 * window)))
    reach = ceil(REACH * ranges)
    placed = keyed.select("id", "vector", F.posexplode("keys").alias("ordering", "key"))
    shares = [i / ranges for i in range(1, ranges)]
    limits = F.percentile_approx("key", shares, 20 * ranges) if shares else F.array().cast("array<bigint>")
    bounds = placed.groupBy("ordering").agg(limits.alias("limits"))
    ranged = placed.join(broadcast_if_small(bounds), "ordering").withColumn("range", F.size(F.filter("limits", lambda x: x < F.col("key"))))
    beside = ranged.where(is_query).withColumn("range", F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1)))))
    met = ranged.withColumn("asks", F.lit(False)).unionByName(beside.withColumn("asks", F.lit(True))).select("ordering", "range", "asks", "id", "vector")

    def rank(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, rows = group["id"].to_numpy(), matrix(group["vector"])
        names, others = ids[~asks], rows[~asks]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        asking, queries = ids[asks], rows[asks]
        for at in range(0, len(asking) if len(names) else 0, QUERIES_AT_ONCE):
            some = queries[at : at + QUERIES_AT_ONCE]
            for name, query, scores in zip(asking[at:], some, some @ others.T):
                scores[names == name] = -np.inf
                # Equal vectors may differ in the last digits here, so near ties are scored again one by one.
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                best = np.flatnonzero(scores >= least - 1e-9 * abs(least) if least > -np.inf else scores > -np.inf)
                exact = np.einsum("ij,j->i", others[best], query)
                first = np.lexsort((names[best], -exact))[: k + 1]
                found.append((np.full(len(first), name), names[best][first], exact[first]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "id", "score"])

    met = met.groupBy("ordering", "range").applyInArrow(rank, "query_id bigint, id bigint, score double")
    merged = met.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return merged.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), "id % 20 = 0")
