"""Vectors grouped around centroids, with every comparison exact in integers.

Components become integers, so sums, centroids and distances are the same on
any partitioning. Each vector remembers its centroid, the second nearest one,
and bounds on both distances, which the centroids' moves widen from round to
round. While the bounds settle the matter no distance is computed. Otherwise
the search starts from the closer of the two remembered centroids and scans
that one's neighbours outwards. Only centroids within the vector's distance
to the start plus that to the second nearest one found so far can matter, so
the ball shrinks with every better one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.llm.vectors import matrix

#: Margin of the bounds, far above the error of double precision.
SLACK = 1e-9
STATE = ["home", "second", "upper", "lower", "distance"]


def squared(rows: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to a centroid, or to one centroid each."""
    gaps = rows - centroid
    return np.einsum("ij,ij->i", gaps, gaps)


class Centroids:
    """Integer centroids, each with the others sorted by distance, and how far each has moved."""

    def __init__(self, points: list[list[int]], before: Centroids | None = None):
        self.points = np.array(points, dtype=np.int64)
        gaps = np.sqrt([squared(self.points, p) for p in self.points])
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half = self.gaps[:, 0] / 2 if len(points) > 1 else np.full(1, np.inf)
        self.moved = np.sqrt(squared(self.points, before.points)) if before else np.zeros(len(points))
        others = [np.delete(self.moved, i).max(initial=0) for i in range(len(points))]
        self.others_moved = np.array(others)

    def assign(self, rows: np.ndarray, state: list[np.ndarray]) -> None:
        """Bring ``state`` (the arrays named in ``STATE``) up to date with the centroids' last move."""
        home, second, upper, lower, distance = state
        upper += self.moved[home]
        lower -= self.others_moved[home]
        distance[:] = squared(rows, self.points[home])
        open_ = np.flatnonzero(self.unsettled(home, upper, lower))
        upper[open_] = np.sqrt(distance[open_])
        open_ = open_[self.unsettled(home[open_], upper[open_], lower[open_])]
        if len(self.points) == 1 or not len(open_):
            return
        # Best and second best as (distance, number) pairs, so that ties go to the smaller number.
        best, runner = home[open_], second[open_]
        near, far = distance[open_], squared(rows[open_], self.points[runner])
        swap = (far < near) | (far == near) & (runner < best)
        best, runner = np.where(swap, runner, best), np.where(swap, best, runner)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        for start in np.unique(best):
            self.search(start, rows[open_], np.flatnonzero(best == start), best, runner, near, far)
        home[open_], second[open_], distance[open_] = best, runner, near
        upper[open_], lower[open_] = np.sqrt(near), np.sqrt(far)

    def unsettled(self, home: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        return upper >= np.maximum(lower, self.half[home]) * (1 - SLACK) - SLACK

    def search(self, start: int, rows: np.ndarray, at: np.ndarray, best, runner, near, far) -> None:
        """Scan the neighbours of ``start``, the best centroid known for the rows ``at``, from the nearest on."""
        from_start, known = np.sqrt(near), runner.copy()
        for other, gap in zip(self.order[start], self.gaps[start]):
            at = at[gap <= (from_start[at] + np.sqrt(far[at])) * (1 + SLACK)]
            if not len(at):
                return
            new = at[known[at] != other]
            found = squared(rows[new], self.points[other])
            first = (found < near[new]) | (found == near[new]) & (other < best[new])
            next_ = ~first & ((found < far[new]) | (found == far[new]) & (other < runner[new]))
            i, j = new[first], new[next_]
            runner[i], far[i] = best[i], near[i]
            best[i], near[i] = other, found[first]
            runner[j], far[j] = other, found[next_]


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, vector`` with components ``floor(scale * x)``, of the rows that take part in grouping."""
    most = int((2**62 / size) ** 0.5) // 2  # squared distances then fit in 63 bits
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < min(most, 2**31 - 1) // scale))
    rows = rows.where((F.size("vector") == size) & F.coalesce(usable, F.lit(False)))
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def _assigner(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"]).astype(np.int64)
            state = [batch[name].to_numpy(zero_copy_only=False).copy() for name in STATE]
            if len(rows):
                centroids.assign(rows, state)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], *map(pa.array, state)], names=["id", "vector", *STATE])

    return assign


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``home, place, total`` of each batch: its vectors' sum in every component, and their number at place -1."""
    for batch in batches:
        home, rows = batch["home"].to_numpy(), matrix(batch["vector"]).astype(np.int64)
        for cluster in np.unique(home):
            mine = rows[home == cluster]
            totals = np.append(mine.sum(axis=0), len(mine))
            places = np.append(np.arange(rows.shape[1]), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(totals), cluster)), pa.array(places), pa.array(totals)], names=["home", "place", "total"]
            )


def moved_centroids(assigned: DataFrame, points: list[list[int]]) -> list[list[int]]:
    """The exact floored means of the vectors at each centroid; one without vectors stays.

    Batches are summed in their tasks, so only numbers reach the driver: one for
    each component of each centroid.
    """
    sums = assigned.select("home", "vector").mapInArrow(_sum_batches, "home bigint, place bigint, total bigint")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    found = {(r.home, r.place): int(r.total) for r in sums.groupBy("home", "place").agg(total).collect()}
    return [
        [found[i, p] // found[i, -1] for p in range(len(point))] if (i, -1) in found else point for i, point in enumerate(points)
    ]


def group_vectors(
    table: DataFrame,
    clusters: int,
    rounds: int,
    size: int,
    seed: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of each vector, and the final centroids.

    The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256. Each round assigns every vector to its nearest centroid, by squared
    distance and then number, and moves the centroids to the floored means of
    their vectors. A last assignment follows the last round.

    Vectors that are null, of another length than ``size``, or hold null,
    non-finite or huge components (whose squared distances exceed 63 bits) take
    no part. Rows that repeat an id are vectors of their own. With fewer vectors
    than ``clusters`` there are as many centroids as vectors; an empty table
    gives an empty result and no centroids.
    """
    vectors = integer_vectors(table, id_col, vector_col, size, scale)
    by_hash = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector"]
    points = [list(r.vector) for r in vectors.orderBy(*by_hash).limit(clusters).collect()]
    schema = T.StructType(
        [
            *vectors.schema,
            *(T.StructField(name, T.LongType()) for name in STATE[:2]),
            *(T.StructField(name, T.DoubleType()) for name in STATE[2:4]),
            T.StructField(STATE[4], T.LongType()),
        ]
    )
    unknown = [F.lit(0), F.lit(min(1, len(points) - 1)), F.lit(float("inf")), F.lit(0.0), F.lit(0)]
    state = vectors.select("*", *(v.cast(schema[n].dataType).alias(n) for n, v in zip(STATE, unknown)))
    centroids, before = None, state
    for round_ in range(rounds + 1 if points else 0):
        centroids = Centroids(points, centroids)
        before, state = state, state.mapInArrow(_assigner(centroids), schema)
        if round_ < rounds:
            # Lost partitions are computed again from the table, so a cache is enough between rounds.
            points = moved_centroids(state.persist(), points)
            before.unpersist()
    found = state.select(F.col("id").alias(id_col), F.col("home").cast("int").alias("cluster"), "distance").checkpoint()
    before.unpersist()
    return found, points


def embedding_clusters(spark: SparkSession, root: str, clusters: int = 40, rounds: int = 5, size: int = 64) -> DataFrame:
    """The whole ``embeddings`` table in clusters, with each cluster's inertia and a digest of its centroid."""
    found, points = group_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), clusters, rounds, size)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    about = [(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()]
    # One row for each centroid.
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
