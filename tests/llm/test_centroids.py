import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm import centroids


def by_brute_force(rows, clusters, rounds, size):
    """Clusters and distances of ``(id, vector)`` rows from plain Python integers."""
    usable = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    vectors = [(i, [int(np.floor(256.0 * x)) for x in v]) for i, v in usable]
    points = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, p)), k) for k, p in enumerate(points))

    for _ in range(rounds):
        homes = [nearest(v)[1] for _, v in vectors]
        for k in set(homes):
            mine = [v for (_, v), home in zip(vectors, homes) if home == k]
            points[k] = [sum(c) // len(mine) for c in zip(*mine)]
    return sorted((i, k, d) for i, v in vectors for d, k in [nearest(v)]), points


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(9, 6))
    rows = [(i, (middles[i % 9] + spread * rng.normal(size=6)).tolist()) for i in range(900)]
    rows += [(7, rows[0][1]), (7, rows[0][1]), (901, [0.0] * 6)]
    # Rows that take no part.
    rows += [(950, None), (951, []), (952, [1.0] * 5), (953, [float("nan")] * 6), (954, [1.0, None] * 3), (955, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("distance", F.lit("x")).repartition(5)
    found, points = centroids.group_vectors(table, 12, 4, 6)
    want, want_points = by_brute_force(rows, 12, 4, 6)
    assert sorted(map(tuple, found.collect())) == want
    assert points == want_points


def test_few_and_tied_vectors(spark):
    # Every vector lies as far from one centroid as from the next.
    rows = [(i, [float(i % 3), 0.0]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for clusters in (1, 2, 40):
        found, points = centroids.group_vectors(table, clusters, 2, 2)
        want, want_points = by_brute_force(rows, clusters, 2, 2)
        assert (sorted(map(tuple, found.collect())), points) == (want, want_points)
    found, points = centroids.group_vectors(table.limit(0), 4, 2, 2)
    assert found.collect() == [] and points == []


def test_whole_table(spark, odd_dir):
    got = centroids.embedding_clusters(spark, odd_dir).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    want, points = by_brute_force(rows, 40, 5, 64)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert {r.inertia for r in got} == {sum(d for _, _, d in want)}
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, points[r.cluster])).encode()).hexdigest() for r in got)
    assert all(r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster) for r in got)
