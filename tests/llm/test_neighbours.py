import os

import numpy as np
import pyarrow as pa

from postsift.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def test_curve_visits_every_cell_once_and_moves_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_odd_rows(spark):
    rows = [(i, [1.0, float(i % 3)], "x", 1) for i in range(40)]
    rows += [(40, None, "x", 1), (60, [0.0, 0.0], "x", 1), (80, [float("nan"), 1.0], "x", 1), (100, [None, 1.0], "x", 1), (120, [1.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(table, "id % 20 = 0", k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got if r.query_id == 0] == [1, 2, 3, 4, 5]
    assert [r.vec_id for r in got if r.query_id == 20] == [2, 5, 8, 11, 14]
    assert {r.query_id for r in got} == {0, 20}
    assert neighbours.nearest(table.limit(0), "id % 20 = 0").collect() == []


def test_recall(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    data = table.select("vec_id", "embedding").toPandas()
    ids, rows = data.vec_id.to_numpy(), np.stack(data.embedding).astype(float)
    found = {}
    for r in neighbours.nearest(table, "id % 20 = 0", window=256).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[q], -np.inf, rows @ rows[q])
        hits += len(found[ids[q]] & set(ids[np.argsort(-scores)[:20]]))
    assert hits >= 0.9 * 20 * len(found)


def test_recall_where_a_range_is_a_small_part_of_the_table(spark):
    rows = np.random.default_rng(5).normal(size=(20_000, 64)).round(3)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))
    found = {}
    for r in neighbours.nearest(table, "id % 500 = 0", window=100).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 40
    hits = sum(len(ids & set(np.argsort(-(rows @ rows[q]))[1:21])) for q, ids in found.items())
    assert hits >= 0.9 * 20 * len(found)
