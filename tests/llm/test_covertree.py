import numpy as np

from postsift.llm import covertree
from tests.test_components import brute

SCHEMA = "vec_id bigint, embedding array<double>, n_links string, part int"


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(covertree, "BLOCK", 300)
    monkeypatch.setattr(covertree, "LEAF", 50)
    rng = np.random.default_rng(11)
    rows = rng.normal(size=(900, 8))
    rows[:300] = rows[0] + rng.normal(size=(300, 8)) * 0.25
    rows[300:350] = rows[300] * rng.uniform(0.5, 2, (50, 1))
    data = [(i, r.tolist(), "x", 1) for i, r in enumerate(rows)]
    data += [(2000, None, "x", 1), (2001, [0.0] * 8, "x", 1), (2002, [float("inf")] * 8, "x", 1), (2003, [None] * 8, "x", 1)]
    got = {r.vec_id: r for r in covertree.near_duplicate_vectors(spark.createDataFrame(data, SCHEMA)).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = brute([(int(a), int(b)) for a, b in np.argwhere(linked)])
    assert {i: r.n_links for i, r in got.items()} == {i: int(linked[i].sum()) if i < 900 else 0 for i in got}
    assert {i: r.component_id for i, r in got.items()} == {i: want.get(i, i) for i in got}
    assert all(r.kept == (i == r.component_id) for i, r in got.items()) and len(got) == len(data)


def test_empty_table(spark):
    assert covertree.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
