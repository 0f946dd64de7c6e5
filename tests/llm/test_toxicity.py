import os

import numpy as np
from pyspark.sql import functions as F

from postsift.llm import toxicity

SCHEMA = "doc_id bigint, text string, label int, score string, terms int"


def test_block_search_equals_full_search():
    rng = np.random.default_rng(5)

    class Row:
        def __init__(self, i):
            self.id, self.label = i, int(rng.random() < 0.4)
            self.terms = sorted(rng.choice(40, rng.integers(0, 7), replace=False).tolist())
            self.counts = rng.integers(1, 5, len(self.terms)).tolist()

    class Table(list):
        collect = lambda self: self

    rows = Table(Row(i) for i in range(500))
    index = toxicity.build_index(rows, {t: t * 3 + 1 for t in range(40)}, 500, 40)
    by_id = {r.id: r for r in rows}
    full = np.zeros((len(index.ids), 40))
    for i, name in enumerate(index.ids):
        full[i, by_id[name].terms] = index.vector(np.array(by_id[name].terms), np.array(by_id[name].counts))
    for query in rows[:120]:
        if query.terms:
            q = np.zeros(40)
            q[query.terms] = index.vector(np.array(query.terms), np.array(query.counts))
            _, cosines = index.nearest(np.array(query.terms), np.array(query.counts))
            best = np.sort(full @ q)[::-1][: toxicity.NEAREST]
            assert np.allclose(cosines, best[best > 0], atol=1e-6)


def test_odd_rows_and_empty_tables(spark):
    insults = ["you rotten fool", "rotten fools all"] * 20
    examples = [(i, t, 1) for i, t in enumerate(insults)] + [(100 + i, "a quiet evening walk", 0) for i in range(60)]
    examples += [(900, None, 1), (901, "", 0), (902, "rotten", None), (903, "rotten", 7)]
    known = spark.createDataFrame(examples, "id bigint, text string, label int")
    rows = [(1, "rotten foolish thing", 0, "x", 1), (2, "a quiet walk", 1, "x", 1), (3, None, 1, "x", 1), (4, "", 1, "x", 1), (None, "Rotten! " * 200_000, 0, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in toxicity.score_texts(docs, known).collect()}
    assert got[1].score > 0.7 and got[None].score > 0.7 and got[2].score < 0.2
    assert got[3].score == got[4].score < 0.7 and got[3].evidence == []
    assert {e.label for e in got[1].evidence} == {1}
    assert toxicity.score_texts(docs.limit(0), known).collect() == []
    assert all(0 <= r.score <= 1 for r in toxicity.score_texts(docs, known.limit(0)).collect())


def test_held_out_examples(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    false, n = found.where("toxic = 0").agg(F.sum("predicted"), F.count("*")).first()
    assert false < 0.01 * n
    caught, n = found.where("toxic = 1").agg(F.sum("predicted"), F.count("*")).first()
    assert caught > 0.85 * n


def test_curve_rises_and_follows_the_labels():
    rng = np.random.default_rng(2)
    votes = rng.random(20_000)
    labels = (rng.random(20_000) < votes**2).astype(int)
    at, shares = toxicity.rising_curve(votes, labels)
    assert (np.diff(at) > 0).all() and (np.diff(shares) >= 0).all()
    assert np.abs(np.interp([0.2, 0.5, 0.8], at, shares) - [0.04, 0.25, 0.64]).max() < 0.05
