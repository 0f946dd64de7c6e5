import os

import numpy as np
from pyspark.sql import functions as F

from postsift.llm import quality


def test_weights_have_the_least_loss():
    """No small change of the fitted weights lowers the objective that they minimise."""
    rng = np.random.default_rng(1)
    texts = [np.unique(rng.integers(1, 30, 8)) for _ in range(120)]
    good = np.array([len(np.intersect1d(t, range(1, 12))) > 2 for t in texts])
    ratios = quality.count_ratios(texts, good)
    old, quality.SETTLED, quality.PASSES = (quality.SETTLED, quality.PASSES), 1e-9, 3000
    weights, bias = quality.fit_weights(texts, good, ratios)
    quality.SETTLED, quality.PASSES = old

    def loss(weights, bias):
        rows = [weights[t] @ ratios[t] / np.linalg.norm(ratios[t]) + bias for t in texts]
        return (weights @ weights + bias * bias) / 2 + quality.COST * np.maximum(0, 1 - np.where(good, 1, -1) * rows).sum()

    least = loss(weights, bias)
    for _ in range(300):
        change = np.zeros(quality.PLACES)
        change[:30] = rng.normal(size=30) * 10.0 ** rng.integers(-4, 0)
        assert loss(weights + change, bias + rng.normal() * 1e-3) >= least - 1e-6


def test_parts_of_long_texts_agree(monkeypatch):
    text = "one two three " * 50 + "four four four five"
    whole = quality.indicators(text)
    monkeypatch.setattr(quality, "TEXT_PART", 20)
    assert (quality.indicators(text) == whole).all()
    assert quality.REPEATED in whole and quality.REPEATED not in quality.indicators("four four five")


def test_odd_rows_and_empty_tables(spark):
    examples = [(i, "a calm and clear report", 1) for i in range(40)] + [(50 + i, "buy buy now now cheap", 0) for i in range(40)]
    examples += [(900, None, 1), (901, "", 0), (902, "cheap", None), (903, "cheap", 7)]
    known = spark.createDataFrame(examples, "id bigint, text string, label int")
    rows = [(1, "a clear report", 0, "x"), (1, "a clear report", 0, "x"), (2, "buy cheap", 1, "x"), (3, None, 1, "x"), (4, " \n", 1, "x"), (None, "cheap " * 400_000, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, score string")
    model = quality.fit(known)
    got = quality.score_texts(docs, model).collect()
    assert len(got) == len(rows)
    score = {r.doc_id: r.score for r in got}
    assert score[1] > 0.7 > 0.5 > score[2] and score[None] < 0.5 and score[3] == score[4]
    assert quality.score_texts(docs.limit(0), model).collect() == []
    assert {r.score for r in quality.score_texts(docs, quality.fit(known.limit(0))).collect()} == {0.5}
    assert all(r.score > 0.9 for r in quality.score_texts(docs, quality.fit(known.where("label = 1"))).collect())


def test_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    share = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.05
