"""Encoder, fitting, tuning, persistence and scoring."""

import hashlib
import json

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from postsift.operators import model as lr
from postsift.operators.features import HASHED_TOKENS, TextEmbedder, embed_arrays
from postsift.plans import training


def python_counts(text, width=256):
    out = np.zeros(width)
    for token in text.split():
        out[int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % width] += 1
    return out


def test_hashed_tokens_match_python(spark):
    texts = ["a b a", "  Şu metin\tşu ", "", "ﬁ ❤️ ❤️"]
    df = spark.createDataFrame([(t,) for t in texts], "tweet string")
    got = [np.array(r.e) for r in embed_arrays(df, "tweet", "e", HASHED_TOKENS).collect()]
    for t, g in zip(texts, got):
        assert np.array_equal(g, python_counts(t))


def corpus(spark, n=400):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        label = i % 2
        words = rng.choice(["kedi", "köpek", "ev", "yol"] if label else ["haber", "son", "dakika", "ev"], size=6)
        rows.append((" ".join(words), label, i))
    return spark.createDataFrame(rows, "tweet string, label int, copy long")


def features(spark):
    return training.encoded(corpus(spark)).withColumn("fold", (F.col("copy") % 5) / 5.0).cache()


def test_tune_reports_every_point_and_picks_one(spark):
    rows = lr.tune(features(spark), points=lr.grid(), parallelism=2)
    assert len(rows) == 18 and sum(r["chosen"] for r in rows) == 1
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r["reg_param"], r["max_iter"]), set()).add(r["validation_auc"])
        assert 0.0 <= r["validation_auc"] <= 1.0
    assert all(len(v) == 1 for v in by_pair.values())
    assert next(r for r in rows if r["chosen"])["threshold"] == 0.5


def test_save_load_and_score_agree(spark, tmp_path):
    feats = features(spark)
    clf = lr.fit(feats, 0.01, 100)
    model = lr.pipeline_model(TextEmbedder(inputCol="tweet", encoder=json.dumps(HASHED_TOKENS)), clf)
    lr.save_model(model, str(tmp_path / "m"))
    loaded = lr.load_model(str(tmp_path / "m"))
    assert loaded.stages[0].spec() == HASHED_TOKENS
    texts = spark.createDataFrame([(1, "kedi ev"), (2, None), (3, "kedi ev"), (4, "haber son")], "request_id long, text string")
    a = {r.request_id: r.probability for r in lr.score_texts(model, texts).collect()}
    b = {r.request_id: r.probability for r in lr.score_texts(loaded, texts.repartition(3)).collect()}
    assert a == b
    assert a[2] is None and a[1] == a[3] and a[1] > 0.5 > a[4]


def test_fit_matches_mllib_objective(spark):
    feats = features(spark)
    model = lr.fit(feats, 0.01, 10000, tol=1e-12)
    rows = feats.select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    w, b = model.coefficients.toArray(), model.intercept
    s = x.std(axis=0, ddof=1)

    def grad(w, b):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        g = x.T @ (p - y) / len(y) + 0.01 * w * s * s
        return g, np.mean(p - y)

    g, gb = grad(w, b)
    assert np.max(np.abs(g[s > 0])) < 1e-5 and abs(gb) < 1e-5
    assert np.all(w[s == 0] == 0)


def test_train_and_score_queries(spark, sf_dir, tmp_path):
    report = training.train(spark, sf_dir, str(tmp_path))
    assert report["threshold"] == 0.5 and report["max_iter"] == 50000
    assert report["test_auc"] >= 0.9
    for k in ("train_accuracy", "test_accuracy", "test_weighted_f1", "test_auc"):
        assert 0.0 <= report[k] <= 1.0
    scores = training.score_texts(spark, sf_dir, model_path=str(tmp_path / "model")).collect()
    assert all(r.probability is None or 0.0 <= r.probability <= 1.0 for r in scores)
    points = sorted((r.point, r.fpr, r.tpr) for r in spark.read.parquet(str(tmp_path / "roc" / "points")).collect())
    assert points[0] == (0, 0.0, 0.0) and points[-1][1:] == (1.0, 1.0)
    months = training.recall_by_month(spark, sf_dir, model_path=str(tmp_path / "model")).collect()
    assert all(r.recall == r.recognised / r.posts and 0 <= r.mean_probability <= 1 for r in months)
    assert {r.period: r.recall for r in months}["2020-01"] >= 0.6


def test_train_from_saved_corpora(spark, sf_dir, tmp_path):
    got = training.train_from_saved_corpora(spark, sf_dir, str(tmp_path / "all")).first()
    sizes = {r.label: r.examples for r in training.class_counts(spark, sf_dir).collect()}
    assert (got.flagged_rows, got.verified_rows) == (sizes[1], sizes[0])
    assert got.train_rows + got.test_rows == 2 * min(sizes.values())
    assert training.score_texts(spark, sf_dir, model_path=str(tmp_path / "all" / "model")).count() > 0
    corpora = [str(tmp_path / "all" / name) for name in ("flagged", "verified")]
    capped = training.train_from_corpora(spark, *corpora, str(tmp_path / "capped"), limit=50)
    assert (capped["flagged_rows"], capped["verified_rows"], capped["train_rows"] + capped["test_rows"]) == (50, 50, 100)


def test_load_examples_caps_each_class(spark, tmp_path):
    from postsift.plans.corpus import extract_flagged
    from postsift.sources.csv import write_quoted_csv

    rows = [("tr", "false", "2020-01-0%d" % (i % 9 + 1), None if i == 0 else f"metin {i % 4}") for i in range(30)]
    posts = spark.createDataFrame(rows, "tweet_language string, is_retweet string, tweet_time string, tweet_text string")
    for c in ("user_profile_description", "follower_count", "following_count", "account_creation_date"):
        posts = posts.withColumn(c, F.lit(None).cast("string"))
    write_quoted_csv(extract_flagged(posts), str(tmp_path / "pos"))
    every = training.load_examples(spark, str(tmp_path / "pos"), 1)
    assert every.count() == 29 and {r.label for r in every.collect()} == {1}
    capped = sorted(tuple(r) for r in training.load_examples(spark, str(tmp_path / "pos"), 1, limit=10).collect())
    assert len(capped) == 10
    again = training.load_examples(spark, str(tmp_path / "pos"), 1, limit=10, seed=42)
    assert sorted(tuple(r) for r in again.collect()) == capped


def test_embedder_can_normalize_first(spark):
    df = spark.createDataFrame([("ISPARTA  İzmir",), ("ısparta izmir",)], "tweet string")
    embedder = TextEmbedder(inputCol="tweet", outputCol="v", normalize=True)
    vectors = [r.v.toArray().tolist() for r in embedder.transform(df).collect()]
    assert vectors[0] == vectors[1]


def test_uncased_encoder_ignores_case(spark):
    df = spark.createDataFrame([("Kedi ISPARTA",), ("kedi ısparta",)], "tweet string")
    spec = {**HASHED_TOKENS, "uncased": True}
    got = [r.e for r in embed_arrays(df, "tweet", "e", spec).collect()]
    assert got[0] == got[1]
    cased = [r.e for r in embed_arrays(df, "tweet", "e", HASHED_TOKENS).collect()]
    assert cased[0] != cased[1]


def test_score_distribution_covers_every_scored_text(spark, sf_dir, tmp_path):
    training.train(spark, sf_dir, str(tmp_path))
    hist = training.score_distribution(spark, sf_dir, model_path=str(tmp_path / "model")).collect()
    assert len(hist) == 60 and all(r.rows >= 0 for r in hist)
    by_source = {}
    for r in hist:
        by_source[r.source] = by_source.get(r.source, 0) + r.rows
    examples = {r.label: r.examples for r in training.class_counts(spark, sf_dir).collect()}
    assert by_source["flagged"] == examples[1] and by_source["verified"] == examples[0]
    assert by_source["archive"] == training.score_archive_posts(spark, sf_dir, model_path=str(tmp_path / "model")).count()
