"""Training-corpus preparation, model training, evaluation and scoring.

The two class corpora feed everything here: positives are the flagged
January extract's posts with text (label 1), negatives the verified extract's
posts with text (label 0). Their texts are the examples; nothing else about
the authors is used.

* ``class_counts``, ``build_training_corpus``, ``cap_examples``,
  ``train_test_split``: count, balance, cap and split the examples with
  seeded, partition-independent choices.
* ``classifier_accuracy``, ``weighted_f1``, ``roc_curve``, ``area_under_roc``,
  ``binned_roc_curve``, ``export_roc``: evaluation of scored examples. Over the
  raw tables the score is a simple stand-in (text length in code points over
  280, capped at 1), so the metrics jobs can be checked without a model.
* ``fit_classifier``, ``tune_classifier``, ``train_classifier``: logistic
  regression on encoded texts; training saves the tuned model with its encoder
  spec, and the test ROC.
* ``score_texts``, ``score_archive_posts``: apply a saved model to new text.

A score measures how much a text resembles the flagged corpus over the
verified one at a 50/50 prior; it is not a calibrated statement about a person.
"""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.columns import full_text, text_score
from postsift.operators import aggregations as agg
from postsift.operators import calibration, metrics, model as lr, sampling
from postsift.operators.features import HASHED_TOKENS, TextEmbedder, embed_arrays
from postsift.operators.filters import archive_original
from postsift.operators.projections import with_label
from postsift.plans.corpus import (
    extract_flagged,
    extract_flagged_by_month,
    extract_verified,
    run_extract_flagged,
    run_extract_verified,
)
from postsift.sources import tables
from postsift.sources.workspace import fresh_dir

log = logging.getLogger("postsift")

SEED = 42
THRESHOLDS = [0.5, 0.7, 0.9]
# Salt of the hold-out inside the training rows used by the grid search.
FOLD_SALT = 0xF01D
# Salt of the training rows that set the calibration instead of the classifier.
CALIBRATION_SALT = 0xCA11


def candidates(spark: SparkSession, root: str, language: str = "tr", period: str = "2020-01") -> DataFrame:
    """``tweet, label`` of every example before balancing; null texts dropped, repeats kept."""
    positives = extract_flagged(tables.flagged_posts(spark, root), language, period)
    negatives = extract_verified(tables.archive_posts(spark, root), language)
    return with_label(positives.where(F.col("tweet_text").isNotNull()), 1).unionByName(
        with_label(negatives.where(F.col("tweet_text").isNotNull()), 0)
    )


def load_examples(spark: SparkSession, path: str, label: int, limit: int = 0, seed: int = SEED) -> DataFrame:
    """``tweet, label`` from a class corpus written by an extract job, null texts dropped.

    With ``limit`` the class keeps ``min(limit, size)`` rows chosen by seeded
    hash, the same on any partitioning (see ``operators.sampling``).
    """
    from postsift.plans.corpus import CANONICAL_SCHEMA
    from postsift.sources.csv import read_corpus_csv

    rows = with_label(read_corpus_csv(spark, path, CANONICAL_SCHEMA).where(F.col("tweet_text").isNotNull()), label)
    if not limit:
        return rows
    folded = sampling.fold_copies(rows)
    return sampling.take_per_class(folded, limit, seed).select("tweet", F.col("label").cast("int").alias("label"))


def scored_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate with the stand-in length score."""
    return candidates(spark, root).select("label", "tweet", text_score("tweet").alias("score"))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return agg.class_counts(candidates(spark, root))


def balanced_corpus(spark: SparkSession, root: str, seed: int = SEED, limit: int = 0) -> DataFrame:
    """``tweet, label, copy``: equal numbers of examples per class, logging the counts."""
    chosen, sizes, quota = sampling.balance_classes(candidates(spark, root), seed=seed, limit=limit)
    log.info("class sizes: %s; keeping %d per class", sizes, quota)
    return chosen.select("tweet", F.col("label").cast("int").alias("label"), "copy")


def build_training_corpus(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return balanced_corpus(spark, root, seed).select("tweet", "label")


def cap_examples(spark: SparkSession, root: str, limit: int = 1000, seed: int = SEED) -> DataFrame:
    return balanced_corpus(spark, root, seed, limit).select("tweet", "label")


def split_corpus(spark: SparkSession, root: str, train: float = 0.75, seed: int = SEED) -> DataFrame:
    """The balanced corpus with ``side``; copies of a text may fall on both sides."""
    return sampling.train_test_split(balanced_corpus(spark, root, seed), train, seed)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return split_corpus(spark, root).select("tweet", "label", "side")


# --------------------------------------------------------------------------
# Metrics over the stand-in score
# --------------------------------------------------------------------------


def classifier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(scored_examples(spark, root), THRESHOLDS)


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_f1(scored_examples(spark, root), THRESHOLDS)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(scored_examples(spark, root))


def area_under_roc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.area_under_roc(scored_examples(spark, root))


def binned_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.binned_roc_curve(scored_examples(spark, root))


def write_roc(points: DataFrame, path: str) -> DataFrame:
    """Keep the points as a table under ``path/points`` and the one-line form under ``path/line``."""
    points.write.mode("errorifexists").parquet(f"{path}/points")
    stored = points.sparkSession.read.parquet(f"{path}/points")
    line = metrics.roc_line(stored)
    line.coalesce(1).write.mode("errorifexists").text(f"{path}/line")
    return line


def export_roc(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "export_roc")
    write_roc(metrics.roc_curve(scored_examples(spark, root)), out)
    return spark.read.text(f"{out}/line").select(F.col("value").alias("roc"))


# --------------------------------------------------------------------------
# Models
# --------------------------------------------------------------------------


def encoded(corpus: DataFrame, spec: dict = HASHED_TOKENS, text: str = "tweet") -> DataFrame:
    """Adds ``features`` with the encoder ``spec``."""
    return TextEmbedder(inputCol=text, outputCol="features", encoder=json.dumps(spec)).transform(corpus)


def fit_classifier(spark: SparkSession, root: str, reg_param: float = 0.01) -> DataFrame:
    """Weights of one tightly converged fit on the balanced corpus: ``slot`` 0..width-1, and -1 for the intercept."""
    features = encoded(balanced_corpus(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    model = lr.fit(features, reg_param, max_iter=10000, tol=1e-12)
    features.unpersist()
    weights = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())] + [(-1, float(model.intercept))]
    return spark.createDataFrame(weights, "slot int, weight double")


def _with_fold(df: DataFrame, seed: int, salt: int = FOLD_SALT, name: str = "fold") -> DataFrame:
    u = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "label", "tweet", "copy"), F.lit(1 << 30)) / float(1 << 30)
    return df.withColumn(name, u)


def tuning_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["reg_param"], r["max_iter"], r["threshold"], r["validation_auc"], r["chosen"]) for r in rows],
        "reg_param double, max_iter int, threshold double, validation_auc double, chosen boolean",
    )


def tune_classifier(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Validation area under ROC of each of the 18 grid points."""
    train = split_corpus(spark, root, seed=seed).where(F.col("side") == "train")
    features = _with_fold(encoded(train), seed).persist(StorageLevel.MEMORY_AND_DISK)
    rows = lr.tune(features, seed=seed)
    features.unpersist()
    best = next(r for r in rows if r["chosen"])
    log.info("best: reg_param %s, max_iter %s, threshold %s", best["reg_param"], best["max_iter"], best["threshold"])
    return tuning_table(spark, rows)


def train(spark: SparkSession, root: str, out: str, seed: int = SEED, spec: dict = HASHED_TOKENS) -> dict:
    """Train on the balanced corpus of the tables in ``root``; see :func:`train_on`."""
    return train_on(split_corpus(spark, root, seed=seed), out, seed, spec)


def train_from_corpora(
    spark: SparkSession, flagged: str, verified: str, out: str, limit: int = 0, seed: int = SEED, spec: dict = HASHED_TOKENS
) -> dict:
    """Train from two corpora that the extract jobs saved as CSV; see :func:`train_on`.

    ``limit`` caps the rows of each class, 0 keeps all. The report also holds
    ``flagged_rows`` and ``verified_rows``, the class sizes before balancing.
    """
    examples = load_examples(spark, flagged, 1, limit, seed).unionByName(load_examples(spark, verified, 0, limit, seed))
    chosen, sizes, _ = sampling.balance_classes(examples, seed=seed)
    corpus = chosen.select("tweet", F.col("label").cast("int").alias("label"), "copy")
    report = train_on(sampling.train_test_split(corpus, seed=seed), out, seed, spec)
    return report | {"flagged_rows": sizes[1], "verified_rows": sizes[0]}


def train_on(split: DataFrame, out: str, seed: int = SEED, spec: dict = HASHED_TOKENS) -> dict:
    """Train, tune, evaluate and save; returns the report as a dict.

    ``split`` holds ``tweet, label, copy`` and the ``side`` of each row. Writes
    the tuned model (with its encoder) to ``out/model`` and the test ROC points
    to ``out/roc/points``. Texts are embedded once and cached for all fits.
    """
    features = _with_fold(encoded(split, spec), seed).persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = features.where(F.col("side") == "train")
    test_rows = features.where(F.col("side") == "test")
    rows = lr.tune(train_rows, seed=seed)
    best = next(r for r in rows if r["chosen"])
    classifier = lr.fit(train_rows, best["reg_param"], best["max_iter"], best["threshold"])
    embedder = TextEmbedder(inputCol="tweet", outputCol="features", encoder=json.dumps(spec))
    model = lr.pipeline_model(embedder, classifier)
    lr.save_model(model, f"{out}/model")
    threshold = best["threshold"]
    train_scored = lr.positive_probability(classifier, train_rows)
    test_scored = lr.positive_probability(classifier, test_rows).persist(StorageLevel.MEMORY_AND_DISK)
    train_acc = metrics.accuracy(train_scored, [threshold]).first()
    # One confusion pass over the test rows gives their count, accuracy and weighted F1.
    test_f1 = metrics.weighted_f1(test_scored, [threshold]).first()
    test_n = test_f1["tp"] + test_f1["fp"] + test_f1["fn"] + test_f1["tn"]
    test_acc = {"rows": test_n, "accuracy": (test_f1["tp"] + test_f1["tn"]) / test_n if test_n else None}
    cum = metrics.cumulative_counts(test_scored).persist(StorageLevel.MEMORY_AND_DISK)
    auc = metrics.area_from(cum).first()["area"]
    metrics.points_from(cum, cum).write.mode("errorifexists").parquet(f"{out}/roc/points")
    cum.unpersist()
    test_scored.unpersist()
    features.unpersist()
    report = {
        "reg_param": float(best["reg_param"]),
        "max_iter": int(best["max_iter"]),
        "threshold": float(threshold),
        "train_rows": int(train_acc["rows"]),
        "test_rows": int(test_acc["rows"]),
        "train_accuracy": train_acc["accuracy"],
        "test_accuracy": test_acc["accuracy"],
        "test_weighted_f1": test_f1["weighted_f1"],
        "test_auc": auc,
    }
    log.info("train_classifier: %s", report)
    return report


def train_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "train_classifier")
    report = train(spark, root, out)
    _TRAINED[(spark.sparkContext.applicationId, root)] = f"{out}/model"
    return spark.createDataFrame(
        [tuple(report[k] for k in TRAIN_REPORT_COLUMNS)],
        "reg_param double, max_iter int, threshold double, train_rows bigint, test_rows bigint, "
        "train_accuracy double, test_accuracy double, test_weighted_f1 double, test_auc double",
    )


def train_from_saved_corpora(spark: SparkSession, root: str, out: str | None = None, limit: int = 0) -> DataFrame:
    """Save both class corpora of ``root`` as CSV, train from those files alone and report."""
    out = out or fresh_dir(spark, "train_from_saved_corpora")
    run_extract_flagged(spark, root, f"{out}/flagged")
    run_extract_verified(spark, root, f"{out}/verified")
    report = train_from_corpora(spark, f"{out}/flagged", f"{out}/verified", out, limit)
    columns = ["flagged_rows", "verified_rows", "train_rows", "test_rows", "reg_param", "test_accuracy", "test_auc"]
    return spark.createDataFrame(
        [tuple(report[c] for c in columns)],
        "flagged_rows bigint, verified_rows bigint, train_rows bigint, test_rows bigint, "
        "reg_param double, test_accuracy double, test_auc double",
    )


def train_calibrated(split: DataFrame, out: str, seed: int = SEED, spec: dict = HASHED_TOKENS, learn: float = 0.8) -> DataFrame:
    """Train a classifier and the map from its probabilities to shares; returns the scored test rows.

    ``split`` is as for :func:`train_on`. The classifier is tuned and fitted on
    a seeded share ``learn`` of the training rows, and the others, which it
    never sees, set the map. Writes the classifier to ``out/model``, the map to
    ``out/calibration``, the test rows to ``out/test`` and their reliability in
    ten bins to ``out/reliability``. With no rows for the map, as in a tiny
    corpus, ``calibrated`` is the probability itself and no map is written.
    """
    features = _with_fold(_with_fold(encoded(split, spec), seed), seed, CALIBRATION_SALT, "part").persist(StorageLevel.MEMORY_AND_DISK)
    training = F.col("side") == "train"
    learning = features.where(training & (F.col("part") < learn))
    best = next(r for r in lr.tune(learning, seed=seed) if r["chosen"])
    classifier = lr.fit(learning, best["reg_param"], best["max_iter"], best["threshold"])
    embedder = TextEmbedder(inputCol="tweet", outputCol="features", encoder=json.dumps(spec))
    lr.save_model(lr.pipeline_model(embedder, classifier), f"{out}/model")
    apart = lr.positive_probability(classifier, features.where(training & (F.col("part") >= learn))).select("score", "label")
    test = lr.positive_probability(classifier, features.where(~training)).select("tweet", "label", "score")
    if apart.isEmpty():
        test = test.withColumn("calibrated", F.col("score"))
    else:
        curve = calibration.fit_calibration(apart)
        curve.write().save(f"{out}/calibration")
        test = calibration.calibrate(curve, test)
    test.withColumnRenamed("score", "probability").write.mode("errorifexists").parquet(f"{out}/test")
    features.unpersist()
    scored = split.sparkSession.read.parquet(f"{out}/test")
    bins = calibration.reliability(scored)
    bins.coalesce(1).write.mode("errorifexists").parquet(f"{out}/reliability")
    for r in split.sparkSession.read.parquet(f"{out}/reliability").orderBy("bin").collect():
        log.info("calibrated %.1f: %d rows, mean %.3f, share of label 1 %.3f", r["bin"] / 10, r["rows"], r["mean_calibrated"], r["share"])
    return scored


def calibrate_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test rows of the corpus in ``root`` with the classifier's probability and the calibrated one."""
    out = out or fresh_dir(spark, "calibrate_classifier")
    return train_calibrated(split_corpus(spark, root), out).select("tweet", "label", "probability", "calibrated")


def recall_by_month(spark: SparkSession, root: str, model_path: str | None = None, language: str = "tr") -> DataFrame:
    """Per month, the share of flagged original posts that the model still recognises.

    The model learns from one month; falling recall in others shows that the
    network changed how it writes. A post counts as recognised above 0.5.
    """
    model = lr.load_model(model_path or trained_model_path(spark, root))
    posts = extract_flagged_by_month(tables.flagged_posts(spark, root), language).where(F.col("tweet_text").isNotNull())
    scored = lr.score_texts(model, posts.select("period", "tweet_text"), "tweet_text")
    recognised = F.count_if(F.col("probability") > 0.5)
    return scored.groupBy("period").agg(
        F.count(F.lit(1)).alias("posts"),
        recognised.alias("recognised"),
        (recognised / F.count(F.lit(1))).alias("recall"),
        F.avg("probability").alias("mean_probability"),
    )


TRAIN_REPORT_COLUMNS = [
    "reg_param", "max_iter", "threshold", "train_rows", "test_rows",
    "train_accuracy", "test_accuracy", "test_weighted_f1", "test_auc",
]

# Models trained in this application, by table folder, so scoring jobs reuse one.
_TRAINED: dict[tuple[str, str], str] = {}


def trained_model_path(spark: SparkSession, root: str) -> str:
    """Path of a model trained on ``root`` in this application, training one if needed."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _TRAINED:
        out = fresh_dir(spark, "trained_model")
        train(spark, root, out)
        _TRAINED[key] = f"{out}/model"
    return _TRAINED[key]


def score_texts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Probability of resembling the flagged corpus for every score request."""
    model = lr.load_model(model_path or trained_model_path(spark, root))
    requests = tables.score_requests(spark, root).select("request_id", "text")
    return lr.score_texts(model, requests, "text").select("request_id", "probability")


def score_archive_posts(spark: SparkSession, root: str, model_path: str | None = None, language: str = "tr") -> DataFrame:
    """Probability for every original archive post in ``language`` with a text."""
    model = lr.load_model(model_path or trained_model_path(spark, root))
    archive = tables.archive_posts(spark, root)
    posts = archive.where(archive_original(archive, language)).select("id", "day", "hour", full_text().alias("text"))
    return lr.score_texts(model, posts.where(F.col("text").isNotNull()), "text").select("id", "day", "hour", "text", "probability")


def author_scores(spark: SparkSession, root: str, model_path: str | None = None, language: str = "tr") -> DataFrame:
    """Per archive author: original posts scored, mean and highest probability.

    Aggregated per author id with partial aggregation, so a very prolific
    account is folded map-side. ``screen_name`` is the one on the author's
    latest collected post, of several the one with the largest id. Meant for review, not as a verdict on an account.
    """
    model = lr.load_model(model_path or trained_model_path(spark, root))
    archive = tables.archive_posts(spark, root)
    posts = archive.where(archive_original(archive, language)).select(
        F.col("user.id").alias("author_id"), F.col("user.screen_name").alias("screen_name"),
        F.struct("collected_at", "id").alias("latest"), full_text().alias("text"),
    )
    scored = lr.score_texts(model, posts.where(F.col("text").isNotNull() & F.col("author_id").isNotNull()), "text")
    return scored.groupBy("author_id").agg(
        F.max_by("screen_name", "latest").alias("screen_name"),
        F.count(F.lit(1)).alias("posts"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )


def score_distribution(
    spark: SparkSession, root: str, model_path: str | None = None, bins: int = 20, language: str = "tr"
) -> DataFrame:
    """Rows per probability bin of each source: ``flagged`` and ``verified`` corpora, ``archive`` posts.

    Bins are ``bins`` equal widths over [0, 1] (1.0 falls in the last bin), so
    two runs' histograms line up. Counting combines map-side per
    ``(source, bin)``; every bin of every source appears, empty ones with 0.
    """
    model = lr.load_model(model_path or trained_model_path(spark, root))
    examples = candidates(spark, root, language).select(
        F.when(F.col("label") == 1, F.lit("flagged")).otherwise(F.lit("verified")).alias("source"), F.col("tweet").alias("text")
    )
    archive = tables.archive_posts(spark, root)
    posts = archive.where(archive_original(archive, language)).select(F.lit("archive").alias("source"), full_text().alias("text"))
    texts = examples.unionByName(posts.where(F.col("text").isNotNull()))
    scored = lr.score_texts(model, texts, "text")
    binned = scored.select("source", F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("source", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(src, b) for src in ("flagged", "verified", "archive") for b in range(bins)], "source string, bin int"
    )
    return F.broadcast(grid).join(counts, ["source", "bin"], "left").select(
        "source",
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def embed_text(spark: SparkSession, root: str, spec: dict = HASHED_TOKENS) -> DataFrame:
    """``label, tweet, embedding`` for every balanced-corpus example."""
    corpus = build_training_corpus(spark, root).select("label", "tweet")
    return embed_arrays(corpus, "tweet", "embedding", spec)


def embed_normalized_text(spark: SparkSession, root: str, spec: dict = HASHED_TOKENS) -> DataFrame:
    """Normalise each example (raw text kept on failure, and flagged), then embed it."""
    from postsift.plans.text import normalize_candidates

    norm = normalize_candidates(build_training_corpus(spark, root))
    return embed_arrays(norm, "normalized", "embedding", spec)


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over the tables as views.
# --------------------------------------------------------------------------

SCORED_EXAMPLES_SQL = """
WITH examples AS (
  SELECT tweet_text AS tweet, 1 AS label FROM flagged_posts
  WHERE tweet_language = 'tr' AND is_retweet = 'false' AND contains(tweet_time, '2020-01') AND tweet_text IS NOT NULL
  UNION ALL
  SELECT coalesce(extended_tweet.full_text, text), 0 FROM archive_posts
  WHERE lang = 'tr' AND retweeted_status IS NULL AND "user".verified
    AND coalesce(extended_tweet.full_text, text) IS NOT NULL
)
SELECT label, tweet, CAST(least(1.0, length(tweet) / 280.0) AS DOUBLE) AS score FROM examples
"""

CLASS_COUNTS_SQL = f"""
WITH s AS ({SCORED_EXAMPLES_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 0) AS c0, count(*) FILTER (WHERE label = 1) AS c1 FROM s)
SELECT 0 AS label, c0 AS examples, least(c0, c1) AS minority FROM c
UNION ALL SELECT 1, c1, least(c0, c1) FROM c
"""

_CONFUSION = """
SELECT CAST(t AS DOUBLE) AS threshold,
       count(*) FILTER (WHERE score > t AND label = 1) AS tp,
       count(*) FILTER (WHERE score > t AND label = 0) AS fp,
       count(*) FILTER (WHERE score <= t AND label = 1) AS fn,
       count(*) FILTER (WHERE score <= t AND label = 0) AS tn
FROM s, (VALUES (0.5), (0.7), (0.9)) AS th(t) GROUP BY t
"""

ACCURACY_SQL = f"""
WITH s AS ({SCORED_EXAMPLES_SQL}), c AS ({_CONFUSION})
SELECT threshold, tp + fp + fn + tn AS rows, CAST((tp + tn) / (tp + fp + fn + tn) AS DOUBLE) AS accuracy FROM c
"""

WEIGHTED_F1_SQL = f"""
WITH s AS ({SCORED_EXAMPLES_SQL}), c AS ({_CONFUSION}),
r AS (SELECT *,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c)
SELECT threshold, tp, fp, fn, tn,
       CAST((coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) * (tp + fn)
        + coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) * (tn + fp)) / (tp + fp + fn + tn) AS DOUBLE) AS weighted_f1
FROM r
"""

_SCORE_CUMULATIVE = f"""
WITH s AS ({SCORED_EXAMPLES_SQL}),
per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM s GROUP BY score),
cum AS (SELECT score, pos, neg,
               row_number() OVER (ORDER BY score DESC) AS rank,
               sum(pos) OVER (ORDER BY score DESC) AS cum_pos,
               sum(neg) OVER (ORDER BY score DESC) AS cum_neg,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per)
"""

ROC_CURVE_SQL = f"""
{_SCORE_CUMULATIVE}
SELECT 0 AS point, CAST(0 AS DOUBLE) AS fpr, CAST(0 AS DOUBLE) AS tpr
UNION ALL
SELECT CAST(rank AS INTEGER), CAST(cum_neg / N AS DOUBLE), CAST(cum_pos / P AS DOUBLE) FROM cum
"""

AREA_UNDER_ROC_SQL = f"""
{_SCORE_CUMULATIVE}
SELECT CAST(sum(neg * (cum_pos - pos / 2.0)) / (max(P) * max(N)) AS DOUBLE) AS area FROM cum
"""
