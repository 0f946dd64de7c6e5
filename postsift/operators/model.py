"""Logistic-regression fitting, grid search, persistence and scoring.

The model is a ``PipelineModel`` of a :class:`TextEmbedder` followed by an
MLlib ``LogisticRegressionModel``; saving it saves the encoder spec with the
weights, and loading it scores text exactly as training embedded it.

Texts are embedded once, before any fit. The grid search fits one model per
distinct ``(reg_param, max_iter)``: the decision threshold does not change the
area under ROC, and a fit that converged before ``max_iter`` iterations is the
same model as one allowed more. Fits run concurrently from a thread pool, each
as ordinary Spark jobs over the cached features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.features import TextEmbedder
from postsift.operators.metrics import area_under_roc

# The search grid: L2 strength, iteration cap and decision threshold, in grid order.
REG_PARAMS = [0.1, 0.01, 0.001]
MAX_ITERS = [50000, 100000]
THRESHOLDS = [0.5, 0.7, 0.9]


def grid(reg_params=REG_PARAMS, max_iters=MAX_ITERS, thresholds=THRESHOLDS) -> list[tuple[float, int, float]]:
    return list(product(reg_params, max_iters, thresholds))


def logistic_regression(reg_param: float, max_iter: int, threshold: float = 0.5, tol: float = 1e-6) -> LogisticRegression:
    """Binary L2 logistic regression: standardised features, intercept, no elastic net."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        threshold=threshold,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )


def fit(features: DataFrame, reg_param: float, max_iter: int, threshold: float = 0.5, tol: float = 1e-6) -> LogisticRegressionModel:
    return logistic_regression(reg_param, max_iter, threshold, tol).fit(features.select("features", F.col("label").cast("double")))


def probability_of_one(prob: Column | str = "probability") -> Column:
    prob = F.col(prob) if isinstance(prob, str) else prob
    return vector_to_array(prob)[1]


def positive_probability(model, features: DataFrame) -> DataFrame:
    """Adds ``score``: the model's probability of label 1."""
    return model.transform(features).withColumn("score", probability_of_one("probability"))


def _fits(train: DataFrame, points: list[tuple[float, int, float]], tol: float, parallelism: int, evaluate=None):
    """One fitted model per distinct (reg_param, max_iter), reusing converged fits.

    Each regularisation strength is fitted (and, with ``evaluate``, scored) in
    its own thread, so the independent Spark jobs of different strengths
    overlap. Returns ``{(reg, iters): (model, evaluate(model) or None)}``.
    """
    by_reg: dict[float, list[int]] = {}
    for reg, it, _ in points:
        by_reg.setdefault(reg, [])
        if it not in by_reg[reg]:
            by_reg[reg].append(it)

    def fit_reg(reg: float) -> dict:
        models: dict = {}
        previous = None
        for it in sorted(by_reg[reg]):
            if previous is not None and previous[0].summary.totalIterations < previous[0].getMaxIter():
                models[(reg, it)] = previous
                continue
            model = fit(train, reg, it, 0.5, tol)
            previous = (model, evaluate(model) if evaluate is not None else None)
            models[(reg, it)] = previous
        return models

    out: dict = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for models in pool.map(fit_reg, list(by_reg)):
            out.update(models)
    return out


def tune(
    features: DataFrame,
    points: list[tuple[float, int, float]] | None = None,
    train_ratio: float = 0.8,
    seed: int = 42,
    tol: float = 1e-6,
    parallelism: int = 3,
) -> list[dict]:
    """Validation area under ROC of every grid point, fitted on a seeded ``train_ratio`` hold-out.

    ``features`` holds ``features, label`` and a ``fold`` column in [0, 1)
    that decides the hold-out (rows below ``train_ratio`` train). Returns one
    dict per point in grid order with ``chosen`` set on the best area, ties
    going to the earliest point.
    """
    points = points or grid()
    inner = features.where(F.col("fold") < F.lit(train_ratio))
    held = features.where(F.col("fold") >= F.lit(train_ratio))

    def validation_area(model) -> float | None:
        return area_under_roc(positive_probability(model, held), "score", "label").first()["area"]

    fitted = _fits(inner, points, tol, parallelism, validation_area)
    rows_out = [
        {"reg_param": reg, "max_iter": it, "threshold": th, "validation_auc": fitted[(reg, it)][1], "chosen": False}
        for reg, it, th in points
    ]
    best = max(
        range(len(rows_out)),
        key=lambda i: (rows_out[i]["validation_auc"] if rows_out[i]["validation_auc"] is not None else -1.0, -i),
    )
    rows_out[best]["chosen"] = True
    return rows_out


def pipeline_model(embedder: TextEmbedder, classifier: LogisticRegressionModel) -> PipelineModel:
    return PipelineModel(stages=[embedder, classifier])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_texts(model: PipelineModel, df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``probability``: resemblance of ``text`` to the positive class; null for a null text.

    The value comes from a classifier trained at a 50/50 class prior; it
    measures how much a text resembles one corpus over the other, not a fact
    about its author. The embedder and classifier of ``model`` are applied
    under private column names, so ``df`` may carry any columns.
    """
    embedder: TextEmbedder = model.stages[0]
    classifier: LogisticRegressionModel = model.stages[-1]
    features = embedder.copy({embedder.inputCol: text, embedder.outputCol: "__features"}).transform(df)
    scored = classifier.copy(
        {
            classifier.featuresCol: "__features",
            classifier.probabilityCol: "__probability",
            classifier.rawPredictionCol: "__raw",
            classifier.predictionCol: "__prediction",
        }
    ).transform(features)
    probability = F.when(F.col(text).isNull(), F.lit(None).cast("double")).otherwise(probability_of_one("__probability"))
    return scored.withColumn("probability", probability).drop("__features", "__probability", "__raw", "__prediction")
