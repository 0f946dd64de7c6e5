"""Scores turned into shares: of the rows with a calibrated score of 0.8, about 80 % have label 1.

The map is a rising curve fitted to rows that the classifier never learned
from. These are first folded into at most ``BINS`` ranges of scores with about
equally many rows, so the fit has the same size whatever their number.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.metrics import with_range, score_counts

BINS = 200


def fit_calibration(scored: DataFrame, score: str = "score", label: str = "label", bins: int = BINS) -> IsotonicRegressionModel:
    """The rising curve from scores to shares of label 1 that fits the rows best.

    Needs at least one row. Scores between two ranges are interpolated.
    """
    counts = with_range(score_counts(scored, score, label), bins, scored.select(F.col(score).cast("double").alias("score")))
    rows = F.col("pos") + F.col("neg")
    ranges = counts.groupBy("range").agg(
        F.sum(rows).cast("double").alias("rows"),
        (F.sum(F.col("score") * rows) / F.sum(rows)).alias("score"),
        (F.sum("pos") / F.sum(rows)).alias("share"),
    )
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol="calibrated").fit(ranges.coalesce(1))


def calibrate(model: IsotonicRegressionModel, scored: DataFrame, score: str = "score") -> DataFrame:
    """Adds ``calibrated``: the share of label 1 that ``model`` expects at each score."""
    return model.copy({model.featuresCol: score}).transform(scored)


def reliability(calibrated: DataFrame, label: str = "label", bins: int = 10) -> DataFrame:
    """``bin, rows, mean_calibrated, share`` over equally wide bins of ``calibrated``, empty ones left out."""
    number = F.least(F.floor(F.col("calibrated") * bins), F.lit(bins - 1)).cast("int")
    return calibrated.groupBy(number.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("calibrated").alias("mean_calibrated"), F.avg(F.col(label).cast("double")).alias("share")
    )
