"""Evaluation of scored examples: accuracy, weighted F1, ROC curves and their area.

Input is a DataFrame with a numeric score and a 0/1 label. Threshold metrics
are one conditional aggregate (partial counts combine map-side). ROC work
starts by folding rows into per-score counts, then needs running totals over
scores in descending order. A plain ordered window would pull every distinct
score into one task, so running totals are taken in two levels:

* scores are cut into at most ``COARSE_BINS`` ranges at approximate quantiles
  (a bounded list of cut points), and the per-range totals (one row per range)
  get a running sum, which is broadcast back;
* inside each range an ordered window adds the range's own running sum.

The result is exact; only the work split uses approximate quantiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COARSE_BINS = 1000


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def confusion(scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """``threshold, tp, fp, fn, tn`` with prediction 1 when the score is strictly above the threshold."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col(score) > F.lit(t)
        pos = F.col(label) == 1
        neg = F.col(label) == 0
        aggs += [
            F.count_if(pred & pos).alias(f"tp{i}"),
            F.count_if(pred & neg).alias(f"fp{i}"),
            F.count_if(~pred & pos).alias(f"fn{i}"),
            F.count_if(~pred & neg).alias(f"tn{i}"),
        ]
    stack = ", ".join(f"CAST({t!r} AS DOUBLE), tp{i}, fp{i}, fn{i}, tn{i}" for i, t in enumerate(thresholds))
    return scored.agg(*aggs).select(F.expr(f"stack({len(thresholds)}, {stack})").alias("threshold", "tp", "fp", "fn", "tn")).select(
        "threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")]
    )


def accuracy(scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """``threshold, rows, accuracy``: share of rows whose prediction equals the label."""
    c = confusion(scored, thresholds, score, label)
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select("threshold", rows.alias("rows"), _div(F.col("tp") + F.col("tn"), rows).alias("accuracy"))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(_div(2 * p * r, p + r), F.lit(0.0))


def weighted_f1_from(c: DataFrame) -> DataFrame:
    """Per-class F1 (any 0/0 counts as 0) weighted by true class size."""
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = F.coalesce(_div(tp, tp + fp), F.lit(0.0)), F.coalesce(_div(tp, tp + fn), F.lit(0.0))
    p0, r0 = F.coalesce(_div(tn, tn + fn), F.lit(0.0)), F.coalesce(_div(tn, tn + fp), F.lit(0.0))
    weighted = F.coalesce(_div(_f1(p1, r1) * (tp + fn) + _f1(p0, r0) * (tn + fp), n), F.lit(0.0))
    return c.select("threshold", "tp", "fp", "fn", "tn", weighted.alias("weighted_f1"))


def weighted_f1(scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    return weighted_f1_from(confusion(scored, thresholds, score, label))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``score, pos, neg``: rows of each class per distinct score."""
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def _coarse_splits(scores: DataFrame, bins: int) -> list[float]:
    """At most ``bins`` score ranges cut at approximate quantiles of the scores.

    Taken over the rows, in one scan whose partial sketches merge without a
    shuffle, so each range holds about 1/bins of the rows and hence at most
    that many distinct scores.
    """
    if bins <= 1:
        return [float("-inf"), float("inf")]
    probs = [i / bins for i in range(1, bins)]
    found = scores.agg(F.percentile_approx("score", probs, 4 * bins).alias("cuts")).first()["cuts"] or []
    cuts = sorted({c for c in found if c is not None and c == c})
    return [float("-inf")] + cuts + [float("inf")]


def with_range(counts: DataFrame, bins: int, scores: DataFrame | None = None) -> DataFrame:
    splits = _coarse_splits(scores if scores is not None else counts, bins)
    if len(splits) <= 2:
        return counts.withColumn("range", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="score", outputCol="range", handleInvalid="keep").transform(counts)


def cumulative_counts(scored: DataFrame, score: str = "score", label: str = "label", bins: int = COARSE_BINS) -> DataFrame:
    """Per distinct score, descending: ``rank`` (1 = highest), counts, running counts and totals.

    Columns: ``score, pos, neg, rank, cum_pos, cum_neg, P, N``, where the
    running counts include the score itself.
    """
    raw = scored.select(F.col(score).cast("double").alias("score"))
    counts = with_range(score_counts(scored, score, label), bins, raw)
    per_range = counts.groupBy("range").agg(F.sum("pos").alias("r_pos"), F.sum("neg").alias("r_neg"), F.count(F.lit(1)).alias("r_k"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_range.select(
        "range",
        F.coalesce(F.sum("r_pos").over(above), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("r_neg").over(above), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("r_k").over(above), F.lit(0)).alias("o_k"),
        F.sum("r_pos").over(everything).alias("P"),
        F.sum("r_neg").over(everything).alias("N"),
    )
    # ``offsets`` has one row per score range (at most ``bins`` + 1), so it is broadcast.
    joined = counts.join(F.broadcast(offsets), "range")
    inside = Window.partitionBy("range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "score",
        "pos",
        "neg",
        (F.col("o_k") + F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score")))).alias("rank"),
        (F.col("o_pos") + F.sum("pos").over(inside)).alias("cum_pos"),
        (F.col("o_neg") + F.sum("neg").over(inside)).alias("cum_neg"),
        "P",
        "N",
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label", bins: int = COARSE_BINS) -> DataFrame:
    """Exact ROC: point 0 is (0, 0), then one point per distinct score, descending.

    With no positive or no negative rows both rates are null on every point.
    """
    return points_from(cumulative_counts(scored, score, label, bins), score_counts(scored, score, label))


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = COARSE_BINS) -> DataFrame:
    """Trapezoid area under the exact ROC curve; null when a class is empty.

    Summed per distinct score as ``neg * (positives above + pos / 2)`` over
    ``N * P``: the share of (positive, negative) pairs ordered correctly, ties
    counting one half.
    """
    return area_from(cumulative_counts(scored, score, label, bins))


def _origin(counts: DataFrame) -> DataFrame:
    """Point 0 of a curve, from the ``pos`` and ``neg`` of its per-score counts."""
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return totals.select(F.lit(0).alias("point"), *_rates(F.lit(0), F.lit(0), F.col("N"), F.col("P")))


def _rates(neg: Column, pos: Column, all_neg: Column, all_pos: Column) -> list[Column]:
    """``fpr`` and ``tpr``; both null when either class has no rows."""
    both = (all_neg > 0) & (all_pos > 0)
    return [F.when(both, _div(neg, all_neg)).alias("fpr"), F.when(both, _div(pos, all_pos)).alias("tpr")]


def points_from(cum: DataFrame, counts: DataFrame) -> DataFrame:
    """ROC points, origin included, from :func:`cumulative_counts` and :func:`score_counts`.

    Both are built on the same counts per score, whose shuffle Spark does once.
    A caller that keeps ``cum`` cached passes it as ``counts`` too.
    """
    points = cum.select(
        F.col("rank").cast("int").alias("point"), *_rates(F.col("cum_neg"), F.col("cum_pos"), F.col("N"), F.col("P"))
    )
    return _origin(counts).unionByName(points)


def area_from(cum: DataFrame) -> DataFrame:
    """Area under the ROC curve from :func:`cumulative_counts`."""
    pairs = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    area = cum.agg(F.sum(pairs).alias("pairs"), F.max("P").alias("P"), F.max("N").alias("N"))
    return area.select(F.try_divide(F.col("pairs"), F.col("P").cast("double") * F.col("N")).alias("area")).select(
        F.when(F.col("area").isNull(), F.lit(None).cast("double")).otherwise(F.col("area")).alias("area")
    )


def binned_roc_curve(scored: DataFrame, score: str = "score", label: str = "label", max_bins: int = 1000) -> DataFrame:
    """ROC points at the edges of at most ``max_bins`` score bins (plus the origin).

    All rows of one score share a bin. With at most ``max_bins`` distinct
    scores every score is its own bin and the points equal :func:`roc_curve`.
    """
    counts = score_counts(scored, score, label)
    distinct = counts.count()
    if distinct <= max_bins:
        binned = counts.withColumn("bin", F.col("score"))
    else:
        # Bins hold about equally many rows, so a crowded range of scores is cut finely.
        binned = with_range(counts, max_bins, scored.select(F.col(score).alias("score"))).withColumnRenamed("range", "bin")
    per_bin = binned.groupBy("bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most ``max_bins`` rows: the ordered window runs on that small table.
    down = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    points = per_bin.select(
        F.row_number().over(Window.orderBy(F.desc("bin"))).cast("int").alias("point"),
        *_rates(F.sum("neg").over(down), F.sum("pos").over(down), F.sum("neg").over(everything), F.sum("pos").over(everything)),
    )
    return _origin(counts).unionByName(points)


def plain_decimal(c: Column | str, places: int = 4) -> Column:
    """A rate rounded to ``places`` decimals, in shortest plain form ('0.0', '0.25').

    The exact binary value decides, so 1/800, which is stored just above
    0.00125, gives '0.0013'. Only exact ties go to the even digit. Spark's own
    rounding looks at the decimal form instead.
    """

    @F.pandas_udf("string")
    def plain(rates: pd.Series) -> pd.Series:
        return rates.map(lambda v: None if v != v else np.format_float_positional(round(float(v), places), trim="0"))

    return plain(F.col(c) if isinstance(c, str) else c)


def roc_line(points: DataFrame) -> DataFrame:
    """The curve as one string of ``(fpr,tpr)`` pairs in point order, no separator.

    The points table has one row per distinct score, so it is gathered into
    one string only where one line is the wanted output.
    """
    pairs = points.select(
        "point", F.concat(F.lit("("), plain_decimal("fpr"), F.lit(","), plain_decimal("tpr"), F.lit(")")).alias("pair")
    )
    ordered = F.array_sort(F.collect_list(F.struct("point", "pair")))
    return pairs.agg(F.array_join(F.transform(ordered, lambda s: s["pair"]), "").alias("roc"))
