"""Threshold metrics and ROC curves on the nine-row example, and against SQL and MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from postsift.operators import metrics
from postsift.plans import training
from tests.helpers import assert_same

NINE = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.5, 0), (0.4, 1), (0.2, 0), (0.1, 0), (0.1, 0)]


@pytest.fixture
def nine(spark):
    return spark.createDataFrame(NINE, "score double, label int")


def test_confusion_accuracy_and_f1(nine):
    rows = {r.threshold: r for r in metrics.weighted_f1(nine, [0.5, 0.85]).collect()}
    assert (rows[0.5].tp, rows[0.5].fp, rows[0.5].fn, rows[0.5].tn) == (3, 1, 1, 4)
    assert (rows[0.85].tp, rows[0.85].fp, rows[0.85].fn, rows[0.85].tn) == (1, 0, 3, 5)
    assert rows[0.5].weighted_f1 == pytest.approx(0.777778, abs=1e-6)
    assert rows[0.85].weighted_f1 == pytest.approx(0.605128, abs=1e-6)
    acc = {r.threshold: r.accuracy for r in metrics.accuracy(nine, [0.5, 0.85]).collect()}
    assert acc[0.5] == pytest.approx(7 / 9) and acc[0.85] == pytest.approx(6 / 9)


def test_roc_points_and_area(nine):
    points = sorted((r.point, r.fpr, r.tpr) for r in metrics.roc_curve(nine).collect())
    expected = [(0, 0), (0, 0.25), (0.2, 0.5), (0.2, 0.75), (0.4, 0.75), (0.4, 1), (0.6, 1), (1, 1)]
    assert [p for p, _, _ in points] == list(range(8))
    assert [(round(f, 6), round(t, 6)) for _, f, t in points] == expected
    assert metrics.area_under_roc(nine).first().area == pytest.approx(0.825)
    assert metrics.binned_roc_curve(nine).orderBy("point").collect() == metrics.roc_curve(nine).orderBy("point").collect()


def test_roc_with_many_ranges_equals_one_range(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 1013 / 1013.0).alias("score"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    coarse = metrics.roc_curve(df, bins=50).orderBy("point").collect()
    single = metrics.roc_curve(df, bins=1).orderBy("point").collect()
    assert coarse == single
    binned = metrics.binned_roc_curve(df, max_bins=100).collect()
    assert len(binned) <= 101
    area = metrics.area_under_roc(df).first().area
    xs = sorted((r.point, r.fpr, r.tpr) for r in binned)
    trapezoid = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(xs, xs[1:]))
    assert abs(trapezoid - area) <= 0.01
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("label").cast("double"))
    )
    assert area == pytest.approx(mllib, abs=1e-9)


def test_empty_class_gives_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert metrics.area_under_roc(df).first().area is None
    assert all(r.fpr is None for r in metrics.roc_curve(df).collect())


def test_roc_line_format(spark, nine):
    line = metrics.roc_line(metrics.roc_curve(nine)).first().roc
    assert line == "(0.0,0.0)(0.0,0.25)(0.2,0.5)(0.2,0.75)(0.4,0.75)(0.4,1.0)(0.6,1.0)(1.0,1.0)"
    rates = {0.00049: "0.0005", 1 / 800: "0.0013", 3 / 160: "0.0187", 1 / 32: "0.0312", 1 / 3: "0.3333", 0.0: "0.0", 1.0: "1.0", 1e-7: "0.0"}
    values = spark.createDataFrame([(v,) for v in rates] + [(None,)], "v double")
    assert {r.v: r.s for r in values.select("v", metrics.plain_decimal("v").alias("s")).collect()} == rates | {None: None}


def test_metric_queries_match_sql(spark, sf_dir, con):
    assert_same(training.class_counts(spark, sf_dir), con, training.CLASS_COUNTS_SQL)
    assert_same(training.classifier_accuracy(spark, sf_dir), con, training.ACCURACY_SQL)
    assert_same(training.weighted_f1(spark, sf_dir), con, training.WEIGHTED_F1_SQL)
    assert_same(training.roc_curve(spark, sf_dir), con, training.ROC_CURVE_SQL)
    assert_same(training.area_under_roc(spark, sf_dir), con, training.AREA_UNDER_ROC_SQL)


def test_bins_follow_crowded_scores(spark):
    rows = spark.range(60_000).selectExpr(
        "CASE WHEN id % 20 = 0 THEN id / 60000D ELSE 0.5 + (id % 5000) * 1e-7 END AS score",
        "CASE WHEN id % 20 = 0 THEN id % 3 ELSE CAST(id % 5000 > 2500 AS BIGINT) END AS label",
    ).where("label < 2")
    points = metrics.binned_roc_curve(rows, max_bins=100).orderBy("point").collect()
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(points, points[1:]))
    exact = metrics.area_under_roc(rows).first()[0]
    assert abs(area - exact) < 0.01
