"""Calibrated scores and differences between extract runs."""

import os

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from postsift.operators import calibration
from postsift.plans import runs, training


def test_calibrated_scores_are_shares(spark, tmp_path):
    # A score s has label 1 with probability s squared.
    rows = spark.range(40_000).select(F.rand(1).alias("score"), F.rand(2).alias("luck"))
    rows = rows.withColumn("label", (F.col("luck") < F.col("score") * F.col("score")).cast("int")).cache()
    apart, test = rows.where("luck * 1000 % 2 < 1"), rows.where("luck * 1000 % 2 >= 1")
    model = calibration.fit_calibration(apart)
    model.write().save(str(tmp_path / "curve"))
    found = calibration.calibrate(IsotonicRegressionModel.load(str(tmp_path / "curve")), test)
    bins = calibration.reliability(found).collect()
    assert sum(r.rows for r in bins) == test.count()
    assert sum(abs(r.mean_calibrated - r.share) * r.rows for r in bins) < 0.03 * test.count()
    pairs = sorted((r.score, r.calibrated) for r in found.collect())
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_few_or_equal_rows(spark):
    for labels in ([1], [0, 0], [0, 1, 1]):
        rows = spark.createDataFrame([(0.5, y) for y in labels], "score double, label int")
        found = calibration.calibrate(calibration.fit_calibration(rows), rows).first()
        assert abs(found.calibrated - sum(labels) / len(labels)) < 1e-9


def test_test_rows_stay_within_five_percent(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = training.calibrate_classifier(spark, root, str(tmp_path / "out"))
    bins = spark.read.parquet(str(tmp_path / "out" / "reliability")).collect()
    rows = found.count()
    assert sum(r.rows for r in bins) == rows == training.split_corpus(spark, root).where("side = 'test'").count()
    assert sum(abs(r.mean_calibrated - r.share) * r.rows for r in bins) <= 0.05 * rows


def test_row_differences(spark):
    schema = "a string, b bigint"
    old = spark.createDataFrame([("x", 1), ("x", 1), ("y", None), (None, 2), ("", 2)], schema)
    new = spark.createDataFrame([("x", 1), ("y", None), ("", 2), ("", 2), ("z", 3)], schema)
    found = runs.row_differences(old, new)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("x", 1, 2, 1), (None, 2, 1, 0), ("", 2, 1, 2), ("z", 3, 0, 1)], key=str)
    assert runs.difference_totals(found) == {"added": 2, "removed": 2}
    assert runs.difference_totals(runs.row_differences(old, old)) == {"added": 0, "removed": 0}
