"""Evaluation operators against MLlib's evaluators and hand-counted cases."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tagwise.operators import evaluation


def _pred(spark):
    # Made-up predictions; 'c#' is never predicted and 'ios' never occurs.
    rows = [
        (1, "python", "python"), (2, "python", "python"), (3, "python", "java"),
        (4, "java", "java"), (5, "java", "python"), (6, "c#", "java"),
        (7, "c#", "java"), (8, "php", "php"), (9, "php", "unknown"),
    ]
    return spark.createDataFrame(rows, "Id long, primary_tag string, predicted_label string")


def test_classification_metrics_match_mllib(spark):
    pred = _pred(spark)
    got = {r["metric"]: r["value"] for r in evaluation.classification_metrics(pred).collect()}
    labels = {c: float(i) for i, c in enumerate(["python", "java", "c#", "php", "unknown"])}
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    num = pred.select(mapping[F.col("primary_tag")].alias("label"), mapping[F.col("predicted_label")].alias("prediction"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert math.isclose(got["Accuracy"], ev.evaluate(num, {ev.metricName: "accuracy"}))
    assert math.isclose(got["F1 Score"], ev.evaluate(num, {ev.metricName: "f1"}))
    assert math.isclose(got["Precision"], ev.evaluate(num, {ev.metricName: "weightedPrecision"}))
    assert math.isclose(got["Recall"], ev.evaluate(num, {ev.metricName: "weightedRecall"}))
    assert math.isclose(got["Recall"], got["Accuracy"])
    assert evaluation.classification_metrics(pred.limit(0)).count() == 0


def test_confusion_tables(spark):
    pred = _pred(spark)
    cm = evaluation.confusion_matrix(pred).collect()
    assert sum(r["count"] for r in cm) == 9
    assert len(cm) == 4 * 4  # 4 actual classes x 4 predicted values
    cells = {(r["primary_tag"], r["predicted_label"]): r["count"] for r in cm}
    assert cells[("c#", "java")] == 2 and cells[("c#", "python")] == 0
    aligned = evaluation.aligned_confusion(pred).collect()
    assert len(aligned) == 100 and sum(r["count"] for r in aligned) == 8  # 'unknown' is off the grid
    pos = {(r["primary_tag"], r["predicted_label"]): (r["actual_pos"], r["predicted_pos"]) for r in aligned}
    assert pos[("python", "ios")] == (1, 10)
    acc = {r["tag"]: (r["accuracy"], r["correct"], r["total"]) for r in evaluation.per_class_accuracy(pred).collect()}
    assert acc["python"] == (2 / 3, 2, 3) and acc["c#"] == (0.0, 0, 2) and acc["ios"] == (0.0, 0, 0)


def test_decode_prediction(spark):
    labels = spark.createDataFrame([("python", 0.0), ("java", 1.0)], "primary_tag string, label double")
    pred = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 7.0), (4, None), (5, 0.5)], "Id long, prediction double")
    got = {r["Id"]: r["predicted_label"] for r in evaluation.decode_prediction(pred, labels).collect()}
    assert got == {1: "python", 2: "java", 3: "unknown", 4: "unknown", 5: "unknown"}


def _score_pred(spark):
    rows = [(i, float(s), math.log1p(s), 0.5 * math.log1p(s) + (i % 10) / 10) for i, s in enumerate([0, 1, 3, 7, 30, 250, 0, 2])]
    df = spark.createDataFrame(rows, "Id long, actual_score double, log_score double, prediction double")
    return df.withColumn("predicted_score", F.expm1("prediction"))


def test_regression_metrics_match_mllib(spark):
    pred = _score_pred(spark)
    got = {r["metric"]: r["value"] for r in evaluation.regression_metrics(pred).collect()}
    ev = RegressionEvaluator(labelCol="log_score", predictionCol="prediction")
    assert math.isclose(got["RMSE (log scale)"], ev.evaluate(pred, {ev.metricName: "rmse"}), rel_tol=1e-9)
    assert math.isclose(got["R2 Score"], ev.evaluate(pred, {ev.metricName: "r2"}), rel_tol=1e-9)
    assert math.isclose(got["MAE (log scale)"], ev.evaluate(pred, {ev.metricName: "mae"}), rel_tol=1e-9)
    orig = RegressionEvaluator(labelCol="actual_score", predictionCol="predicted_score", metricName="rmse")
    assert math.isclose(got["RMSE (original scale)"], orig.evaluate(pred), rel_tol=1e-9)
    const = pred.withColumn("log_score", F.lit(1.0))
    r2 = [r["value"] for r in evaluation.regression_metrics(const).collect() if r["metric"] == "R2 Score"]
    assert r2 == [None]


def test_bucket_analysis_and_range(spark):
    pred = _score_pred(spark)
    rows = evaluation.regression_bucket_analysis(pred).collect()
    assert [r["score_bucket"] for r in rows] == ["0", "1-5", "6-20", "21-100", "100+"]
    assert [r["count"] for r in rows] == [2, 3, 1, 1, 1]
    assert rows[1]["avg_actual"] == 2.0
    rng = evaluation.prediction_range(pred).collect()[0]
    lo = min(min(r["log_score"], r["prediction"]) for r in pred.collect())
    hi = max(max(r["log_score"], r["prediction"]) for r in pred.collect())
    assert (rng["lo"], rng["hi"]) == (lo, hi)
    empty = evaluation.prediction_range(pred.limit(0)).collect()[0]
    assert empty["lo"] is None and empty["hi"] is None
