"""Evaluation of class and score predictions from plain prediction tables.

Classification metrics derive from one ``groupBy(actual, predicted)``: a
table of at most classes x classes cells that combines map-side, so the
metrics cost one pass over the predictions however many rows they hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.labels import SCORE_BAND_ORDER, round_mean_half_away, score_band
from tagwise.operators.corpus import CLASS_TAGS
from tagwise.operators.ranking import ordinal_sort

METRIC_NAMES = ("Accuracy", "F1 Score", "Precision", "Recall")
REGRESSION_METRIC_NAMES = ("RMSE (log scale)", "R2 Score", "MAE (log scale)", "RMSE (original scale)")


def decode_prediction(
    pred: DataFrame, labels: DataFrame, prediction_col: str = "prediction", class_col: str = "primary_tag"
) -> DataFrame:
    """Add ``predicted_label``: the class numbered ``prediction``, else 'unknown'.

    ``labels`` (class, label) has one row per class; it is brought to the
    driver and applied as a literal map.
    """
    pairs = [(float(r["label"]), r[class_col]) for r in labels.select("label", class_col).collect()]
    if not pairs:
        return pred.withColumn("predicted_label", F.lit("unknown"))
    lmap = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])
    decoded = F.coalesce(F.try_element_at(lmap, F.col(prediction_col).cast("double")), F.lit("unknown"))
    return pred.withColumn("predicted_label", F.when(F.col(prediction_col).isNull(), "unknown").otherwise(decoded))


def confusion_counts(pred: DataFrame, actual: str = "primary_tag", predicted: str = "predicted_label") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def classification_metrics(pred: DataFrame, actual: str = "primary_tag", predicted: str = "predicted_label") -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall; four rows (metric, value).

    Precision of a class never predicted is 0; F1 is 0 when precision and
    recall are both 0. No rows for an empty input.
    """
    cells = confusion_counts(pred, actual, predicted)
    by_actual = cells.groupBy("actual").agg(
        F.sum("n").alias("n_c"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp")
    )
    by_pred = cells.groupBy(F.col("predicted").alias("actual")).agg(F.sum("n").alias("p_c"))
    per_class = by_actual.join(by_pred, "actual", "left").select(
        "n_c",
        "tp",
        F.when(F.coalesce(F.col("p_c"), F.lit(0)) > 0, F.col("tp") / F.col("p_c")).otherwise(0.0).alias("precision"),
        (F.col("tp") / F.col("n_c")).alias("recall"),
    )
    per_class = per_class.withColumn(
        "f1",
        F.when(
            (F.col("precision") + F.col("recall")) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ).otherwise(0.0),
    )
    totals = per_class.agg(
        F.sum("n_c").alias("N"),
        F.sum("tp").alias("TP"),
        F.sum(F.col("n_c") * F.col("f1")).alias("wf1"),
        F.sum(F.col("n_c") * F.col("precision")).alias("wp"),
        F.sum(F.col("n_c") * F.col("recall")).alias("wr"),
    ).filter(F.col("N") > 0)
    rows = F.array(
        F.struct(F.lit("Accuracy").alias("metric"), (F.col("TP") / F.col("N")).alias("value")),
        F.struct(F.lit("F1 Score").alias("metric"), (F.col("wf1") / F.col("N")).alias("value")),
        F.struct(F.lit("Precision").alias("metric"), (F.col("wp") / F.col("N")).alias("value")),
        F.struct(F.lit("Recall").alias("metric"), (F.col("wr") / F.col("N")).alias("value")),
    )
    return totals.select(F.inline(rows))


def confusion_matrix(pred: DataFrame, actual: str = "primary_tag", predicted: str = "predicted_label") -> DataFrame:
    """Every (actual class that occurs, predicted class that occurs) pair with its count.

    Rows are actual, columns predicted; missing cells are 0. A null label is a
    class of its own. The predicted
    classes (bounded by the class set) are read back to the driver, and each
    actual class is expanded over them as a literal array.
    """
    cells = confusion_counts(pred, actual, predicted)
    found = [r["predicted"] for r in cells.select("predicted").distinct().collect()]
    predicted_values = sorted(found, key=lambda v: (v is None, v))
    grid = (
        cells.select("actual")
        .distinct()
        .select("actual", F.explode(F.array(*[F.lit(v) for v in predicted_values]).cast("array<string>")).alias("predicted"))
    )
    g, c = grid.alias("g"), cells.alias("c")
    same = F.col("g.actual").eqNullSafe(F.col("c.actual")) & F.col("g.predicted").eqNullSafe(F.col("c.predicted"))
    joined = g.join(c, same, "left")
    return joined.select(
        F.col("g.actual").alias(actual),
        F.col("g.predicted").alias(predicted),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
    )


def _class_grid(spark, classes: Sequence[str]) -> DataFrame:
    """One row per ordered pair of the classes, with 1-based positions."""
    arr = F.array(*[F.lit(c) for c in classes])
    return (
        spark.range(1)
        .select(F.posexplode(arr).alias("_ap", "actual"))
        .select("_ap", "actual", F.posexplode(arr).alias("_pp", "predicted"))
        .select("actual", "predicted", (F.col("_ap") + 1).cast("int").alias("actual_pos"), (F.col("_pp") + 1).cast("int").alias("predicted_pos"))
    )


def align_counts(cells: DataFrame, classes: Sequence[str] = CLASS_TAGS) -> DataFrame:
    """Confusion counts (actual, predicted, n) on a fixed square grid of classes, zeros included."""
    grid = _class_grid(cells.sparkSession, classes)
    joined = grid.join(cells, ["actual", "predicted"], "left")
    return joined.select(
        "actual", "predicted", "actual_pos", "predicted_pos", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count")
    )


def aligned_confusion(
    pred: DataFrame, classes: Sequence[str] = CLASS_TAGS, actual: str = "primary_tag", predicted: str = "predicted_label"
) -> DataFrame:
    """Square confusion matrix over a fixed class order on both axes, zeros included."""
    aligned = align_counts(confusion_counts(pred, actual, predicted), classes)
    return aligned.select(
        F.col("actual").alias(actual), F.col("predicted").alias(predicted), "actual_pos", "predicted_pos", "count"
    )


def per_class_accuracy(
    pred: DataFrame, classes: Sequence[str] = CLASS_TAGS, actual: str = "primary_tag", predicted: str = "predicted_label"
) -> DataFrame:
    """Per class of a fixed list: correct, total and their ratio (recall); 0.0 when absent."""
    stats = pred.groupBy(F.col(actual).alias("tag")).agg(
        F.count_if(F.col(actual) == F.col(predicted)).alias("_correct"), F.count(F.lit(1)).alias("_total")
    )
    listed = pred.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in classes])).alias("tag"))
    joined = listed.join(stats, "tag", "left")
    correct = F.coalesce(F.col("_correct"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    return joined.select(
        "tag",
        F.when(total > 0, correct / total).otherwise(F.lit(0.0)).alias("accuracy"),
        correct.alias("correct"),
        total.alias("total"),
    )


def regression_metrics(
    pred: DataFrame,
    label: str = "log_score",
    prediction: str = "prediction",
    actual: str = "actual_score",
    restored: str = "predicted_score",
) -> DataFrame:
    """RMSE, R squared and MAE on the log scale and RMSE on the original scale.

    One aggregate; the spread of the label is ``n * var_pop`` so no second
    pass for the mean is needed. R squared is null for a constant label.
    """
    r = F.col(label) - F.col(prediction)
    o = F.col(actual) - F.col(restored)
    a = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(r * r).alias("mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("ss_res"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("ss_tot"),
        F.avg(o * o).alias("mse_orig"),
    ).filter(F.col("n") > 0)
    rows = F.array(
        F.struct(F.lit("RMSE (log scale)").alias("metric"), F.sqrt("mse").alias("value")),
        F.struct(
            F.lit("R2 Score").alias("metric"),
            F.when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot")).alias("value"),
        ),
        F.struct(F.lit("MAE (log scale)").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit("RMSE (original scale)").alias("metric"), F.sqrt("mse_orig").alias("value")),
    )
    return a.select(F.inline(rows))


def regression_bucket_analysis(pred: DataFrame, actual: str = "actual_score", restored: str = "predicted_score") -> DataFrame:
    """Count, mean actual and mean predicted score (4 places) per score band, in band order.

    Actual scores are whole votes, so their mean is rounded exactly from
    integer sums; the predicted mean is rounded as a double.
    """
    g = pred.groupBy(score_band(actual).alias("score_bucket")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col(actual).cast("long")).alias("_sa"),
        F.avg(restored).alias("_ap"),
    )
    out = g.select(
        "score_bucket",
        "count",
        round_mean_half_away("_sa", "count", 4).alias("avg_actual"),
        F.round("_ap", 4).alias("avg_predicted"),
    )
    return ordinal_sort(out, "score_bucket", SCORE_BAND_ORDER)


def prediction_range(pred: DataFrame, label: str = "log_score", prediction: str = "prediction") -> DataFrame:
    """Joint minimum and maximum of label and prediction, for a chart's axes."""
    return pred.agg(
        F.min(F.least(label, prediction)).alias("lo"),
        F.max(F.greatest(label, prediction)).alias("hi"),
    )
