"""Penalty search for the score regression.

The features are learned from the training rows and computed once. Every model
is fitted on them, and one pass over the validation rows scores all models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import features, sampling
from tagwise.plans import inputs
from tagwise.plans.regression import RegressionConfig, regression_rows
from tagwise.session import reliable

PENALTIES = (0.1, 0.01, 0.001)
MIXINGS = (0.0, 0.5, 1.0)
TUNING_SCHEMA = "penalty double, mixing double, nonzero_weights long, validation_rmse double, mean_rmse double, chosen boolean, test_rmse double"


@dataclass(frozen=True)
class Split:
    """Feature vectors of the three parts of the rows."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame


def split_features(rows: DataFrame, config: RegressionConfig = RegressionConfig()) -> Split:
    """About 60, 20 and 20 percent of the rows as (log_score, features); term weights come from the training rows."""
    parts = reliable(sampling.assign_split(rows, (0.6, 0.2, 0.2), ("train", "validation", "test"), config.seed))
    train = parts.filter("split = 'train'")
    pipeline = features.fit_text_pipeline(
        train, features.FORUM_STOP_WORDS, num_features=config.num_features, min_doc_freq=config.min_doc_freq, extra_cols=("text_length_double",)
    )
    vectors = reliable(pipeline.transform(parts).select("split", "log_score", "features"))
    return Split(*(vectors.filter(F.col("split") == name) for name in ("train", "validation", "test")))


def _rmse(prediction: Column | str) -> Column:
    error = (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col("log_score")
    return F.sqrt(F.avg(error * error))


def tune_penalty(
    data: Split, penalties: Sequence[float] = PENALTIES, mixings: Sequence[float] = MIXINGS, max_iter: int = RegressionConfig.max_iter
) -> DataFrame:
    """One row per penalty and mixing (0: squares only, 1: absolute values only), the best on the validation rows chosen.

    Ties fall to the larger penalty, then the larger mixing. Only the chosen
    model sees the test rows. ``mean_rmse`` is the error of always predicting
    the training mean.
    """
    mean = data.train.agg(F.avg("log_score")).first()[0]
    if mean is None:
        raise ValueError("no training rows")
    fit = lambda p, m: LinearRegression(labelCol="log_score", maxIter=max_iter, regParam=p, elasticNetParam=m).fit(data.train)
    models = {(p, m): fit(p, m) for p in penalties for m in mixings}
    scored = data.validation
    for i, model in enumerate(models.values()):
        scored = model.setPredictionCol(f"p{i}").transform(scored)
    errors = scored.agg(_rmse(F.lit(mean)), *(_rmse(f"p{i}") for i in range(len(models)))).first()
    by_model = dict(zip(models, errors[1:]))
    best = min(models, key=lambda k: (by_model[k], -k[0], -k[1])) if errors[0] is not None else next(iter(models))
    tested = models[best].setPredictionCol("p").transform(data.test).agg(_rmse("p")).first()[0]
    rows = [(*k, int(m.coefficients.numNonzeros()), by_model[k], errors[0], k == best, tested if k == best else None) for k, m in models.items()]
    return data.train.sparkSession.createDataFrame(rows, TUNING_SCHEMA)


def score_regression_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nine penalties compared on all questions of non-negative score."""
    return tune_penalty(split_features(regression_rows(inputs.corpus(spark, folder))))
