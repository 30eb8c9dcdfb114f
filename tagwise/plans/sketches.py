"""Approximate summaries of the corpus and the raw tag table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import sketches
from tagwise.plans import inputs


def approx_distinct_tags_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tags per UTC creation year."""
    return sketches.approx_distinct_tags_per_year(inputs.corpus(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and upper score quantiles."""
    return sketches.approx_score_quantiles(inputs.corpus(spark, folder))


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50 most frequent raw tags in one pass."""
    return sketches.approx_top_tags(inputs.tags(spark, folder))
