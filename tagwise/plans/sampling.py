"""Sampling queries over the labelled rows and the clean corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import sampling
from tagwise.operators.corpus import filter_score
from tagwise.plans import inputs


def stratum_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class sampling fractions towards 10,000 rows."""
    return sampling.stratum_fractions(inputs.labelled(spark, folder))


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled questions kept with their class's fraction."""
    labelled = inputs.labelled(spark, folder).select("Id", "primary_tag")
    return sampling.stratified_sample(labelled)


def capped_sample(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100,000 corpus questions with non-negative score."""
    eligible = filter_score(inputs.corpus(spark, folder).select("Id", "Score"), lo=0)
    return sampling.capped_sample(eligible)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled question assigned to 'train' or 'test'."""
    labelled = inputs.labelled(spark, folder).select("Id")
    return sampling.assign_split(labelled)
