"""Queries on what people do over time, and on questions and tags that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import activity, related
from tagwise.plans import inputs


def author_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each question's author when it was asked."""
    return activity.author_history(inputs.corpus(spark, folder))


def asker_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by the year they began, and how many asked in each later year."""
    return activity.asker_cohorts(inputs.questions(spark, folder))


def time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """How long closed questions stayed open, by year."""
    return activity.time_to_close(inputs.corpus(spark, folder))


def tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that meet on questions, against chance."""
    return activity.tag_pairs(inputs.corpus(spark, folder))


def tag_ranks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The rank of every tag in each year and the year before."""
    return activity.tag_ranks_by_year(inputs.corpus(spark, folder))


def related_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five questions with the most similar titles, for each question."""
    return related.related_questions(inputs.corpus(spark, folder))
