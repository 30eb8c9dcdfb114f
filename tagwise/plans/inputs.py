"""Loading the archive's tables and the clean corpus built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators.corpus import build_corpus, labelled_rows
from tagwise.sources.schemas import QUESTIONS_SCHEMA, TAGS_SCHEMA
from tagwise.sources.tables import read_table


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions", QUESTIONS_SCHEMA)


def tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tags", TAGS_SCHEMA)


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The clean corpus, derived lazily from the raw questions and tags."""
    return build_corpus(questions(spark, folder), tags(spark, folder))


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows whose first tag is one of the ten classes, with ``primary_tag``."""
    return labelled_rows(corpus(spark, folder))
