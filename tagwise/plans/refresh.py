"""Corpus refresh job: merge a newer, partial export into the stored corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators.corpus import build_corpus, merge_corpus
from tagwise.sources.versions import read_version, write_version


def start_corpus(questions: DataFrame, tags: DataFrame, path: str) -> int:
    """Build the corpus from a full export and store it as the next version."""
    return write_version(build_corpus(questions, tags), path)


def refresh_corpus(spark: SparkSession, path: str, questions: DataFrame, tags: DataFrame) -> int:
    """Merge a newer export into the latest version and store the result as the next one.

    A run that stops leaves the latest version as it was. Merging the same
    export twice gives the same corpus, so it is safe to run the job again.
    """
    return write_version(merge_corpus(read_version(spark, path), questions, tags), path)
