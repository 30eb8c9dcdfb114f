"""Exploration queries over the clean corpus, and the job that exports them as CSV."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import corpus as corpus_ops
from tagwise.operators import explore
from tagwise.plans import inputs
from tagwise.session import work_dir
from tagwise.sources.csv import export_csv


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Questions loaded, dropped for missing fields, cleaned and tagged."""
    return corpus_ops.cleaning_funnel(inputs.questions(spark, folder), inputs.tags(spark, folder))


def validate_raw_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every defect count of the raw questions and tags, zero included."""
    return corpus_ops.validate_raw_inputs(inputs.questions(spark, folder), inputs.tags(spark, folder))


def question_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Status, score bucket, score band, UTC year and log score per corpus question."""
    return explore.question_labels(inputs.corpus(spark, folder))


def ascii_safe_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with each non-ASCII character replaced by '?'."""
    return explore.ascii_safe_titles(inputs.questions(spark, folder))


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of Score and text_length."""
    return explore.score_summary(inputs.corpus(spark, folder))


def score_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative, zero, low and high score counts in one row."""
    return explore.score_range_counts(inputs.corpus(spark, folder))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus questions per score bucket."""
    return explore.score_distribution(inputs.corpus(spark, folder))


def top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent tags of the raw tag table."""
    return explore.top_tags(inputs.tags(spark, folder))


def avg_score_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Question count and mean score of the 50 most used corpus tags."""
    return explore.avg_score_by_tag(inputs.corpus(spark, folder))


def top20_tags_by_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most used tags ranked by mean score."""
    return explore.top20_tags_by_avg_score(inputs.corpus(spark, folder))


def closure_rate_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Questions, closed questions and closed share of the 50 most used tags."""
    return explore.closure_rate_by_tag(inputs.corpus(spark, folder))


def length_score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of text length and score with its strength label."""
    return explore.length_score_correlation(inputs.corpus(spark, folder))


def length_vs_score_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 smallest-id (Id, text_length, Score) rows for a scatter chart."""
    return explore.length_vs_score_extract(inputs.corpus(spark, folder))


def questions_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus questions per UTC creation year."""
    return explore.questions_per_year(inputs.corpus(spark, folder))


def top_tags_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per year for the five trend tags."""
    return explore.top_tags_over_time(inputs.corpus(spark, folder))


def tag_year_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and mean score per year for the five trend tags."""
    return explore.tag_year_scores(inputs.corpus(spark, folder))


def closed_vs_open(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean score of closed and open questions."""
    return explore.closed_vs_open(inputs.corpus(spark, folder))


def questions_with_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus questions listing 'python' at any position."""
    return explore.questions_with_tag(inputs.corpus(spark, folder), "python")


def top10_class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus questions whose first tag is one of the ten classes."""
    return explore.top10_class_rows(inputs.corpus(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled questions per class before balancing."""
    return explore.class_distribution(inputs.labelled(spark, folder))


EXPLORATION_COLUMNS = ("Id", "Score", "ClosedDate", "CreationDate", "text_length", "tag_list")


def exploration_tables(corpus: DataFrame, tags: DataFrame) -> dict[str, DataFrame]:
    """The seven exploration tables, keyed by their export name."""
    return {
        "score_distribution": explore.score_distribution(corpus),
        "top_tags": explore.top_tags(tags),
        "avg_score_by_tag": explore.avg_score_by_tag(corpus),
        "length_vs_score": explore.length_vs_score_extract(corpus).select("text_length", "Score"),
        "questions_per_year": explore.questions_per_year(corpus),
        "top_tags_over_time": explore.top_tags_over_time(corpus),
        "closed_vs_open": explore.closed_vs_open(corpus),
    }


def run_exploration_report(corpus: DataFrame, tags: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven exploration tables as CSV folders under ``out_dir``.

    Each table is small (bounded by tags, years or a fixed row count), so it
    is written as one part file. Returns one row per table: its name and row
    count, read back from the written output.
    """
    spark = corpus.sparkSession
    # All seven tables need only these columns; one persisted projection
    # replaces a scan of the corpus per table.
    light = corpus.select(*EXPLORATION_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for name, table in exploration_tables(light, tags).items():
            path = os.path.join(out_dir, name)
            export_csv(table, path, single_file=True)
            written.append((name, path))
    finally:
        light.unpersist()
    rows = None
    for name, path in written:
        n = spark.read.option("header", "true").option("multiLine", "true").csv(path).agg(F.count(F.lit(1)).alias("rows"))
        part = n.select(F.lit(name).alias("table"), F.col("rows").cast("long"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven exploration tables as CSV and list what was written."""
    out = work_dir(spark, "exploration")
    return run_exploration_report(inputs.corpus(spark, folder), inputs.tags(spark, folder), out)
