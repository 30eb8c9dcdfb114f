"""Streaming queries run to completion over a folder's tables, with results read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators.corpus import CORPUS_COLUMNS
from tagwise.plans import inputs
from tagwise.session import work_dir
from tagwise.sources.tables import table_path
from tagwise.streaming import ingest


def table_stream_source(folder: str, name: str) -> str:
    """A glob naming the table's file(s), usable as a file-stream source."""
    return table_path(folder, name) + "*"


def streaming_corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "corpus_stream")
    table = "grouped_tags_" + os.path.basename(base).replace("-", "_")
    grouped = ingest.store_grouped_tags(spark, inputs.tags(spark, folder), os.path.join(base, "grouped_tags"), table)
    sink = os.path.join(base, "corpus")
    with ingest.rocksdb_state(spark):
        q = ingest.start_corpus_ingest(spark, table_stream_source(folder, "questions"), grouped, sink, os.path.join(base, "checkpoint"))
        q.awaitTermination()
    return spark.read.parquet(sink).select(*CORPUS_COLUMNS)


def streaming_questions_per_year(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "questions_per_year_stream")
    out = os.path.join(base, "counts")
    with ingest.rocksdb_state(spark):
        q = ingest.start_questions_per_year(spark, table_stream_source(folder, "questions"), out, os.path.join(base, "checkpoint"))
        q.awaitTermination()
    return spark.read.parquet(out).select("year", "count")


def streaming_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "tag_counts_stream")
    out = os.path.join(base, "counts")
    with ingest.rocksdb_state(spark):
        q = ingest.start_tag_counts(spark, table_stream_source(folder, "tags"), out, os.path.join(base, "checkpoint"))
        q.awaitTermination()
    return spark.read.parquet(out).select("Tag", "count")
