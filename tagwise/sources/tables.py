"""Parquet tables: the raw inputs by name, and the stored clean corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one Parquet table, with a declared schema if given; filters and projections push into the scan."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def write_corpus(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write the clean corpus as Parquet, replacing any earlier output.

    The earlier output is deleted before the job starts. A run that stops in
    between leaves no corpus, and a rerun writes the same rows.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored clean corpus."""
    return spark.read.parquet(path)
