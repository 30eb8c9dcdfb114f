"""Tables stored in numbered versions, so that readers never see half a write.

A version is written to a folder of its own. Only then is a line with its
number and folder added to the table's log, in one small atomic append. A run
that stops earlier leaves a folder that nobody reads, and can simply be rerun.
Older versions stay readable until somebody removes them. One writer at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, folder string"


def versions(spark: SparkSession, path: str) -> DataFrame:
    """Rows (version, folder) of the complete versions; none for a table that doesn't exist yet."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(path, "log"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, or as of now."""
    known = versions(spark, path)
    known = known if version is None else known.filter(F.col("version") == version)
    last = known.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    if last is None:
        raise ValueError(f"no complete version {version or ''} of {path}")
    return spark.read.parquet(os.path.join(path, last["folder"]))


def write_version(df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version and return its number; ``df`` may read earlier versions."""
    spark = df.sparkSession
    number = (versions(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"version-{number:06d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(os.path.join(path, folder))
    spark.createDataFrame([(number, folder)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(path, "log"))
    return number
