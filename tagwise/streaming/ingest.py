"""Incremental corpus building and running counts with Structured Streaming.

Sources are Parquet file streams (a folder or a glob). Every job keeps its
progress and state in a checkpoint folder, so a restart after a stop resumes
from the last committed batch: file sinks commit each batch atomically and
the count tables are rewritten whole per batch, so nothing is lost or
counted twice. Repeated rows are removed by streaming deduplication on the
row key; no watermark is set because late rows must never be dropped, so
the deduplication state holds every key seen (use the RocksDB state store
provider for large archives).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise.functions.labels import creation_year
from tagwise.operators.corpus import CORPUS_COLUMNS, attach_tags, clean_text, collect_tags, drop_incomplete
from tagwise.sources.schemas import QUESTIONS_SCHEMA, TAGS_SCHEMA


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, on local disk, checkpointed) unless the
    session already names a state store provider. Applies to queries started afterwards;
    a restarted query keeps the provider recorded in its checkpoint."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's setting is restored after."""
    before = spark.conf.get(STATE_PROVIDER_CONF, None)
    use_rocksdb_state(spark)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER_CONF, before) if before else spark.conf.unset(STATE_PROVIDER_CONF)


def _read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def store_grouped_tags(spark: SparkSession, tags: DataFrame, path: str, table: str, buckets: int | None = None) -> DataFrame:
    """Store per-question tag lists as a table bucketed and sorted by ``Id``.

    The streaming deduplication hash-partitions each micro-batch by ``Id``
    into ``spark.sql.shuffle.partitions`` parts; with the same bucket count
    the join to this table reads it without an exchange, so each batch moves
    only its own rows. The table is registered in the session catalog with
    its files at ``path``.
    """
    n = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    (
        collect_tags(tags)
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(n, "Id")
        .sortBy("Id")
        .saveAsTable(table)
    )
    return spark.table(table)


def start_corpus_ingest(
    spark: SparkSession,
    questions_source: str,
    grouped_tags: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append clean, tagged questions to a Parquet corpus as question files arrive.

    ``grouped_tags`` (Id, tag_list, tags_string) is a static table, best
    stored once with :func:`store_grouped_tags` so each batch only scans it
    and joins without reshuffling it. A question id seen before adds
    nothing; rows are never dropped for being late.
    """
    questions = _read_stream(spark, questions_source, QUESTIONS_SCHEMA, max_files_per_trigger)
    posts = drop_incomplete(questions).dropDuplicates(["Id"])
    corpus = attach_tags(clean_text(posts), grouped_tags).select(*CORPUS_COLUMNS)
    writer = (
        corpus.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now).start()


def _overwrite_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_questions_per_year(
    spark: SparkSession,
    questions_source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of distinct questions per UTC creation year up to date."""
    questions = _read_stream(spark, questions_source, QUESTIONS_SCHEMA, max_files_per_trigger)
    keyed = questions.select("Id", creation_year("CreationDate").alias("year")).dropDuplicates(["Id"])
    counts = keyed.groupBy("year").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_table(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now).start()


def start_tag_counts(
    spark: SparkSession,
    tags_source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of distinct (Id, Pos) assignments per non-null tag up to date."""
    tags = _read_stream(spark, tags_source, TAGS_SCHEMA, max_files_per_trigger)
    rows = tags.filter(F.col("Tag").isNotNull()).dropDuplicates(["Id", "Pos"])
    counts = rows.groupBy("Tag").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_table(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now).start()
