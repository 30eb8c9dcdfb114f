"""The corpus operators applied to a folder of tables.

Each function takes the session and a folder and returns one row per input
row, with digests in place of long results. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm import bpe, line_dedup, mixture, near_dedup, page_text, passage_dedup, quality, token_records, vector_search, warc
from tagwise.llm.common import stored
from tagwise.session import work_dir
from tagwise.sources.tables import read_table


def byte_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources are weighted 5, 2 and 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixture.word_count("text").alias("size"))
    docs = stored(docs, "mixture-sizes")
    sources = stored(mixture.capped_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixture-targets")
    mixed = mixture.mix(docs, sources, docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def token_record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and return their index, read back from the files."""
    path = work_dir(spark, "token-records")
    token_records.write_records(read_table(spark, folder, "documents"), path, byte_tokenizer())
    index = token_records.write_index(spark, path)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, byte_tokenizer()).drop("text"), byte_tokenizer())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after the removal of lines that at least five of them share."""
    kept = line_dedup.drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after the removal of passages of 13 words or more that an earlier one has."""
    kept = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_dedup.near_duplicate_groups(docs).select("doc_id", "group_id", "group_size")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    scored = quality.score_quality(docs, labels)
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive and return its records, revisits resolved, as read back."""
    path = work_dir(spark, "page-archive")
    archive = warc.write_archives(read_table(spark, folder, "pages"), path)
    records = stored(warc.read_archives(spark, path, archive).drop("payload"), "page-records")
    resolved = warc.resolve_revisits(records, "payload_bytes")
    return resolved.select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original_id").alias("refers_to"),
        "record_id",
    )
