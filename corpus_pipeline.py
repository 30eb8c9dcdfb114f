"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept. ``run`` writes the result of
every stage as Parquet to the shared folder of the session and reads it again,
so that a lost executor costs at most the stage at hand.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")   # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm import bpe, line_dedup, mixture, near_dedup, quality
from tagwise.llm.common import stored
from tagwise.llm.queries import byte_tokenizer
from tagwise.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"), target="quality_score")
    return scored.filter(F.col("quality_score") >= 0.5).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that at least five documents share from all but one of them."""
    return line_dedup.drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights."""
    return mixture.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to as a check of the round trip."""
    # Stored in between, so that a task runs one Python worker with the tokenizer at a time, not two.
    encoded = stored(bpe.encode(docs.select("doc_id", "source", "text"), byte_tokenizer()), "encoded-texts")
    decoded = bpe.decode(encoded, byte_tokenizer())
    whole = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    return decoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", whole.alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
