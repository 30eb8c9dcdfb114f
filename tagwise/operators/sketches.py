"""Approximate aggregates: one pass, fixed-size mergeable state per group.

Each estimate is a sketch that every task builds for its own rows and the
final stage merges, so memory per group stays fixed however many rows or
how skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.labels import creation_year
from tagwise.operators.corpus import dedupe_tags

QUANTILE_PROBS = (0.5, 0.9, 0.99)


def approx_distinct_tags_per_year(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tags per UTC creation year (HyperLogLog++, relative error ``rsd``).

    A year whose questions have no tags has zero.
    """
    facts = corpus.select(creation_year("CreationDate").alias("year"), F.explode_outer("tag_list").alias("tag"))
    return facts.groupBy("year").agg(F.approx_count_distinct("tag", rsd).cast("long").alias("distinct_tags"))


def approx_score_quantiles(
    corpus: DataFrame, probs: Sequence[float] = QUANTILE_PROBS, accuracy: int = 10_000, col: str = "Score"
) -> DataFrame:
    """Score quantiles; each returned value occurs in the data, rank error about 1 / accuracy."""
    arr = F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy)
    q = corpus.agg(arr.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("score"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("score").cast("int"))


def approx_top_tags(tags: DataFrame, n: int = 50, max_items_tracked: int = 100_000) -> DataFrame:
    """Estimated ``n`` most frequent tags of the raw tag table (frequent-items sketch).

    Copies of an (Id, Pos) row count once and null tags are left out; the
    sketch keeps ``max_items_tracked`` counters per task, merged at the end.
    """
    rows = dedupe_tags(tags.select("Id", "Pos", "Tag").filter(F.col("Tag").isNotNull()))
    top = rows.agg(F.call_function("approx_top_k", F.col("Tag"), F.lit(n), F.lit(max_items_tracked)).alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("Tag"), F.col("count").cast("long").alias("count"))
