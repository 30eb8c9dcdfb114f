"""Reproducible sampling and splitting.

``method="hash"`` (the default) keeps a row when a hash of its id, a seed and
a salt falls below its fraction. The choice depends only on the row, so it is
the same at any parallelism, after a lost executor recomputes a partition,
and between runs. ``method="random"`` uses Spark's seeded samplers, which
depend on the partition layout. Sampling and splitting use different salts
so that a row's sampling fate does not predict its split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.hashing import unit_hash
from tagwise.operators.explore import LABELLED_ROWS_CTE

SAMPLE_SALT = "stratified-sample"
CAP_SALT = "capped-sample"
SPLIT_SALT = "train-test-split"


def stratum_fractions(df: DataFrame, col: str = "primary_tag", target: int = 10_000) -> DataFrame:
    """Per class: its row count and ``fraction = min(1, target / count)``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        col, "count", F.least(F.lit(1.0), F.lit(float(target)) / F.col("count")).alias("fraction")
    )


def stratified_sample(
    df: DataFrame,
    col: str = "primary_tag",
    target: int = 10_000,
    seed: int = 42,
    method: str = "hash",
    key: str = "Id",
) -> DataFrame:
    """Keep each row independently with its class's fraction.

    Classes of at most ``target`` rows stay whole; larger ones shrink to about
    ``target``. The fractions are one number per class (bounded by the class
    set), brought to the driver and applied as a literal map, so the data is
    read once more only for the class counts.
    """
    fractions = {r[col]: float(r["fraction"]) for r in stratum_fractions(df, col, target).collect()}
    if method == "random":
        return df.sampleBy(col, fractions, seed)
    if not fractions:
        return df.filter(F.lit(False))
    fmap = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
    return df.filter(unit_hash(SAMPLE_SALT, seed, key) < F.element_at(fmap, F.col(col)))


def capped_sample(df: DataFrame, n: int = 100_000, seed: int = 42, method: str = "hash", key: str = "Id") -> DataFrame:
    """A uniform sample of ``min(n, N)`` rows, never more than ``n``.

    Hash mode keeps the ``n`` rows with the smallest hash value. A first pass
    counts N; rows whose hash is below a fraction a few standard deviations
    above ``n / N`` become candidates, so only about ``n`` (Id, hash) pairs
    reach the top-n step; the largest kept pair then becomes a threshold for
    a plain filter, so the sample itself needs no join or shuffle.
    """
    total = df.count()
    if total <= n:
        return df
    if method == "random":
        return df.sample(False, min(1.0, n / total), seed).limit(n)
    frac = min(1.0, (n + 6.0 * math.sqrt(n) + 10.0) / total)
    u = unit_hash(CAP_SALT, seed, key)
    ranked = df.select(F.col(key), u.alias("_u")).filter(F.col("_u") < frac)
    cutoff = (
        ranked.orderBy("_u", key).limit(n).agg(F.max(F.struct("_u", key)).alias("_m")).collect()[0]["_m"]
    )
    if cutoff is None:
        return df.filter(F.lit(False))
    pair = F.struct(u.alias("_u"), F.col(key).alias(key))
    limit = F.struct(F.lit(cutoff["_u"]).alias("_u"), F.lit(cutoff[key]).cast(df.schema[key].dataType).alias(key))
    return df.filter((u < frac) & (pair <= limit))


def assign_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    seed: int = 42,
    key: str = "Id",
    col: str = "split",
) -> DataFrame:
    """Label every row with a split name; shares follow ``weights``; unstratified."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = unit_hash(SPLIT_SALT, seed, key)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < b, F.lit(name)) if expr is None else expr.when(u < b, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(col, expr)


def train_test_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, method: str = "hash", key: str = "Id"
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete training and test sets."""
    if method == "random":
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    labelled = assign_split(df, weights, seed=seed, key=key, col="_split")
    train = labelled.filter(F.col("_split") == "train").drop("_split")
    test = labelled.filter(F.col("_split") == "test").drop("_split")
    return train, test


def _sampling_sql():
    return f"""{LABELLED_ROWS_CTE},
counts AS (SELECT primary_tag, count(*) AS count FROM labelled GROUP BY primary_tag)
SELECT primary_tag, count, least(1.0, 10000.0 / count) AS fraction FROM counts
"""


# Reference SQL (DuckDB): per-class fractions towards 10,000 rows.
STRATUM_FRACTIONS_SQL = _sampling_sql()
