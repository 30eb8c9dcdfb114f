"""Top-k, ordinal sorting and ranking with explicit tie-breaks.

Every ranking names a total order (a measure, then the key) so that results
do not depend on partitioning. ``top_k`` plans as ``TakeOrderedAndProject``:
each task keeps its own k best rows and only k rows per task are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _order(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def top_k(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a list of sort columns)."""
    return df.orderBy(*_order(order)).limit(k)


def top_k_by_count(df: DataFrame, count_col: str, k: int, order: OrderSpec) -> DataFrame:
    """Exact top ``k`` by a positive count, with only about ``k`` rows reaching the merge.

    A plain top-k sends up to ``k`` rows from every partition to one task. Here
    a histogram of ``floor(log2(count))`` (at most 64 buckets, read back to the
    driver) gives the largest power of two ``t`` with at least ``k`` rows at or
    above it; rows below ``t`` cannot be in the top ``k`` and are filtered out
    first. ``order`` must start with the count descending. Scan ``df`` cheaply
    (stored or persisted): it is read twice.
    """
    hist = df.groupBy(F.floor(F.log2(F.col(count_col))).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    cum, threshold = 0, None
    for r in sorted(hist, key=lambda r: -(r["b"] if r["b"] is not None else -1)):
        if r["b"] is None:
            continue
        cum += r["n"]
        if cum >= k:
            threshold = 2.0 ** r["b"]
            break
    candidates = df if threshold is None else df.filter(F.col(count_col) >= F.lit(threshold))
    return top_k(candidates, order, k)


def smallest_by_key(df: DataFrame, key: str, n: int, bins: int = 1024, rounds: int = 2) -> DataFrame:
    """Exactly the ``n`` rows with the smallest integer ``key`` (nulls left out).

    Instead of a top-n that merges ``n`` rows per partition in one task, a few
    passes over the key alone narrow a threshold: each pass counts keys in
    ``bins`` equal ranges (read back to the driver) and keeps the range where
    the ``n``-th key falls. Rows at or below the final range's upper edge are
    the candidates, typically ``n`` plus a fraction of one range. Scan ``df``
    cheaply (stored or persisted): it is read ``rounds + 2`` times.
    """
    keyed = df.filter(F.col(key).isNotNull())
    stats = keyed.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    if stats["n"] <= n:
        return top_k(keyed, [key], n)
    # Decimals hold the distance between any two longs.
    lo, hi, below, distance = int(stats["lo"]), int(stats["hi"]), 0, F.col(key).cast("decimal(20,0)")
    for _ in range(rounds):
        width = -(-(hi - lo + 1) // bins)
        in_range = keyed.filter(F.col(key).between(lo, hi))
        bucket = F.floor((distance - F.lit(lo)) / F.lit(width)).cast("long") if width > 1 else (distance - F.lit(lo)).cast("long")
        counts = in_range.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        for b, c in sorted((r["b"], r["c"]) for r in counts):
            if below + c >= n:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            below += c
        if width == 1:
            break
    return top_k(keyed.filter(F.col(key) <= F.lit(hi)), [key], n)


def rank_rows(df: DataFrame, order: OrderSpec, name: str = "rank", partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``row_number`` under ``order``, overall or per partition key.

    Without a partition key the window runs in one task, so use it only on a
    result already cut to a bounded size (a top-k).
    """
    w = Window.partitionBy(*partition_by).orderBy(*_order(order)) if partition_by else Window.orderBy(*_order(order))
    return df.withColumn(name, F.row_number().over(w))


def top_then_rank(
    df: DataFrame, pick_by: OrderSpec, rank_by: OrderSpec, n: int = 20, name: str = "rank"
) -> DataFrame:
    """Take the top ``n`` under one order, then number them 1..n under another."""
    return rank_rows(top_k(df, pick_by, n), rank_by, name)


def head_extract(df: DataFrame, cols: Sequence[str], n: int, key: str = "Id") -> DataFrame:
    """``n`` rows of ``cols`` chosen reproducibly: those with the smallest ``key``."""
    return smallest_by_key(df.select(*dict.fromkeys([key, *cols])), key, n)


def union_tagged(frames: dict[str, DataFrame], label_col: str = "tag") -> DataFrame:
    """``UNION ALL`` of per-label results, each marked with its label in ``label_col``."""
    out = None
    for label, df in frames.items():
        part = df.select(F.lit(label).alias(label_col), *df.columns)
        out = part if out is None else out.unionByName(part)
    return out


def ordinal_position(col: Column | str, order: Sequence[str]) -> Column:
    """1-based position of a value in a declared order; unknown values sort last."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), c)
    return F.when(pos == 0, F.lit(len(order) + 1)).otherwise(pos).cast("int")


def ordinal_sort(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Sort rows by a categorical column in a declared order."""
    return df.orderBy(ordinal_position(col, order), F.col(col))
