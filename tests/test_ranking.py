"""Top-k helpers that prune candidates before the single-task merge, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagwise.operators.ranking import smallest_by_key, top_k_by_count


def test_smallest_by_key_matches_sort(spark):
    rng = random.Random(7)
    # Made-up keys: a dense run, a far outlier and many repeats of one key.
    keys = list(range(1000, 6000)) + [10**12] + [3000] * 400 + [rng.randrange(0, 10**9) for _ in range(3000)]
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "Id long, v long").repartition(6)
    for n in (1, 50, 2500, 4000):
        got = sorted(r["Id"] for r in smallest_by_key(df, "Id", n).collect())
        assert got == sorted(keys)[:n]
    assert smallest_by_key(df, "Id", 10**6).count() == len(keys)


def test_top_k_by_count_matches_sort_with_ties(spark):
    rng = random.Random(3)
    # Made-up term counts with a long tail and ties at every level.
    counts = [(f"t{i:05d}", max(1, int(20000 / (i + 1)) + rng.choice([0, 0, 1]))) for i in range(6000)]
    df = spark.createDataFrame(counts, "term string, count long").repartition(5)
    order = [F.col("count").desc(), F.col("term").asc()]
    for k in (1, 10, 333, 5000, 7000):
        got = [(r["term"], r["count"]) for r in top_k_by_count(df, "count", k, order).collect()]
        assert got == sorted(counts, key=lambda x: (-x[1], x[0]))[:k]
