"""Sampling and splitting: exact parts, allowed error, and independence of the layout."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tagwise.functions import unit_hash
from tagwise.operators import sampling


def _classes(spark, sizes):
    """Made-up labelled rows: consecutive ids, classes of the given sizes."""
    rows = []
    i = 0
    for cls, n in sizes.items():
        for _ in range(n):
            rows.append((i, cls))
            i += 1
    return spark.createDataFrame(rows, "Id long, primary_tag string")


def test_unit_hash_is_uniform_and_layout_free(spark):
    df = spark.range(20000).withColumnRenamed("id", "Id")
    a = df.select("Id", unit_hash("s", 42, "Id").alias("u"))
    b = df.repartition(7).select("Id", unit_hash("s", 42, "Id").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).collect()[0]
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.01


def test_stratified_sample_keeps_small_classes_whole(spark):
    df = _classes(spark, {"python": 30000, "java": 12000, "ios": 800})
    s = sampling.stratified_sample(df, target=10000, seed=42)
    counts = {r["primary_tag"]: r["count"] for r in s.groupBy("primary_tag").count().collect()}
    assert counts["ios"] == 800
    assert 9500 <= counts["python"] <= 10500 and 9500 <= counts["java"] <= 10500
    assert s.select("Id").distinct().count() == s.count()
    again = sampling.stratified_sample(df.repartition(5), target=10000, seed=42)
    assert sorted(r["Id"] for r in again.collect()) == sorted(r["Id"] for r in s.collect())
    fr = {r["primary_tag"]: r["fraction"] for r in sampling.stratum_fractions(df).collect()}
    assert fr["ios"] == 1.0 and math.isclose(fr["python"], 1 / 3)


def test_capped_sample_bounds(spark):
    df = spark.range(50000).withColumnRenamed("id", "Id")
    s = sampling.capped_sample(df, n=20000, seed=42)
    n = s.count()
    assert 19700 <= n <= 20000
    assert s.select("Id").distinct().count() == n
    small = sampling.capped_sample(df.limit(100), n=20000)
    assert small.count() == 100
    again = sampling.capped_sample(df.repartition(3), n=20000, seed=42)
    assert sorted(r["Id"] for r in again.collect()) == sorted(r["Id"] for r in s.collect())


def test_split_is_disjoint_complete_and_independent_of_sampling(spark):
    df = spark.range(40000).withColumnRenamed("id", "Id")
    labelled = sampling.assign_split(df)
    n = labelled.count()
    assert n == 40000 and labelled.select("Id").distinct().count() == n
    test_share = labelled.filter("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 5 * math.sqrt(0.16 / n)
    train, test = sampling.train_test_split(df)
    assert train.join(test, "Id").count() == 0 and train.count() + test.count() == n
    # A row's sampling fate does not predict its split.
    kept = df.filter(unit_hash(sampling.SAMPLE_SALT, 42, "Id") < 0.1).select("Id")
    share_in_kept = sampling.assign_split(kept).filter("split = 'test'").count() / kept.count()
    assert abs(share_in_kept - 0.2) < 0.03
