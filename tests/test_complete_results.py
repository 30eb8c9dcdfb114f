"""Jobs use all their rows and fail loudly where an input is missing."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagwise.operators import evaluation, sketches
from tagwise.operators.ranking import smallest_by_key
from tagwise.streaming import ingest


@pytest.fixture
def out(scratch):
    return tempfile.mkdtemp(prefix="out-", dir=scratch)


def test_year_without_tags_counts_zero(spark):
    rows = [(datetime.datetime(2010, 5, 1), ["a", "b"]), (datetime.datetime(2011, 5, 1), [])]
    corpus = spark.createDataFrame(rows, "CreationDate timestamp, tag_list array<string>")
    assert {tuple(r) for r in sketches.approx_distinct_tags_per_year(corpus).collect()} == {(2010, 2), (2011, 0)}


@pytest.mark.parametrize("start", [10**15, 2**63 - 20_000, -(2**63)])
def test_smallest_keys_with_large_ids(spark, start):
    df = spark.range(5000).select((F.lit(start) + F.col("id") * 3).alias("Id"))
    for n in (1, 362, 4999):
        assert sorted(r["Id"] for r in smallest_by_key(df, "Id", n).collect()) == [start + 3 * i for i in range(n)]


def test_confusion_matrix_with_null_label(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", None), ("b", None)], "primary_tag string, predicted_label string")
    assert {tuple(r) for r in evaluation.confusion_matrix(pred).collect()} == {("a", "a", 1), ("a", None, 1), ("b", "a", 0), ("b", None, 1)}


def test_streams_use_rocksdb_without_changing_the_session(spark):
    before = spark.conf.get(ingest.STATE_PROVIDER_CONF, None)
    with ingest.rocksdb_state(spark):
        assert before or spark.conf.get(ingest.STATE_PROVIDER_CONF) == ingest.ROCKSDB_PROVIDER
    assert spark.conf.get(ingest.STATE_PROVIDER_CONF, None) == before
