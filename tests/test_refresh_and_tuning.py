"""The stored corpus under refreshes, tag suggestions and the penalty search."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

import rows
from tagwise.plans.refresh import refresh_corpus, start_corpus
from tagwise.plans.tuning import split_features, tune_penalty
from tagwise.sources.versions import read_version, versions, write_version


@pytest.fixture
def path(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def content(df):
    return sorted((r["Id"], r["Score"], r["Title"], tuple(r["tag_list"])) for r in df.collect())


def test_refresh_replaces_adds_and_removes_questions(spark, path):
    start_corpus(rows.questions(spark), rows.tags(spark), path)
    before = content(read_version(spark, path))
    q = lambda i, title: (i, "10", rows.ts(2020), "NA", 7, title, "<p>new</p>")
    questions = spark.createDataFrame([q(1, "New title"), q(2, None), q(3, "No tags now"), q(50, "Another")], rows.QUESTIONS_SCHEMA)
    tags = spark.createDataFrame([(1, 1, "go"), (2, 1, "c#"), (50, 1, "rust")], rows.TAGS_SCHEMA)
    refresh_corpus(spark, path, questions, tags)
    after = content(read_version(spark, path))
    assert after == sorted([r for r in before if r[0] not in (1, 2, 3)] + [(1, 7, "New title", ("go",)), (50, 7, "Another", ("rust",))])
    assert refresh_corpus(spark, path, questions, tags) == 3
    assert content(read_version(spark, path)) == after
    assert content(read_version(spark, path, version=1)) == before


def test_stopped_write_leaves_the_last_version(spark, path):
    write_version(spark.range(5), path)
    broken = read_version(spark, path).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(broken, path)
    assert versions(spark, path).count() == 1 and read_version(spark, path).count() == 5
    with pytest.raises(ValueError, match="no complete version"):
        read_version(spark, path + "-missing")


def test_penalty_search_finds_a_planted_signal(spark):
    planted = spark.range(600).select(
        F.col("id").alias("Id"),
        F.when(F.col("id") % 2 == 0, F.lit("good answer")).otherwise(F.lit("bad reply")).alias("text"),
        F.lit(10.0).alias("text_length_double"),
        (F.col("id") % 2 * 3.0).alias("log_score"),
    )
    found = tune_penalty(split_features(planted), penalties=(0.1, 0.001), mixings=(0.0, 1.0)).collect()
    chosen = [r for r in found if r["chosen"]]
    assert len(found) == 4 and len(chosen) == 1
    assert chosen[0]["validation_rmse"] == min(r["validation_rmse"] for r in found)
    assert chosen[0]["test_rmse"] < 0.1 < 1 < chosen[0]["mean_rmse"]
    assert all((r["test_rmse"] is None) != r["chosen"] for r in found)
