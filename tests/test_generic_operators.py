"""Generic filters, rounding, extraction, unions and the text pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.functions import round_metric
from tagwise.operators import corpus as corpus_ops
from tagwise.operators import explore, features
from tagwise.operators.ranking import head_extract, ordinal_sort, union_tagged

import rows


def test_filters(spark):
    c = corpus_ops.build_corpus(rows.questions(spark), rows.tags(spark))
    assert sorted(r["Id"] for r in corpus_ops.filter_score(c, lo=0).collect()) == [2, 3, 4, 5, 8, 9]
    assert [r["Id"] for r in corpus_ops.filter_score(c, lo=10, hi=10).collect()] == [3]
    assert [r["Id"] for r in corpus_ops.filter_has_tag(c, "python").collect()] == [1]
    labelled = corpus_ops.labelled_rows(c)
    assert sorted(r["Id"] for r in labelled.collect()) == [1, 2, 3, 4, 5]
    assert corpus_ops.filter_classes(labelled, "primary_tag", ["php"]).count() == 1


def test_round_metric_and_ordinal_sort(spark):
    df = spark.createDataFrame([("low", 0.71316), ("zero", 0.5), ("odd", 0.1), ("negative", 1.0)], "b string, x double")
    assert [r[0] for r in df.select(round_metric("x", 2, 100)).collect()] == [71.32, 50.0, 10.0, 100.0]
    order = [r["b"] for r in ordinal_sort(df, "b", ["negative", "zero", "low", "high"]).collect()]
    assert order == ["negative", "zero", "low", "odd"]


def test_head_extract_and_union(spark):
    c = corpus_ops.build_corpus(rows.questions(spark), rows.tags(spark))
    head = head_extract(c, ["text_length", "Score"], 3).collect()
    assert [r["Id"] for r in head] == [1, 2, 3] and head[0]["text_length"] == 7
    per_tag = {t: explore.questions_per_year(corpus_ops.filter_has_tag(c, t)) for t in ("python", "java")}
    u = union_tagged(per_tag).collect()
    trends = explore.top_tags_over_time(c, ("python", "java")).collect()
    assert sorted(map(tuple, u)) == sorted(map(tuple, trends))


def test_text_pipeline_fits_once_and_applies(spark):
    # Made-up documents.
    train = spark.createDataFrame(
        [(1, "spark joins and spark sql", 20.0), (2, "pandas frames", 13.0), (3, "spark streaming state", 21.0)],
        "Id long, text string, text_length double",
    )
    model = features.fit_text_pipeline(train, min_doc_freq=1, num_features=64, extra_cols=["text_length"])
    out = model.transform(train).select("Id", F.inline(features.sparse_entries("features"))).collect()
    assert {r["index"] for r in out if r["Id"] == 1} >= {64}
    vocab_model = features.fit_text_pipeline(train, vocabulary=["spark", "pandas"], min_doc_freq=1)
    v = vocab_model.transform(train).select("Id", F.inline(features.sparse_entries("features"))).collect()
    assert {r["index"] for r in v} <= {0, 1}
    words = features.remove_domain_stop_words(features.tokenize(train), extra=["spark"])
    assert all("spark" not in r["words"] for r in words.collect())
    empties = features.drop_empty_tokens(spark.createDataFrame([(["", "a", ""],)], "words array<string>"))
    assert empties.collect()[0]["words"] == ["a"]


def test_casts_and_projection(spark):
    # Made-up raw values, some malformed.
    df = spark.createDataFrame([("3", "1.5", "x"), ("NA", "2", "y")], "Score string, text_length string, other string")
    cast = corpus_ops.cast_columns(df, {"Score": "int", "text_length": "double"})
    assert [tuple(r) for r in cast.collect()] == [(3, 1.5, "x"), (None, 2.0, "y")]
    assert corpus_ops.project_metadata(cast, ["other"]).columns == ["other"]


def test_label_functions_edge_values(spark):
    import datetime as dt

    from tagwise.functions import closure_status, correlation_strength, score_band

    df = spark.createDataFrame(
        [(dt.datetime(2012, 1, 1), 2.5, 0.51), (None, 100.5, -0.31), (None, -0.5, 0.3), (None, None, None)],
        "closed timestamp, s double, r double",
    )
    got = df.select(closure_status("closed"), score_band("s"), correlation_strength("r")).collect()
    assert [tuple(r) for r in got] == [
        ("closed", "1-5", "Strong correlation"),
        ("open", "100+", "Moderate correlation"),
        ("open", None, "Weak correlation"),
        ("open", None, None),
    ]


def test_describe_and_correlation_degenerate_inputs(spark):
    one = spark.createDataFrame([(5, 5)], "Score int, text_length int")
    d = {r["column"]: r for r in explore.describe_numeric(one, ["Score", "text_length"]).collect()}
    assert d["Score"]["count"] == 1 and d["Score"]["mean"] == 5.0 and d["Score"]["stddev"] is None
    constant = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "text_length int, Score int")
    r = explore.length_score_correlation(constant).collect()[0]
    assert r["r"] is None and r["strength"] is None
