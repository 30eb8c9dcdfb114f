"""CSV export and import keep null, empty and literal words apart, and survive multi-line fields."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tagwise.sources.csv import export_csv, read_posts_csv, read_result_csv, read_tags_csv
from tagwise.sources.schemas import QUESTIONS_SCHEMA, TAGS_SCHEMA

import rows


def test_result_roundtrip_keeps_null_and_empty_apart(spark, scratch):
    # Made-up tag counts covering null, empty, literal words, blanks, quotes and line breaks.
    data = [("a", 1), (None, 2), ("", 3), ("null", 4), ("nan", 5), (" x ", 6), ('q"uote, and\nnewline', 7), ("NA", 8), ("\t", 9)]
    schema = T.StructType([T.StructField("Tag", T.StringType()), T.StructField("n", T.LongType())])
    path = os.path.join(scratch, "roundtrip")
    export_csv(spark.createDataFrame(data, schema), path)
    export_csv(spark.createDataFrame(data, schema), path)  # replacing earlier output
    back = sorted((tuple(r) for r in read_result_csv(spark, path, schema).collect()), key=lambda x: x[1])
    assert back == data


def test_questions_and_tags_roundtrip(spark, scratch):
    q = rows.questions(spark)
    qpath = os.path.join(scratch, "questions_csv")
    export_csv(q, qpath)
    back = read_posts_csv(spark, qpath)
    assert back.schema == QUESTIONS_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, q.collect()), key=repr)
    t = rows.tags(spark)
    tpath = os.path.join(scratch, "tags_csv")
    export_csv(t, tpath)
    tback = read_tags_csv(spark, tpath)
    assert tback.schema == TAGS_SCHEMA
    assert sorted(map(tuple, tback.collect()), key=repr) == sorted(map(tuple, t.collect()), key=repr)


def test_real_questions_roundtrip_any_split(spark, folder, scratch):
    q = spark.read.parquet(os.path.join(folder, "questions.parquet"))
    path = os.path.join(scratch, "questions_many")
    export_csv(q.repartition(5), path)
    back = read_posts_csv(spark, path)
    assert back.count() == q.count()
    assert back.exceptAll(q).count() == 0 and q.exceptAll(back).count() == 0
