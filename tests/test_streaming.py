"""Streaming jobs: stopped after part of the input and restarted, they equal the batch results."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tagwise.operators import corpus as corpus_ops
from tagwise.streaming import ingest


def _staged_files(spark, df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _feed(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_corpus_ingest_restarts_without_loss_or_duplicates(spark, folder, scratch):
    base = os.path.join(scratch, "stream_corpus")
    questions = spark.read.parquet(os.path.join(folder, "questions.parquet"))
    tags = spark.read.parquet(os.path.join(folder, "tags.parquet"))
    # Repeat a slice of rows in a later file so copies arrive in a different batch.
    doubled = questions.unionByName(questions.filter(F.col("Id") % 7 == 0))
    files = _staged_files(spark, doubled, os.path.join(base, "staged"), 6)
    grouped = ingest.store_grouped_tags(spark, tags, os.path.join(base, "grouped_tags"), "grouped_tags_restart_test")
    source, sink, ck = os.path.join(base, "incoming"), os.path.join(base, "corpus"), os.path.join(base, "ck")
    _feed(files[:3], source)
    q = ingest.start_corpus_ingest(spark, source, grouped, sink, ck, max_files_per_trigger=1)
    q.awaitTermination()
    first = spark.read.parquet(sink).count()
    _feed(files[3:], source)
    q = ingest.start_corpus_ingest(spark, source, grouped, sink, ck, max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(sink).select(*corpus_ops.CORPUS_COLUMNS)
    want = corpus_ops.build_corpus(questions, tags)
    assert 0 < first <= got.count()
    assert got.count() == want.count() == got.select("Id").distinct().count()
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])


def test_running_counts_restart_without_double_counting(spark, folder, scratch):
    base = os.path.join(scratch, "stream_counts")
    questions = spark.read.parquet(os.path.join(folder, "questions.parquet"))
    tags = spark.read.parquet(os.path.join(folder, "tags.parquet"))
    qfiles = _staged_files(spark, questions, os.path.join(base, "q_staged"), 4)
    tfiles = _staged_files(spark, tags, os.path.join(base, "t_staged"), 4)
    qsrc, tsrc = os.path.join(base, "q_in"), os.path.join(base, "t_in")
    years, tag_counts = os.path.join(base, "years"), os.path.join(base, "tags")
    for part in (slice(0, 2), slice(2, 4)):
        _feed(qfiles[part], qsrc)
        _feed(tfiles[part], tsrc)
        ingest.start_questions_per_year(spark, qsrc, years, os.path.join(base, "ck_y"), 1).awaitTermination()
        ingest.start_tag_counts(spark, tsrc, tag_counts, os.path.join(base, "ck_t"), 1).awaitTermination()
    from tagwise.functions import creation_year

    want_years = questions.select("Id", creation_year("CreationDate").alias("year")).distinct().groupBy("year").count()
    got_years = spark.read.parquet(years)
    assert set(map(tuple, got_years.collect())) == set(map(tuple, want_years.collect()))
    want_tags = tags.filter("Tag is not null").dropDuplicates(["Id", "Pos"]).groupBy("Tag").count()
    got_tags = spark.read.parquet(tag_counts)
    assert set(map(tuple, got_tags.collect())) == set(map(tuple, want_tags.collect()))


def test_tag_counts_on_rocksdb_state(spark, folder, scratch):
    base = os.path.join(scratch, "stream_rocksdb")
    tags = spark.read.parquet(os.path.join(folder, "tags.parquet"))
    files = _staged_files(spark, tags.unionByName(tags.limit(500)), os.path.join(base, "staged"), 3)
    source, out = os.path.join(base, "in"), os.path.join(base, "counts")
    before = spark.conf.get(ingest.STATE_PROVIDER_CONF, None)
    try:
        if before:
            spark.conf.unset(ingest.STATE_PROVIDER_CONF)
        ingest.use_rocksdb_state(spark)
        assert spark.conf.get(ingest.STATE_PROVIDER_CONF) == ingest.ROCKSDB_PROVIDER
        _feed(files, source)
        ingest.start_tag_counts(spark, source, out, os.path.join(base, "ck"), 1).awaitTermination()
    finally:
        if before:
            spark.conf.set(ingest.STATE_PROVIDER_CONF, before)
        else:
            spark.conf.unset(ingest.STATE_PROVIDER_CONF)
    want = tags.filter("Tag is not null").dropDuplicates(["Id", "Pos"]).groupBy("Tag").count()
    assert set(map(tuple, spark.read.parquet(out).collect())) == set(map(tuple, want.collect()))
