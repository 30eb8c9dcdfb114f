"""A group of copies holding most of the rows collapses exactly (partial aggregation)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.operators import corpus as corpus_ops
from tagwise.operators import explore

import rows


def test_hot_copies_collapse(spark):
    # Made-up skew: one question row and one tag row each copied 300,000 times.
    hot_q = spark.range(300_000).select(
        F.lit(1).cast("long").alias("Id"),
        F.lit("10").alias("OwnerUserId"),
        F.lit(None).cast("timestamp").alias("CreationDate"),
        F.lit("NA").alias("ClosedDate"),
        F.lit(4).alias("Score"),
        F.lit("Sort").alias("Title"),
        F.lit("<p>a</p><p>b</p>").alias("Body"),
    )
    hot_t = spark.range(300_000).select(F.lit(1).cast("long").alias("Id"), F.lit(1).alias("Pos"), F.lit("python").alias("Tag"))
    questions = rows.questions(spark).filter("Id <> 1").unionByName(hot_q).repartition(16)
    tags = rows.tags(spark).filter("Id <> 1").unionByName(hot_t).repartition(16)
    corpus = {r["Id"]: r for r in corpus_ops.build_corpus(questions, tags).collect()}
    assert corpus[1]["tag_list"] == ["python"] and corpus[1]["text"] == "Sort ab"
    assert sorted(corpus) == [1, 2, 3, 4, 5, 8, 9]
    top = {r["Tag"]: r["count"] for r in explore.top_tags(tags).collect()}
    assert top["python"] == 2  # the hot copy once, plus the orphan question's tag
    funnel = corpus_ops.cleaning_funnel(questions, tags).collect()[0]
    assert funnel["rows_loaded"] == 300_009 and funnel["questions"] == 9
    checks = {r["check"]: r["rows"] for r in corpus_ops.validate_raw_inputs(questions, tags).collect()}
    assert checks["repeated_question_rows"] == 300_000 - 1 + 1
    assert checks["repeated_tag_rows"] == 300_000 - 1 + 1
