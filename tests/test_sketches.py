"""One-pass estimates stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.functions import creation_year
from tagwise.operators import explore, sketches
from tagwise.plans import inputs


def test_approx_top_tags_within_one_percent(spark, folder):
    tags = inputs.tags(spark, folder)
    approx = {r["Tag"]: r["count"] for r in sketches.approx_top_tags(tags).collect()}
    exact = {r["Tag"]: r["count"] for r in explore.top_tags(tags).collect()}
    assert len(approx) <= 50
    fiftieth = min(exact.values())
    for tag, c in exact.items():
        if c > 1.02 * fiftieth:
            assert tag in approx and abs(approx[tag] - c) <= 0.01 * c


def test_approx_distinct_tags_per_year_within_five_percent(spark, folder):
    corpus = inputs.corpus(spark, folder)
    got = {r["year"]: r["distinct_tags"] for r in sketches.approx_distinct_tags_per_year(corpus).collect()}
    exact = corpus.select(creation_year("CreationDate").alias("year"), F.explode("tag_list").alias("t")).distinct()
    for r in exact.groupBy("year").count().collect():
        assert abs(got[r["year"]] - r["count"]) <= 0.05 * r["count"]


def test_approx_score_quantiles_rank_error(spark, folder):
    corpus = inputs.corpus(spark, folder)
    scores = sorted(r["Score"] for r in corpus.select("Score").collect())
    n = len(scores)
    rows = sketches.approx_score_quantiles(corpus).collect()
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["score"] in set(scores)
        below = sum(s < r["score"] for s in scores)
        at_or_below = sum(s <= r["score"] for s in scores)
        assert below <= r["p"] * n + 0.01 * n and at_or_below >= r["p"] * n - 0.01 * n
