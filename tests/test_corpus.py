"""Corpus preparation on hand-built rows: cleaning, tag order, deduplication, audits."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.operators import corpus as corpus_ops
from tagwise.operators import explore

import rows


def _corpus(spark):
    return corpus_ops.build_corpus(rows.questions(spark), rows.tags(spark))


def test_corpus_rows_and_text(spark):
    got = {r["Id"]: r for r in _corpus(spark).collect()}
    # 6 has a null title, 7 has no tags; the repeated row of 3 counts once.
    assert sorted(got) == [1, 2, 3, 4, 5, 8, 9]
    assert got[1]["text"] == "Sort ab" and got[1]["text_length"] == 7
    assert got[2]["Body_clean"] == "x &amp; y" and got[2]["text_length"] == 13
    assert got[3]["Body_clean"] == "a  d"
    assert got[4]["text"] == "Café " and got[4]["text_length"] == 5
    assert got[5]["Body_clean"] == 'say "hi", then\nleave'
    assert got[8]["text"] == " bold"


def test_tag_lists_follow_position(spark):
    got = {r["Id"]: (r["tag_list"], r["tags_string"]) for r in _corpus(spark).collect()}
    assert got[1] == (["python", "list"], "python list")
    assert got[2] == (["c#", ".net"], "c# .net")
    # A tag at two positions stays twice; the repeated (Id, Pos) row once.
    assert got[3] == (["java", "java"], "java java")
    assert got[8] == (["Python", "python "], "Python python ")
    # All tags null: kept with an empty list.
    assert got[9] == ([], "")


def test_cleaning_funnel(spark):
    r = corpus_ops.cleaning_funnel(rows.questions(spark), rows.tags(spark)).collect()[0]
    assert (r["rows_loaded"], r["questions"], r["dropped_incomplete"], r["cleaned"], r["tagged"]) == (10, 9, 1, 8, 7)
    assert r["tagged"] == _corpus(spark).count()


def test_validate_raw_inputs_reports_every_check(spark):
    got = {r["check"]: r["rows"] for r in corpus_ops.validate_raw_inputs(rows.questions(spark), rows.tags(spark)).collect()}
    assert set(got) == set(corpus_ops.VALIDATION_CHECKS)
    assert got["repeated_question_rows"] == 1
    assert got["null_title"] == 1
    assert got["null_body"] == 0
    assert got["null_creation_date"] == 1
    assert got["empty_title"] == 1 and got["empty_body"] == 1
    # '' and '2012-01-01T00:00:00Z' are the non-'NA' closing values; only '' is malformed.
    assert got["bad_closed_date"] == 1
    assert got["repeated_tag_rows"] == 1
    assert got["null_tag"] == 1
    assert got["unnormalised_tag"] == 2
    assert got["orphan_tag_questions"] == 1
    assert got["untagged_questions"] == 1


def test_labels_and_buckets(spark):
    labels = {r["Id"]: r for r in explore.question_labels(_corpus(spark)).collect()}
    assert labels[1]["status"] == "open" and labels[1]["score_bucket"] == "negative" and labels[1]["score_band"] is None
    assert labels[2]["status"] == "open" and labels[2]["score_bucket"] == "zero" and labels[2]["score_band"] == "0"
    assert labels[3]["status"] == "closed" and labels[3]["score_bucket"] == "low" and labels[3]["score_band"] == "6-20"
    assert labels[4]["score_bucket"] == "high" and labels[4]["score_band"] == "6-20"
    assert labels[5]["score_band"] == "21-100"
    assert labels[8]["status"] == "closed" and labels[8]["year"] is None
    assert labels[3]["year"] == 2014


def test_tag_counts_count_positions(spark):
    top = {r["Tag"]: r["count"] for r in explore.top_tags(rows.tags(spark)).collect()}
    # java at two positions of one question counts twice; the orphan question's tag counts too.
    assert top["java"] == 2 and top["python"] == 2 and top["html"] == 1
    assert None not in top
    trends = {(r["tag"], r["year"]): r["count"] for r in explore.top_tags_over_time(_corpus(spark)).collect()}
    # ... but a question counts once per trend tag.
    assert trends[("java", 2014)] == 1
    assert ("python", 2012) in trends and ("python", None) not in trends


def test_avg_score_by_tag_excludes_dropped_questions(spark):
    got = {r["Tag"]: (r["avg_score"], r["num_questions"]) for r in explore.avg_score_by_tag(_corpus(spark)).collect()}
    assert "html" not in got  # its question has a null title
    assert got["java"] == (10.0, 2)


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0)], "s long, n long")
    from tagwise.functions import round_mean_half_away

    got = [r[0] for r in df.select(round_mean_half_away("s", "n", 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None]


def test_utc_year_ignores_session_zone(spark):
    from tagwise.functions import creation_year

    df = spark.createDataFrame([(rows.ts(2014, 12, 31, 23),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(creation_year("t")).collect()[0][0] == 2014
        assert df.select(F.year("t")).collect()[0][0] == 2015
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_empty_inputs_give_empty_or_zero_results(spark):
    q = rows.questions(spark).limit(0)
    t = rows.tags(spark).limit(0)
    c = corpus_ops.build_corpus(q, t)
    assert c.count() == 0
    assert explore.score_range_counts(c).collect()[0].asDict() == {"negative": 0, "zero": 0, "low": 0, "high": 0}
    r = explore.length_score_correlation(c).collect()[0]
    assert r["r"] is None and r["strength"] is None
    funnel = corpus_ops.cleaning_funnel(q, t).collect()[0]
    assert funnel["rows_loaded"] == 0 and funnel["tagged"] == 0


def test_rounding_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    from tagwise.functions import round_mean_half_away

    rng = random.Random(11)
    # Made-up sums and counts, with many exact halves (counts dividing 200 * sum evenly).
    cases = [(rng.randrange(-10**9, 10**9), rng.randrange(1, 10**6)) for _ in range(4000)]
    cases += [(k * 5, 1000) for k in range(-500, 500)]

    def exact(s, n, digits):
        q = Fraction(s, n) * 10**digits
        units = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
        return (-units if q < 0 else units) / 10**digits

    df = spark.createDataFrame(cases, "s long, n long")
    got = df.select("s", "n", round_mean_half_away("s", "n", 2).alias("r2"), round_mean_half_away("s", "n", 4).alias("r4")).collect()
    for r in got:
        assert r["r2"] == exact(r["s"], r["n"], 2) and r["r4"] == exact(r["s"], r["n"], 4)
