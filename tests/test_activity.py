"""Related questions, author histories, cohorts and quantiles against brute force on small made-up rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tagwise.operators import activity
from tagwise.operators.quantiles import exact_quantiles
from tagwise.operators.related import related_questions

from rows import ts


def expected_related(titles, best=5):
    sets = {i: set(t.lower().split()) for i, t in titles.items() if t}
    out = set()
    for i, a in sets.items():
        near = sorted((-len(a & b) / len(a | b), j) for j, b in sets.items() if j != i and 2 * len(a & b) >= len(a | b))
        out |= {(i, j, round(-s, 9), r) for r, (s, j) in enumerate(near[:best], 1)}
    return out


def test_related_questions_of_short_and_long_titles(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    titles = {i: " ".join(rng.sample(words, rng.choice((1, 2, 3, 5, 8, 9, 12, 20)))) for i in range(150)}
    for i in range(150, 300):
        kept = titles[i % 150].split()[rng.choice((0, 0, 1, 2)) :] + rng.sample(words, rng.choice((0, 1, 2)))
        titles[i] = " ".join(kept).upper()
    titles |= {i: "same title here" for i in range(300, 320)} | {400: "", 401: None}
    df = spark.createDataFrame(list(titles.items()), "Id long, Title string")
    got = {(r[0], r[1], round(r[2], 9), r[3]) for r in related_questions(df).collect()}
    # "here" and "same" are stop words, which changes no similarity between these titles.
    assert got == expected_related(titles)


def test_author_history_does_not_look_ahead(spark):
    rows = [(i, "a" if i % 3 else "NA", None if i == 7 else ts(2015, 1, 1 + i // 4, i % 4 // 2), i) for i in range(40)]
    df = lambda r: spark.createDataFrame(r, "Id long, OwnerUserId string, CreationDate timestamp, Score int")
    whole = {r["Id"]: r for r in activity.author_history(df(rows)).collect()}
    early = activity.author_history(df(rows[:20])).collect()
    assert len(whole) == 40 and all(whole[r["Id"]] == r for r in early)
    # 4 and 5 were asked at the same moment: neither is earlier than the other.
    assert whole[4]["earlier_questions"] == whole[5]["earlier_questions"] == 2
    assert whole[7]["hour"] is None and whole[7]["earlier_questions"] == 0


def test_exact_quantiles(spark):
    rng = random.Random(2)
    values = {g: [rng.choice((rng.randrange(-50, 50), rng.randrange(-(10**9), 10**9))) for _ in range(n)] for g, n in (("a", 1), ("b", 10), ("c", 777))}
    values["d"] = [5] * 100
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("a", None), (None, 3)], "g string, v long")
    got = {(r["g"], r["percent"]): r["v"] for r in exact_quantiles(df, "g", "v", (1, 50, 90, 100), (1_000_000, 1000, 1)).collect()}
    assert got == {(g, p): sorted(vs)[math.ceil(p * len(vs) / 100) - 1] for g, vs in values.items() for p in (1, 50, 90, 100)}


def test_empty_inputs_give_empty_results(spark):
    corpus = spark.createDataFrame([], "Id long, OwnerUserId string, CreationDate timestamp, ClosedDate string, Score int, Title string, tag_list array<string>")
    for f in (activity.author_history, activity.asker_cohorts, activity.time_to_close, activity.tag_pairs, activity.tag_ranks_by_year, related_questions):
        assert f(corpus).filter(F.lit(True)).collect() == []
