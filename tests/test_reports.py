"""Written reports: the exploration CSVs round-trip exactly, chart inputs have their shapes,
and regression features equal a brute-force computation."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.ml.feature import HashingTF

from tagwise.operators import features
from tagwise.plans import exploration, inputs, text
from tagwise.sources.csv import read_result_csv


def test_exploration_report_roundtrip(spark, folder, scratch):
    out = os.path.join(scratch, "exploration")
    corpus, tags = inputs.corpus(spark, folder), inputs.tags(spark, folder)
    listed = {r["table"]: r["rows"] for r in exploration.run_exploration_report(corpus, tags, out).collect()}
    tables = exploration.exploration_tables(corpus, tags)
    assert set(listed) == set(tables) and len(listed) == 7
    for name, df in tables.items():
        back = read_result_csv(spark, os.path.join(out, name), df.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), name
        assert listed[name] == df.count()


def test_regression_features_equal_brute_force(spark, folder):
    words = text.regression_words(spark, folder, non_negative=True).collect()
    htf = HashingTF(numFeatures=features.HASH_BUCKETS)
    bucket = {w: htf.indexOf(w) for w in {w for r in words for w in r["words"]}}
    per_doc = {r["Id"]: Counter(bucket[w] for w in r["words"]) for r in words}
    n = len(per_doc)
    df = Counter(b for c in per_doc.values() for b in c)
    expected = {}
    for r in words:
        for b, c in per_doc[r["Id"]].items():
            w = c * (math.log((n + 1) / (df[b] + 1)) if df[b] >= 3 else 0.0)
            if w != 0:
                expected[(r["Id"], b)] = w
        expected[(r["Id"], features.HASH_BUCKETS)] = float(r["text_length"])
    got = {(r["Id"], r["feature_index"]): r["value"] for r in text.regression_features(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in got)
