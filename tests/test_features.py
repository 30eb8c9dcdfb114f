"""Text features: tokenizer rules, per-document counts against brute force, MLlib parity."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tagwise.operators import features
from tagwise.plans import inputs, text


def test_tokenizer_keeps_leading_and_inner_empty_tokens(spark):
    # Made-up texts exercising each white-space rule.
    df = spark.createDataFrame(
        [(1, " A  b\t"), (2, "   "), (3, ""), (4, "Größe\x0bX"), (5, "a,b! c")], "Id long, text string"
    )
    got = {r["Id"]: r["tokens"] for r in features.tokenize(df).collect()}
    assert got[1] == ["", "a", "", "b"]
    assert got[2] == []
    assert got[3] == [""]
    assert got[4] == ["größe", "x"]
    assert got[5] == ["a,b!", "c"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "The code and THE code, IS here is"), (2, "use new thanks question")], "Id long, text string")
    plain = {r["Id"]: r["words"] for r in features.words(df).collect()}
    assert plain[1] == ["code", "code,"]
    topic = {r["Id"]: r["words"] for r in features.words(df, features.TOPIC_STOP_WORDS).collect()}
    assert topic[1] == ["code,"] and topic[2] == []
    assert len(features.ENGLISH_STOP_WORDS) == 181
    assert list(features.ENGLISH_STOP_WORDS) == features.english_stop_words()
    assert len(features.FORUM_STOP_WORDS) == 32 and len(features.TOPIC_STOP_WORDS) == 49


def test_document_terms_equal_brute_force(spark, folder):
    words = text.topic_words(spark, folder)
    expected = {}
    for r in words.collect():
        for term, c in Counter(r["words"]).items():
            expected[(r["Id"], term)] = c
    got = {(r["Id"], r["term"]): r["count"] for r in features.document_terms(words).collect()}
    assert got == expected


def test_vocabulary_ties_by_term_and_min_df(spark):
    df = spark.createDataFrame(
        [(1, ["b", "a", "c", "c"]), (2, ["a", "b", "c"]), (3, ["d", "d", "d", "d", "d"]), (4, [])],
        "Id long, words array<string>",
    )
    vocab = features.build_vocabulary(features.document_terms(df), size=3, min_df=2).collect()
    assert [(r["term_index"], r["term"], r["count"], r["doc_freq"]) for r in vocab] == [
        (0, "c", 3, 2),
        (1, "a", 2, 2),
        (2, "b", 2, 2),
    ]
    assert features.build_vocabulary(features.document_terms(df), size=3, min_df=9).count() == 0


def test_count_vectors_match_countvectorizer(spark, folder):
    words = text.topic_words(spark, folder)
    doc_terms = features.document_terms(words)
    vocab = features.build_vocabulary(doc_terms)
    terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
    long = {(r["Id"], r["term_index"]): r["count"] for r in features.count_vectors(doc_terms, vocab).collect()}
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="v").transform(words)
    dense = {}
    for r in cv.select("Id", F.inline(features.sparse_entries("v"))).collect():
        dense[(r["Id"], r["index"])] = r["value"]
    assert long == {k: int(v) for k, v in dense.items()}


def test_hashed_buckets_match_hashingtf(spark, folder):
    words = text.regression_words(spark, folder)
    counts = features.hashed_term_counts(words)
    htf = HashingTF(numFeatures=features.HASH_BUCKETS)
    sample = words.limit(40).collect()
    by_doc = {}
    for r in counts.collect():
        by_doc.setdefault(r["Id"], {})[r["bucket"]] = r["count"]
    bucket = {w: htf.indexOf(w) for w in {w for r in sample for w in r["words"]}}
    for r in sample:
        expected = Counter(bucket[w] for w in r["words"])
        assert by_doc.get(r["Id"], {}) == {k: float(v) for k, v in expected.items()}
    # Law: per Id, counts sum to the number of words.
    totals = counts.groupBy("Id").agg(F.sum("count").alias("s"))
    sizes = words.select("Id", F.size("words").alias("n")).filter("n > 0")
    assert totals.join(sizes, "Id").filter(F.col("s") != F.col("n")).count() == 0


def test_tf_idf_matches_mllib_idf(spark, folder):
    docs = features.words(inputs.labelled(spark, folder).select("Id", "text"))
    long = {(r["Id"], r["term"]): r["weight"] for r in features.tf_idf(docs).collect()}
    doc_terms = features.document_terms(docs)
    vocab = features.build_vocabulary(doc_terms, features.CLASSIFIER_VOCAB_SIZE, features.CLASSIFIER_MIN_DF)
    terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
    tf = CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="tf").transform(docs)
    weighted = IDF(inputCol="tf", outputCol="w", minDocFreq=3).fit(tf).transform(tf)
    mllib = {}
    for r in weighted.select("Id", F.inline(features.sparse_entries("w"))).collect():
        mllib[(r["Id"], terms[r["index"]])] = r["value"]
    assert long.keys() == mllib.keys()
    assert all(math.isclose(long[k], mllib[k], rel_tol=1e-12) for k in long)


def test_regression_features_layout(spark, folder):
    feats = text.regression_features(spark, folder)
    assert feats.filter((F.col("feature_index") < 0) | (F.col("feature_index") > features.HASH_BUCKETS)).count() == 0
    lengths = feats.filter(F.col("feature_index") == features.HASH_BUCKETS)
    eligible = inputs.corpus(spark, folder).filter("Score >= 0")
    assert lengths.count() == eligible.count()
    assert feats.filter(F.col("value") == 0).count() == 0


def test_sparse_entries_reads_dense_and_sparse(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame(
        [(1, Vectors.sparse(5, [1, 3], [2.0, 0.5])), (2, Vectors.dense([0.0, 1.5, 0.0])), (3, Vectors.sparse(4, [], []))],
        ["Id", "v"],
    )
    got = {r["Id"]: [(e["index"], e["value"]) for e in r["e"]] for r in df.select("Id", features.sparse_entries("v").alias("e")).collect()}
    assert got == {1: [(1, 2.0), (3, 0.5)], 2: [(1, 1.5)], 3: []}
    arr = df.select(vector_to_array("v").alias("a")).collect()
    assert len(arr) == 3


def test_resolve_terms_names_out_of_range(spark):
    vocab = spark.createDataFrame([(0, "alpha"), (1, "")], "term_index int, term string")
    idx = spark.createDataFrame([(0,), (1,), (2,)], "feature_index int")
    got = {r["feature_index"]: r["word"] for r in features.resolve_terms(idx, vocab).collect()}
    assert got == {0: "alpha", 1: "", 2: "Feature 2"}
