"""Text features: tokens, stop words, vocabularies, count, hashed and TF-IDF vectors.

Tokenising and stop-word removal are ``pyspark.ml`` transformers (JVM-side).
Per-document term counts are computed inside each row with array functions
(sort, then run lengths), so counting needs no shuffle; only the per-term
totals (vocabulary, document frequency) aggregate across documents, and that
aggregate combines map-side, so a very common term costs one partial row per
task. Vocabularies are bounded by their size parameter and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.operators.corpus import CLASS_TAGS, CLEAN_CORPUS_SQL
from tagwise.operators.ranking import rank_rows, top_k_by_count

# Forum words removed before score regression, in addition to English stop words.
FORUM_STOP_WORDS = (
    "use", "used", "using", "want", "need", "know", "like", "get", "one", "code",
    "file", "error", "work", "make", "way", "also", "would", "could", "run", "try",
    "line", "set", "value", "add", "new", "see", "help", "following", "example",
    "please", "thanks", "question",
)

# Programming words also removed before topic modelling.
PROGRAMMING_STOP_WORDS = (
    "function", "class", "method", "object", "return", "string", "number", "data",
    "list", "array", "type", "null", "true", "false", "com", "http", "www",
)

TOPIC_STOP_WORDS = FORUM_STOP_WORDS + PROGRAMMING_STOP_WORDS

# Spark's default English stop-word list, as ``StopWordsRemover`` loads it;
# spelled out for the reference SQL.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its",
    "itself", "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom",
    "this", "that", "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but",
    "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few",
    "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("term_index", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("doc_freq", T.LongType()),
    ]
)

HASH_BUCKETS = 16_384
TOPIC_VOCAB_SIZE = 5_000
TOPIC_MIN_DF = 10
CLASSIFIER_VOCAB_SIZE = 32_768
CLASSIFIER_MIN_DF = 3


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def tokenize(df: DataFrame, input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    """Lower-case and split at every single white-space character.

    Leading and inner empty tokens are kept, trailing ones dropped; punctuation
    stays attached. The input column must not be null.
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def remove_stop_words(
    df: DataFrame, input_col: str = "tokens", output_col: str = "words", extra: Sequence[str] = ()
) -> DataFrame:
    """Remove English stop words plus ``extra``, case-insensitively; order and repeats stay."""
    remover = StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=english_stop_words() + list(extra),
        caseSensitive=False,
    )
    return remover.transform(df)


def words(df: DataFrame, extra: Sequence[str] = (), text_col: str = "text", output_col: str = "words") -> DataFrame:
    """Tokens of ``text_col`` minus English stop words and ``extra``."""
    toks = tokenize(df, text_col, "_tokens")
    return remove_stop_words(toks, "_tokens", output_col, extra).drop("_tokens")


def _run_starts(sorted_col: Column) -> Column:
    """1-based positions where a new run of equal values begins in a sorted array."""
    n = F.size(sorted_col)
    return F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.element_at(sorted_col, i) != F.element_at(sorted_col, i - 1))),
    )


def _runs(sorted_col: Column, starts_col: Column) -> Column:
    n = F.size(sorted_col)
    return F.transform(
        starts_col,
        lambda s, k: F.struct(
            F.element_at(sorted_col, s).alias("term"),
            (F.coalesce(F.try_element_at(starts_col, k + 2), n + 1) - s).cast("long").alias("count"),
        ),
    )


def document_terms(df: DataFrame, words_col: str = "words", id_col: str = "Id") -> DataFrame:
    """Long form (Id, term, count): one row per document and distinct term.

    Counting happens inside each row: the words are sorted once and each run
    of equal words is measured, so no shuffle is needed. The sorted array and
    the run starts are separate columns so that the lambdas read them
    instead of re-sorting per element.
    """
    sorted_df = df.select(F.col(id_col), F.sort_array(F.col(words_col)).alias("_sorted"))
    with_starts = sorted_df.select(id_col, "_sorted", _run_starts(F.col("_sorted")).alias("_starts"))
    return with_starts.select(id_col, F.inline(_runs(F.col("_sorted"), F.col("_starts"))))


def term_statistics(doc_terms: DataFrame) -> DataFrame:
    """Per term: total occurrences ``count`` and documents containing it ``doc_freq``."""
    return doc_terms.groupBy("term").agg(
        F.sum("count").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("doc_freq")
    )


def build_vocabulary(doc_terms: DataFrame, size: int = TOPIC_VOCAB_SIZE, min_df: int = TOPIC_MIN_DF) -> DataFrame:
    """The ``size`` most frequent terms present in at least ``min_df`` documents.

    Ties are broken by term (code-point order) and ``term_index`` numbers the
    terms from 0 in that order. The empty token is a term like any other.
    The per-term statistics are persisted while a count threshold prunes them
    to about ``size`` candidates; the vocabulary itself (bounded by ``size``)
    is returned as a driver-built table, so later joins and broadcasts do not
    recompute the documents.
    """
    stats = term_statistics(doc_terms).filter(F.col("doc_freq") >= min_df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        order = [F.col("count").desc(), F.col("term").asc()]
        rows = top_k_by_count(stats, "count", size, order).collect()
    finally:
        stats.unpersist()
    rows = sorted(rows, key=lambda r: (-r["count"], r["term"]))
    data = [(i, r["term"], int(r["count"]), int(r["doc_freq"])) for i, r in enumerate(rows)]
    return doc_terms.sparkSession.createDataFrame(data, VOCABULARY_SCHEMA)


def count_vectors(doc_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Sparse term counts in long form (Id, term_index, count); other terms ignored."""
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return doc_terms.join(vocab, "term").select("Id", "term_index", "count")


def idf_weight(n_docs: Column, doc_freq: Column, min_doc_freq: int) -> Column:
    """``ln((N + 1) / (df + 1))``, or 0 below ``min_doc_freq``."""
    idf = F.log((n_docs.cast("double") + 1.0) / (doc_freq.cast("double") + 1.0))
    return F.when(doc_freq >= min_doc_freq, idf).otherwise(F.lit(0.0))


def tf_idf(
    docs: DataFrame,
    size: int = CLASSIFIER_VOCAB_SIZE,
    min_df: int = CLASSIFIER_MIN_DF,
    words_col: str = "words",
) -> DataFrame:
    """TF-IDF weights in long form (Id, term, weight) over a vocabulary of ``docs``.

    The vocabulary is the ``size`` most frequent terms in at least ``min_df``
    documents; weights are unnormalised ``count * idf`` with N the number of
    documents (empty ones included); zero weights are left out. N is a single
    count brought to the driver as a literal.
    """
    doc_terms = document_terms(docs, words_col)
    vocab = build_vocabulary(doc_terms, size, min_df)
    n_docs = docs.count()
    weights = F.broadcast(vocab.select("term", idf_weight(F.lit(n_docs), F.col("doc_freq"), min_df).alias("_idf")))
    scored = doc_terms.join(weights, "term").select("Id", "term", (F.col("count") * F.col("_idf")).alias("weight"))
    return scored.filter(F.col("weight") != 0.0)


def sparse_entries(vector: Column | str) -> Column:
    """Non-zero entries of an ML vector as structs (index, value).

    Reads the vector's own indices and values; a dense vector has values
    only, whose positions are the indices.
    """
    v = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    positions = F.transform(v["values"], lambda _, i: i)
    pairs = F.arrays_zip(F.coalesce(v["indices"], positions).alias("index"), v["values"].alias("value"))
    return F.filter(pairs, lambda p: p["value"] != 0.0)


def hashed_term_counts(words_df: DataFrame, num_features: int = HASH_BUCKETS, words_col: str = "words") -> DataFrame:
    """Words hashed into buckets (MurmurHash3 x86 32-bit, seed 42), in long form.

    Uses ``HashingTF``, so buckets equal those of the regression pipeline;
    collisions add up. One row per (Id, bucket) hit.
    """
    tf = HashingTF(inputCol=words_col, outputCol="_tf", numFeatures=num_features).transform(words_df)
    return tf.select("Id", F.inline(sparse_entries("_tf"))).select(
        "Id", F.col("index").cast("int").alias("bucket"), F.col("value").alias("count")
    )


def resolve_terms(df: DataFrame, vocabulary: DataFrame, index_col: str = "feature_index") -> DataFrame:
    """Add ``word``: the vocabulary term at an index, or ``Feature <index>`` beyond it.

    The vocabulary is bounded by its size parameter and is broadcast.
    """
    vocab = F.broadcast(vocabulary.select(F.col("term_index").alias("_ti"), F.col("term").alias("_term")))
    joined = df.join(vocab, F.col(index_col) == F.col("_ti"), "left")
    word = F.coalesce(F.col("_term"), F.concat(F.lit("Feature "), F.col(index_col).cast("string")))
    return joined.withColumn("word", word).drop("_ti", "_term")


def index_labels(labelled: DataFrame, col: str = "primary_tag") -> DataFrame:
    """Class numbering: 0.0 for the most frequent class, ties by class name.

    One row per class: the class, its count and ``label``. The class set is
    small (bounded by the class list), so numbering runs in one task.
    """
    counts = labelled.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_rows(counts, [F.col("count").desc(), F.col(col).asc()], "_r")
    return ranked.select(col, "count", (F.col("_r") - 1).cast("double").alias("label"))


def regression_features(
    docs: DataFrame,
    num_features: int = HASH_BUCKETS,
    min_doc_freq: int = CLASSIFIER_MIN_DF,
    words_col: str = "words",
    length_col: str = "text_length",
) -> DataFrame:
    """Hashed TF-IDF of the words followed by text length, in long form.

    Rows (Id, feature_index, value) with non-zero value: buckets 0 to
    ``num_features - 1`` hold ``count * idf`` and index ``num_features``
    holds the length. Document frequencies are per bucket, so that table is
    bounded by ``num_features`` and is broadcast.
    """
    counts = hashed_term_counts(docs, num_features, words_col)
    n_docs = docs.count()
    bucket_df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.broadcast(bucket_df.select("bucket", idf_weight(F.lit(n_docs), F.col("_df"), min_doc_freq).alias("_idf")))
    weighted = counts.join(idf, "bucket").select(
        "Id", F.col("bucket").alias("feature_index"), (F.col("count") * F.col("_idf")).alias("value")
    )
    length = docs.select(
        "Id", F.lit(num_features).cast("int").alias("feature_index"), F.col(length_col).cast("double").alias("value")
    )
    return weighted.unionByName(length).filter(F.col("value") != 0.0)


# --- Reference SQL (DuckDB dialect) over the raw ``questions`` and ``tags`` views.


def _sql_list(values: Sequence[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


# Tokens: lower-case, split at each white-space character, trailing empties dropped.
TOKENS_SQL_EXPR = (
    "CASE WHEN coalesce(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true), 0) = 0 "
    "THEN []::VARCHAR[] "
    "ELSE parts[1 : len(parts) - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1] END"
)
SPLIT_SQL_EXPR = "string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]')"


def words_cte_sql(source: str, stop_words: Sequence[str], name: str = "doc_words") -> str:
    """CTEs ``{name}_tok`` (Id, tokens) and ``{name}`` (Id, words) over a table with Id and text."""
    return (
        f"{name}_split AS (SELECT Id, {SPLIT_SQL_EXPR} AS parts FROM {source}),\n"
        f"{name}_tok AS (SELECT Id, {TOKENS_SQL_EXPR} AS tokens FROM {name}_split),\n"
        f"{name} AS (SELECT Id, list_filter(tokens, lambda x: NOT list_contains({_sql_list(stop_words)}, x)) AS words "
        f"FROM {name}_tok)"
    )


def vocabulary_cte_sql(source: str, size: int, min_df: int, name: str = "vocab") -> str:
    """CTEs ``{name}_dt`` (Id, term, cnt) and ``{name}`` (term_index, term, count, doc_freq)."""
    return (
        f"{name}_dt AS (SELECT Id, term, count(*) AS cnt FROM (SELECT Id, unnest(words) AS term FROM {source}) "
        f"GROUP BY Id, term),\n"
        f"{name}_stats AS (SELECT term, CAST(sum(cnt) AS BIGINT) AS count, count(*) AS doc_freq FROM {name}_dt "
        f"GROUP BY term HAVING count(*) >= {min_df}),\n"
        f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS term_index, "
        f"term, count, doc_freq FROM {name}_stats ORDER BY count DESC, term LIMIT {size})"
    )


def _feature_sql():
    corpus = f"WITH corpus AS ({CLEAN_CORPUS_SQL})"
    classes = ", ".join(f"'{c}'" for c in CLASS_TAGS)
    labelled = (
        f"labelled AS (SELECT *, tag_list[1] AS primary_tag FROM corpus "
        f"WHERE len(tag_list) > 0 AND tag_list[1] IN ({classes}))"
    )
    english = ENGLISH_STOP_WORDS
    topic = ENGLISH_STOP_WORDS + TOPIC_STOP_WORDS
    out = {}
    out["label_index"] = f"""{corpus}, {labelled},
counts AS (SELECT primary_tag, count(*) AS count FROM labelled GROUP BY primary_tag)
SELECT primary_tag, count, CAST(row_number() OVER (ORDER BY count DESC, primary_tag) - 1 AS DOUBLE) AS label
FROM counts
"""
    out["tokenize_text"] = f"""{corpus}, {words_cte_sql('corpus', english)}
SELECT Id, tokens FROM doc_words_tok
"""
    out["remove_stop_words"] = f"""{corpus}, {words_cte_sql('corpus', english)}
SELECT Id, words FROM doc_words
"""
    out["remove_topic_stop_words"] = f"""{corpus}, {words_cte_sql('corpus', topic)}
SELECT Id, words FROM doc_words
"""
    vocab = f"{corpus}, {words_cte_sql('corpus', topic)}, {vocabulary_cte_sql('doc_words', TOPIC_VOCAB_SIZE, TOPIC_MIN_DF)}"
    out["build_vocabulary"] = f"""{vocab}
SELECT term_index, term, count, doc_freq FROM vocab
"""
    out["count_vectors"] = f"""{vocab}
SELECT d.Id, v.term_index, CAST(d.cnt AS BIGINT) AS count FROM vocab_dt d JOIN vocab v ON d.term = v.term
"""
    out["tf_idf"] = f"""{corpus}, {labelled}, {words_cte_sql('labelled', english)},
{vocabulary_cte_sql('doc_words', CLASSIFIER_VOCAB_SIZE, CLASSIFIER_MIN_DF)},
n AS (SELECT count(*) AS n FROM labelled)
SELECT d.Id, d.term,
       d.cnt * CASE WHEN v.doc_freq >= {CLASSIFIER_MIN_DF}
                    THEN ln((CAST(n.n AS DOUBLE) + 1.0) / (CAST(v.doc_freq AS DOUBLE) + 1.0)) ELSE 0.0 END AS weight
FROM vocab_dt d JOIN vocab v ON d.term = v.term CROSS JOIN n
WHERE v.doc_freq < n.n
"""
    return out


_SQL = _feature_sql()

# Class numbering by descending frequency over the labelled rows.
LABEL_INDEX_SQL = _SQL["label_index"]
# Lower-cased white-space tokens of each corpus text.
TOKENIZE_TEXT_SQL = _SQL["tokenize_text"]
# Tokens minus English stop words.
REMOVE_STOP_WORDS_SQL = _SQL["remove_stop_words"]
# Tokens minus English, forum and programming stop words (topic words).
REMOVE_TOPIC_STOP_WORDS_SQL = _SQL["remove_topic_stop_words"]
# The topic vocabulary.
BUILD_VOCABULARY_SQL = _SQL["build_vocabulary"]
# Term counts over the topic vocabulary, in long form.
COUNT_VECTORS_SQL = _SQL["count_vectors"]
# TF-IDF weights of the labelled rows over the classifier vocabulary, in long form.
TF_IDF_SQL = _SQL["tf_idf"]


def remove_domain_stop_words(
    df: DataFrame, input_col: str = "tokens", output_col: str = "words", extra: Sequence[str] = TOPIC_STOP_WORDS
) -> DataFrame:
    """English stop words plus domain words (forum words for regression, all 49 for topics)."""
    return remove_stop_words(df, input_col, output_col, extra)


def drop_empty_tokens(df: DataFrame, col: str = "words") -> DataFrame:
    """Remove empty tokens, which white-space splitting keeps by default."""
    return df.withColumn(col, F.filter(col, lambda w: w != ""))


def fit_text_pipeline(
    train: DataFrame,
    extra_stop_words: Sequence[str] = (),
    vocabulary: Sequence[str] | None = None,
    num_features: int = HASH_BUCKETS,
    min_doc_freq: int = CLASSIFIER_MIN_DF,
    text_col: str = "text",
    extra_cols: Sequence[str] = (),
    output_col: str = "features",
):
    """Fit the feature stages once (tokens, stop words, counts, IDF, optional assembly).

    With a ``vocabulary`` the counts are over its terms, else words are hashed
    into ``num_features`` buckets; ``extra_cols`` are appended to the vector.
    The returned ``PipelineModel`` applies the same features to other data.
    """
    tf_col = "_tf"
    idf_col = output_col if not extra_cols else "_tfidf"
    stages = [
        Tokenizer(inputCol=text_col, outputCol="_tokens"),
        StopWordsRemover(
            inputCol="_tokens", outputCol="_words", stopWords=english_stop_words() + list(extra_stop_words), caseSensitive=False
        ),
        CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol="_words", outputCol=tf_col)
        if vocabulary is not None
        else HashingTF(inputCol="_words", outputCol=tf_col, numFeatures=num_features),
        IDF(inputCol=tf_col, outputCol=idf_col, minDocFreq=min_doc_freq),
    ]
    if extra_cols:
        stages.append(VectorAssembler(inputCols=[idf_col, *extra_cols], outputCol=output_col))
    return Pipeline(stages=stages).fit(train)
