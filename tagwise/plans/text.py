"""Text-feature queries over the clean corpus.

Vocabularies and inverse document frequencies need all documents before the
first can be weighted. Those queries store the words of every document once,
so the corpus is built and tokenised a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import features
from tagwise.operators.corpus import filter_score
from tagwise.plans import inputs
from tagwise.session import reliable


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Class numbering by descending frequency."""
    return features.index_labels(inputs.labelled(spark, folder))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased white-space tokens of each corpus text."""
    return features.tokenize(inputs.corpus(spark, folder).select("Id", "text")).select("Id", "tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens minus English stop words."""
    return features.words(inputs.corpus(spark, folder).select("Id", "text")).select("Id", "words")


def topic_words(spark: SparkSession, folder: str) -> DataFrame:
    """(Id, words) with English, forum and programming stop words removed."""
    docs = inputs.corpus(spark, folder).select("Id", "text")
    return features.words(docs, features.TOPIC_STOP_WORDS).select("Id", "words")


def remove_topic_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens minus English, forum and programming stop words."""
    return topic_words(spark, folder)


def topic_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_vocabulary(features.document_terms(topic_words(spark, folder)))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The topic vocabulary: 5,000 terms in at least 10 questions."""
    return topic_vocabulary(spark, folder)


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Topic-vocabulary term counts per question, in long form."""
    doc_terms = features.document_terms(reliable(topic_words(spark, folder)))
    return features.count_vectors(doc_terms, features.build_vocabulary(doc_terms))


def regression_words(spark: SparkSession, folder: str, non_negative: bool = False) -> DataFrame:
    """(Id, text_length, words) with English and forum stop words removed."""
    docs = inputs.corpus(spark, folder).select("Id", "Score", "text", "text_length")
    if non_negative:
        docs = filter_score(docs, lo=0)
    return features.words(docs, features.FORUM_STOP_WORDS).select("Id", "text_length", "words")


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Regression words hashed into 16,384 buckets, in long form."""
    return features.hashed_term_counts(regression_words(spark, folder))


def regression_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed TF-IDF plus text length for non-negative scores, in long form."""
    return features.regression_features(reliable(regression_words(spark, folder, non_negative=True)))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier TF-IDF weights of the labelled questions, in long form."""
    docs = features.words(inputs.labelled(spark, folder).select("Id", "text")).select("Id", "words")
    return features.tf_idf(reliable(docs))
