"""Related questions: for each question the others with the most similar titles.

Titles are compared as sets of words. Questions with the same words form one
class, which is compared once, whatever its size.

A set of up to ``SHORT`` words is looked up by its subsets: two sets are similar
if they share enough words, and what they share is a subset of both. For each
subset only the few smallest ids are kept, as no others can be among the best.
Longer sets would have too many subsets. They meet under one of their rarest
words, which two similar sets always share, and are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.operators import features
from tagwise.operators.corpus import CLEAN_CORPUS_SQL
from tagwise.session import reliable

#: Most words of a set that is looked up by its subsets.
SHORT = 8
BEST = 5


def word_sets(questions: DataFrame, text: str = "Title") -> DataFrame:
    """(Id, words): the distinct words of each title, sorted, without stop words; titles without any are left out."""
    docs = features.words(questions.select("Id", F.coalesce(text, F.lit("")).alias(text)), text_col=text)
    return docs.select("Id", F.sort_array(F.array_distinct(F.filter("words", lambda w: w != ""))).alias("words")).filter("size(words) > 0")


def _subsets(n: Column) -> Column:
    """Every subset of at least half the words, as one string."""
    enough = F.filter(F.sequence(F.lit(1), F.shiftleft(F.lit(1), SHORT) - 1), lambda m: (m < F.expr("shiftleft(1, n)")) & (2 * F.bit_count(m) >= n))
    chosen = lambda m: F.filter("words", lambda w, i: F.bit_count(m.bitwiseAND(F.element_at(F.array(*(F.lit(1 << b) for b in range(SHORT))), i + 1))) > 0)
    return F.transform(enough, lambda m: F.struct(F.array_join(chosen(m), " ").alias("key"), F.bit_count(m).alias("shared")))


def _first_ids(df: DataFrame, keys: list[str], count: int) -> DataFrame:
    return df.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("Id"))).filter(F.col("place") <= count)


def _by_subset(classes: DataFrame, count: int) -> DataFrame:
    """Rows (c, Id, similarity) for classes and questions that both have short titles."""
    short = classes.filter(F.col("n") <= SHORT).select("c", "ids", "n", F.inline(_subsets(F.col("n"))))
    listed = _first_ids(short.select("key", F.col("n").alias("m"), F.explode("ids").alias("Id")), ["key", "m"], count).drop("place")
    both = short.select("c", "n", "key", "shared").join(listed, "key")
    return both.filter(3 * F.col("shared") >= F.col("n") + F.col("m")).select("c", "Id", (F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))).alias("similarity"))


def _by_rare_word(classes: DataFrame) -> DataFrame:
    """Rows (c, Id, similarity) for classes and questions of which at least one has a long title."""
    # A title similar to a long one has at least half as many words.
    some = classes.filter(2 * F.col("n") > SHORT).select("c", "n", F.explode("words").alias("word"))
    often = some.groupBy("word").agg(F.count("*").alias("often"))
    ordered = some.join(often, "word").groupBy("c", "n").agg(F.sort_array(F.collect_list(F.struct("often", "word"))).alias("all"))
    rare = ordered.select("c", F.explode(F.slice("all", 1, F.floor(F.col("n") / 2).cast("int") + 1)).alias("w")).select("c", F.col("w.word").alias("word"))
    rare = rare.join(classes, "c").select("word", "c", "n", "words", "ids")
    long = rare.filter(F.col("n") > SHORT)
    other = rare.select("word", *(F.col(x).alias(f"other_{x}") for x in ("c", "n", "words", "ids")))
    near = (2 * F.col("n") >= F.col("other_n")) & (2 * F.col("other_n") >= F.col("n"))
    shared = F.size(F.array_intersect("words", "other_words"))
    pairs = long.join(other, "word").filter(near & (F.col("c") != F.col("other_c"))).withColumn("shared", shared)
    pairs = pairs.filter(3 * F.col("shared") >= F.col("n") + F.col("other_n"))
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared")))
    there = pairs.select("c", F.explode("other_ids").alias("Id"), "similarity")
    back = pairs.filter(F.col("other_n") <= SHORT).select(F.col("other_c").alias("c"), F.explode("ids").alias("Id"), "similarity")
    return there.union(back)


def related_questions(questions: DataFrame, text: str = "Title", best: int = BEST) -> DataFrame:
    """Rows (Id, related_id, similarity, rank): the ``best`` other questions whose titles share at least half of all their words.

    ``similarity`` is the number of shared words over the number of distinct
    words in either title. Ties fall by smaller id. ``questions`` has one row
    per id. Questions without a related one have no rows.
    """
    sets = reliable(word_sets(questions, text))
    # One more than asked for, since a question may be among those of its own class.
    first = _first_ids(sets, ["words"], best + 1).groupBy("words").agg(F.sort_array(F.collect_list("Id")).alias("ids"))
    classes = reliable(first.select("words", "ids", F.element_at("ids", 1).alias("c"), F.size("words").alias("n")))
    own = classes.select("c", F.explode("ids").alias("Id"), F.lit(1.0).alias("similarity"))
    found = own.union(_by_subset(classes, best + 1)).union(_by_rare_word(classes)).groupBy("c", "Id").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("c").orderBy(F.col("similarity").desc(), "Id")
    found = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= best + 1)
    lists = found.groupBy("c").agg(F.sort_array(F.collect_list(F.struct("place", "Id", "similarity"))).alias("near"))
    lists = classes.join(lists, "c").select("words", "near")
    others = F.slice(F.filter("near", lambda x: x["Id"] != F.col("Id")), 1, best)
    placed = sets.join(lists, "words").select("Id", F.posexplode(others).alias("at", "other"))
    return placed.select("Id", F.col("other.Id").alias("related_id"), "other.similarity", (F.col("at") + 1).cast("int").alias("rank"))


# Reference SQL (DuckDB dialect): all pairs of titles compared, the five most similar kept.
RELATED_QUESTIONS_SQL = f"""WITH corpus AS ({CLEAN_CORPUS_SQL}),
titles AS (SELECT Id, Title AS text FROM corpus), {features.words_cte_sql('titles', features.ENGLISH_STOP_WORDS)},
s AS (SELECT Id, list_distinct(list_filter(words, lambda x: x <> '')) AS w FROM doc_words),
p AS (SELECT a.Id, b.Id AS related_id, len(list_intersect(a.w, b.w)) AS c, len(a.w) + len(b.w) AS n
      FROM s a JOIN s b ON a.Id <> b.Id AND len(a.w) > 0 AND len(b.w) > 0 AND len(a.w) <= 2 * len(b.w) AND len(b.w) <= 2 * len(a.w)),
r AS (SELECT Id, related_id, c / (n - c) AS similarity FROM p WHERE 3 * c >= n)
SELECT Id, related_id, similarity, CAST(row_number() OVER (PARTITION BY Id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank
FROM r QUALIFY rank <= 5
"""
