"""Exploration tables over the clean corpus: scores, tags, length, time, closure.

Each function takes the clean corpus (or the raw tag table) and returns a
small result. Every aggregate is a single ``groupBy``/``agg`` whose partial
half runs before the shuffle, so a tag or year holding a third of all rows
costs one pre-aggregated row per task, not a third of the data in one task.
Per-tag tables explode the corpus's ``tag_list`` instead of joining the tag
table again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.labels import (
    closure_status,
    correlation_strength,
    creation_year,
    log_score,
    round_mean_half_away,
    score_band,
    score_bucket,
)
from tagwise.functions.text import ascii_safe
from tagwise.operators.corpus import (
    CLASS_TAGS,
    CLEAN_CORPUS_SQL,
    dedupe_questions,
    dedupe_tags,
    filter_has_tag,
    labelled_rows,
    tag_facts,
)
from tagwise.operators.ranking import rank_rows, smallest_by_key, top_k

TREND_TAGS = ("python", "javascript", "java", "c#", "php")


def question_labels(corpus: DataFrame) -> DataFrame:
    """Per question: status, score bucket, score band, UTC year and log score."""
    return corpus.select(
        "Id",
        closure_status("ClosedDate").alias("status"),
        score_bucket("Score").alias("score_bucket"),
        score_band("Score").alias("score_band"),
        creation_year("CreationDate").alias("year"),
        log_score("Score").alias("log_score"),
    )


def ascii_safe_titles(questions: DataFrame) -> DataFrame:
    """One row per question id with a non-null title, made plain ASCII."""
    titled = dedupe_questions(questions.select("Id", "Title").filter(F.col("Title").isNotNull()))
    return titled.select("Id", ascii_safe("Title").alias("safe_title"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, typed, in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").cast("long").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stddev")).alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def score_summary(corpus: DataFrame) -> DataFrame:
    """Describe ``Score`` and ``text_length`` across the corpus."""
    return describe_numeric(corpus, ["Score", "text_length"])


def score_range_counts(corpus: DataFrame) -> DataFrame:
    """Negative, zero, low (1..10) and high (> 10) score counts in one aggregate."""
    s = F.col("Score")
    return corpus.agg(
        F.count_if(s < 0).cast("long").alias("negative"),
        F.count_if(s == 0).cast("long").alias("zero"),
        F.count_if((s >= 1) & (s <= 10)).cast("long").alias("low"),
        F.count_if(s > 10).cast("long").alias("high"),
    )


def score_distribution(corpus: DataFrame) -> DataFrame:
    """Rows per score bucket; empty buckets are absent."""
    return corpus.groupBy(score_bucket("Score").alias("score_bucket")).agg(F.count(F.lit(1)).alias("count"))


def top_tags(tags: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent tags of the raw tag table, ties by tag.

    Repeated (Id, Pos) copies count once and null tags are left out; tags of
    questions missing from the question table count too.
    """
    rows = dedupe_tags(tags.select("Id", "Pos", "Tag").filter(F.col("Tag").isNotNull()))
    counts = rows.groupBy("Tag").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("Tag").asc()], n)


def tag_score_stats(corpus: DataFrame) -> DataFrame:
    """Per tag of the corpus: joined rows, score total and closed rows."""
    facts = tag_facts(corpus, ["Score", "ClosedDate"])
    return facts.groupBy("Tag").agg(
        F.count(F.lit(1)).alias("num_questions"),
        F.sum("Score").alias("_score_sum"),
        F.count_if(closure_status("ClosedDate") == "closed").alias("closed"),
    )


def avg_score_by_tag(corpus: DataFrame, n: int = 50) -> DataFrame:
    """Mean score (2 places) and question count of the ``n`` most used tags."""
    stats = tag_score_stats(corpus).select(
        "Tag",
        round_mean_half_away("_score_sum", "num_questions", 2).alias("avg_score"),
        F.col("num_questions").cast("long").alias("num_questions"),
    )
    return top_k(stats, [F.col("num_questions").desc(), F.col("Tag").asc()], n)


def top20_tags_by_avg_score(corpus: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most used tags, ranked 1..n by mean score (ties by tag)."""
    picked = avg_score_by_tag(corpus, n)
    ranked = rank_rows(picked, [F.col("avg_score").desc(), F.col("Tag").asc()])
    return ranked.select("Tag", "avg_score", "num_questions", F.col("rank").cast("int"))


def closure_rate_by_tag(corpus: DataFrame, n: int = 50) -> DataFrame:
    """Questions, closed questions and closed share of the ``n`` most used tags."""
    stats = tag_score_stats(corpus).select(
        "Tag",
        F.col("num_questions").cast("long").alias("num_questions"),
        F.col("closed").cast("long").alias("closed"),
        (F.col("closed") / F.col("num_questions")).alias("closed_share"),
    )
    return top_k(stats, [F.col("num_questions").desc(), F.col("Tag").asc()], n)


def length_score_correlation(df: DataFrame, x: str = "text_length", y: str = "Score") -> DataFrame:
    """Pearson r over complete pairs and its strength label.

    Null when fewer than two pairs exist or either column is constant; the
    division is guarded so it never raises under ANSI mode.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    r = pairs.agg(
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("r")
    )
    return r.select("r", correlation_strength("r").alias("strength"))


def length_vs_score_extract(corpus: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` rows with the smallest ids: (Id, text_length, Score) for a scatter chart.

    The id threshold is narrowed with a few passes over the three columns,
    persisted meanwhile, so the final top-n merges about ``n`` rows rather
    than ``n`` per partition.
    """
    pairs = corpus.select("Id", "text_length", "Score").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = smallest_by_key(pairs, "Id", n).collect()
    finally:
        pairs.unpersist()
    return corpus.sparkSession.createDataFrame(rows, pairs.schema)


def questions_per_year(corpus: DataFrame) -> DataFrame:
    """Questions per UTC creation year (null year for a null date), ascending."""
    counts = corpus.groupBy(creation_year("CreationDate").alias("year")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("year")


def _trend_rows(corpus: DataFrame, tags: Sequence[str]) -> DataFrame:
    wanted = F.array(*[F.lit(t) for t in tags])
    # array_intersect keeps each wanted tag once, however often it is listed.
    return corpus.select(
        F.explode(F.array_intersect("tag_list", wanted)).alias("tag"),
        creation_year("CreationDate").alias("year"),
        "Score",
    )


def top_tags_over_time(corpus: DataFrame, tags: Sequence[str] = TREND_TAGS) -> DataFrame:
    """Questions per (tag, year) for fixed tags; no zero rows."""
    return _trend_rows(corpus, tags).groupBy("tag", "year").agg(F.count(F.lit(1)).alias("count"))


def tag_year_scores(corpus: DataFrame, tags: Sequence[str] = TREND_TAGS) -> DataFrame:
    """Questions and mean score (2 places) per (tag, year) for fixed tags."""
    g = _trend_rows(corpus, tags).groupBy("tag", "year").agg(
        F.count(F.lit(1)).alias("count"), F.sum("Score").alias("_s")
    )
    return g.select("tag", "year", "count", round_mean_half_away("_s", "count", 2).alias("avg_score"))


def closed_vs_open(corpus: DataFrame) -> DataFrame:
    """Count and mean score (2 places) of closed and open questions."""
    g = corpus.groupBy(closure_status("ClosedDate").alias("status")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("Score").alias("_s")
    )
    return g.select("status", "count", round_mean_half_away("_s", "count", 2).alias("avg_score"))


def questions_with_tag(corpus: DataFrame, tag: str = "python") -> DataFrame:
    """Questions listing exactly ``tag`` (case-sensitive, untrimmed) at any position."""
    return filter_has_tag(corpus, tag).select(
        "Id", "Score", creation_year("CreationDate").alias("year")
    )


def top10_class_rows(corpus: DataFrame, classes: Sequence[str] = CLASS_TAGS) -> DataFrame:
    """Labelled rows: questions whose first tag is one of the classes."""
    return labelled_rows(corpus, classes).select("Id", "primary_tag", "text", "text_length")


def class_distribution(labelled: DataFrame, col: str = "primary_tag") -> DataFrame:
    """Rows per class."""
    return labelled.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


# --- Reference SQL (DuckDB dialect) over the raw ``questions`` and ``tags`` views.

_WITH_CORPUS = f"WITH corpus AS ({CLEAN_CORPUS_SQL})"
_UTC_YEAR = "CAST(year(timezone('UTC', CreationDate)) AS INTEGER)"
_CLOSED = "(ClosedDate IS NOT NULL AND ClosedDate <> 'NA')"
_TAG_ROWS = "(SELECT DISTINCT Id, Pos, Tag FROM tags WHERE Tag IS NOT NULL)"


def _round_mean_sql(total: str, count: str, scale: int) -> str:
    return (
        f"(CASE WHEN {total} < 0 THEN -1 ELSE 1 END) * "
        f"((abs({total}) * {2 * scale} + {count}) // (2 * {count})) / {float(scale)}"
    )


QUESTION_LABELS_SQL = f"""{_WITH_CORPUS}
SELECT Id,
       CASE WHEN {_CLOSED} THEN 'closed' ELSE 'open' END AS status,
       CASE WHEN Score < 0 THEN 'negative' WHEN Score = 0 THEN 'zero'
            WHEN Score <= 10 THEN 'low' ELSE 'high' END AS score_bucket,
       CASE WHEN Score < 0 THEN NULL WHEN Score = 0 THEN '0' WHEN Score <= 5 THEN '1-5'
            WHEN Score <= 20 THEN '6-20' WHEN Score <= 100 THEN '21-100' ELSE '100+' END AS score_band,
       {_UTC_YEAR} AS year,
       CASE WHEN Score >= 0 THEN ln(1 + CAST(Score AS DOUBLE)) END AS log_score
FROM corpus
"""

ASCII_SAFE_TITLES_SQL = """
SELECT DISTINCT Id, regexp_replace(Title, '[^\\x00-\\x7F]', '?', 'g') AS safe_title
FROM questions WHERE Title IS NOT NULL
"""

SCORE_SUMMARY_SQL = f"""{_WITH_CORPUS}
SELECT 'Score' AS "column", count(Score) AS count, avg(CAST(Score AS DOUBLE)) AS mean,
       CASE WHEN count(Score) >= 2 THEN stddev_samp(CAST(Score AS DOUBLE)) END AS stddev,
       CAST(min(Score) AS DOUBLE) AS min, CAST(max(Score) AS DOUBLE) AS max FROM corpus
UNION ALL
SELECT 'text_length', count(text_length), avg(CAST(text_length AS DOUBLE)),
       CASE WHEN count(text_length) >= 2 THEN stddev_samp(CAST(text_length AS DOUBLE)) END,
       CAST(min(text_length) AS DOUBLE), CAST(max(text_length) AS DOUBLE) FROM corpus
"""

SCORE_RANGE_COUNTS_SQL = f"""{_WITH_CORPUS}
SELECT count(*) FILTER (WHERE Score < 0) AS negative,
       count(*) FILTER (WHERE Score = 0) AS zero,
       count(*) FILTER (WHERE Score BETWEEN 1 AND 10) AS low,
       count(*) FILTER (WHERE Score > 10) AS high
FROM corpus
"""

SCORE_DISTRIBUTION_SQL = f"""{_WITH_CORPUS}
SELECT CASE WHEN Score < 0 THEN 'negative' WHEN Score = 0 THEN 'zero'
            WHEN Score <= 10 THEN 'low' ELSE 'high' END AS score_bucket,
       count(*) AS count
FROM corpus GROUP BY 1
"""

TOP_TAGS_SQL = f"""
SELECT Tag, count(*) AS count FROM {_TAG_ROWS} t
GROUP BY Tag ORDER BY count DESC, Tag LIMIT 50
"""

_TAG_STATS = f"""{_WITH_CORPUS},
facts AS (SELECT c.Id, c.Score, c.ClosedDate, t.Tag FROM corpus c JOIN {_TAG_ROWS} t ON c.Id = t.Id),
stats AS (SELECT Tag, count(*) AS num_questions, sum(Score) AS s,
                 count(*) FILTER (WHERE {_CLOSED}) AS closed
          FROM facts GROUP BY Tag)
"""

AVG_SCORE_BY_TAG_SQL = f"""{_TAG_STATS}
SELECT Tag, {_round_mean_sql('s', 'num_questions', 100)} AS avg_score, num_questions
FROM stats ORDER BY num_questions DESC, Tag LIMIT 50
"""

TOP20_TAGS_BY_AVG_SCORE_SQL = f"""{_TAG_STATS},
top AS (SELECT Tag, {_round_mean_sql('s', 'num_questions', 100)} AS avg_score, num_questions
        FROM stats ORDER BY num_questions DESC, Tag LIMIT 20)
SELECT Tag, avg_score, num_questions,
       CAST(row_number() OVER (ORDER BY avg_score DESC, Tag) AS INTEGER) AS rank
FROM top
"""

CLOSURE_RATE_BY_TAG_SQL = f"""{_TAG_STATS}
SELECT Tag, num_questions, closed, closed / num_questions AS closed_share
FROM stats ORDER BY num_questions DESC, Tag LIMIT 50
"""

LENGTH_SCORE_CORRELATION_SQL = f"""{_WITH_CORPUS},
r AS (SELECT CASE WHEN stddev_samp(text_length) > 0 AND stddev_samp(Score) > 0
                  THEN covar_samp(text_length, Score) / (stddev_samp(text_length) * stddev_samp(Score)) END AS r
      FROM corpus)
SELECT r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.5 THEN 'Strong correlation'
               WHEN abs(r) > 0.3 THEN 'Moderate correlation' ELSE 'Weak correlation' END AS strength
FROM r
"""

LENGTH_VS_SCORE_EXTRACT_SQL = f"""{_WITH_CORPUS}
SELECT Id, text_length, Score FROM corpus ORDER BY Id LIMIT 10000
"""

QUESTIONS_PER_YEAR_SQL = f"""{_WITH_CORPUS}
SELECT {_UTC_YEAR} AS year, count(*) AS count FROM corpus GROUP BY 1 ORDER BY 1
"""

_TREND = f"""{_WITH_CORPUS},
trend AS (SELECT w.tag, {_UTC_YEAR} AS year, Score
          FROM corpus, (VALUES ('python'), ('javascript'), ('java'), ('c#'), ('php')) w(tag)
          WHERE list_contains(tag_list, w.tag))
"""

TOP_TAGS_OVER_TIME_SQL = f"""{_TREND}
SELECT tag, year, count(*) AS count FROM trend GROUP BY tag, year
"""

TAG_YEAR_SCORES_SQL = f"""{_TREND}
SELECT tag, year, count(*) AS count, {_round_mean_sql('sum(Score)', 'count(*)', 100)} AS avg_score
FROM trend GROUP BY tag, year
"""

CLOSED_VS_OPEN_SQL = f"""{_WITH_CORPUS}
SELECT CASE WHEN {_CLOSED} THEN 'closed' ELSE 'open' END AS status, count(*) AS count,
       {_round_mean_sql('sum(Score)', 'count(*)', 100)} AS avg_score
FROM corpus GROUP BY 1
"""

QUESTIONS_WITH_TAG_SQL = f"""{_WITH_CORPUS}
SELECT Id, Score, {_UTC_YEAR} AS year FROM corpus WHERE list_contains(tag_list, 'python')
"""

LABELLED_ROWS_CTE = f"""{_WITH_CORPUS},
labelled AS (SELECT *, tag_list[1] AS primary_tag FROM corpus
             WHERE len(tag_list) > 0
               AND tag_list[1] IN ('python', 'javascript', 'java', 'c#', 'php', 'android', 'html', 'jquery', 'c++', 'ios'))
"""

TOP10_CLASS_ROWS_SQL = f"""{LABELLED_ROWS_CTE}
SELECT Id, primary_tag, text, text_length FROM labelled
"""

CLASS_DISTRIBUTION_SQL = f"""{LABELLED_ROWS_CTE}
SELECT primary_tag, count(*) AS count FROM labelled GROUP BY primary_tag
"""
