"""Corpus preparation: deduplicate, drop incomplete posts, clean HTML, attach tags.

Plan shape: questions are filtered in the scan, deduplicated on ``Id`` (a hash
aggregate whose map-side half collapses repeated copies before the shuffle),
and joined to the per-question tag lists, themselves aggregated on ``Id``.
Both sides are hash-partitioned on ``Id`` with the same partition count, so
the join needs no further exchange; a hot group of copies never reaches one
task because copies collapse in the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import compose_text, strip_html, text_length

REQUIRED_COLUMNS = ("Title", "Body", "Score")
CLASS_TAGS = ("python", "javascript", "java", "c#", "php", "android", "html", "jquery", "c++", "ios")
QUESTION_COLUMNS = ("Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score", "Title", "Body")
CORPUS_COLUMNS = QUESTION_COLUMNS + ("Body_clean", "text", "text_length", "tag_list", "tags_string")


def dedupe_questions(questions: DataFrame, key: str = "Id") -> DataFrame:
    """One row per question id; rows sharing an id are copies of one another."""
    return questions.dropDuplicates([key])


def dedupe_tags(tags: DataFrame, keys: Sequence[str] = ("Id", "Pos")) -> DataFrame:
    """One row per (Id, Pos) assignment; rows sharing those are copies."""
    return tags.dropDuplicates(list(keys))


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required column is null; empty strings stay."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns with ``try_cast`` so malformed values become null under ANSI mode."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def project_metadata(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only the named columns (prune before any persist)."""
    return df.select(*cols)


def filter_score(df: DataFrame, lo: int | None = None, hi: int | None = None, col: str = "Score") -> DataFrame:
    """Keep rows with ``lo <= score <= hi`` (either bound optional; equal bounds test equality)."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.filter(cond)


def filter_has_tag(df: DataFrame, tag: str, col: str = "tag_list") -> DataFrame:
    """Rows whose tag list holds exactly ``tag`` (case-sensitive, untrimmed) at any position."""
    return df.filter(F.array_contains(col, tag))


def filter_classes(df: DataFrame, col: str, classes: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is exactly one of ``classes``."""
    return df.filter(F.col(col).isin(list(classes)))


def clean_text(df: DataFrame, html_replacement: str = "") -> DataFrame:
    """Add ``Body_clean``, ``text`` (Title, a space, Body_clean) and ``text_length``."""
    return (
        df.withColumn("Body_clean", strip_html("Body", html_replacement))
        .withColumn("text", compose_text("Title", "Body_clean"))
        .withColumn("text_length", text_length("text"))
    )


def _ordered_tags(pairs: Column) -> Column:
    """Sorted (Pos, Tag) structs to the list of non-null tags in position order."""
    ordered = F.sort_array(pairs)
    return F.transform(F.filter(ordered, lambda p: p["Tag"].isNotNull()), lambda p: p["Tag"])


def collect_tags(tags: DataFrame, position: str | None = "Pos") -> DataFrame:
    """Per question, ``tag_list`` in position order and space-joined ``tags_string``.

    Repeated (Id, Pos) copies collapse inside ``collect_set`` (also map-side,
    before the shuffle); a tag listed at two positions is kept twice; null
    tags are skipped, so a question whose tags are all null gets ``[]``.
    Without a position column tags are ordered by value.
    """
    pos = F.col(position) if position else F.lit(0)
    grouped = tags.groupBy("Id").agg(F.collect_set(F.struct(pos.alias("Pos"), F.col("Tag"))).alias("_pairs"))
    return grouped.select(
        "Id",
        _ordered_tags(F.col("_pairs")).alias("tag_list"),
    ).withColumn("tags_string", F.array_join("tag_list", " "))


def attach_tags(posts: DataFrame, grouped_tags: DataFrame) -> DataFrame:
    """Inner join posts to their grouped tags on ``Id``; untagged posts disappear."""
    return posts.join(grouped_tags, "Id", "inner")


def build_corpus(questions: DataFrame, tags: DataFrame, html_replacement: str = "") -> DataFrame:
    """The whole preparation as one lazy plan: the clean, tagged corpus.

    Incomplete rows are dropped before deduplication (copies are identical,
    so this is equivalent) which lets the null checks run inside the scan.
    """
    posts = dedupe_questions(drop_incomplete(questions.select(*QUESTION_COLUMNS)))
    cleaned = clean_text(posts, html_replacement)
    return attach_tags(cleaned, collect_tags(tags)).select(*CORPUS_COLUMNS)


def merge_corpus(corpus: DataFrame, questions: DataFrame, tags: DataFrame) -> DataFrame:
    """``corpus`` after a newer export of some questions.

    Every question in the export replaces its stored version wholly, tags
    included. If it is now incomplete or has no tag row, it leaves the corpus.
    All others stay as they were.
    """
    kept = corpus.join(questions.select("Id").distinct(), "Id", "left_anti")
    return kept.select(*CORPUS_COLUMNS).union(build_corpus(questions, tags))


def tag_facts(corpus: DataFrame, cols: Sequence[str] = ("Id", "Score")) -> DataFrame:
    """One row per (question, tag assignment) of the corpus, carrying ``cols``.

    ``tag_list`` already holds the deduplicated, non-null assignments of each
    kept question, so exploding it replaces a second shuffle join to the tag
    table: the per-tag aggregates that follow combine map-side.
    """
    return corpus.select(*cols, F.explode("tag_list").alias("Tag"))


def labelled_rows(corpus: DataFrame, classes: Sequence[str] = CLASS_TAGS) -> DataFrame:
    """Corpus rows whose primary (first) tag is exactly one of ``classes``."""
    first = F.try_element_at(F.col("tag_list"), F.lit(1))
    return filter_classes(corpus.withColumn("primary_tag", first), "primary_tag", classes)


def cleaning_funnel(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Audit counts of preparation in one row.

    rows_loaded (repeats included), questions (distinct ids),
    dropped_incomplete, cleaned, and tagged (cleaned questions with any tag
    row, null tags included). Per-question flags are folded into one
    aggregate on ``Id``; tag ids are reduced to distinct ids before the
    left join, so the join is one-to-one.
    """
    flags = questions.groupBy("Id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(
            (F.col("Title").isNull() | F.col("Body").isNull() | F.col("Score").isNull()).cast("int")
        ).alias("_incomplete"),
    )
    tag_ids = tags.select("Id").distinct().withColumn("_tagged", F.lit(1))
    joined = flags.join(tag_ids, "Id", "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count(F.lit(1)).cast("long").alias("questions"),
        F.count_if(F.col("_incomplete") == 1).cast("long").alias("dropped_incomplete"),
        F.count_if(F.col("_incomplete") == 0).cast("long").alias("cleaned"),
        F.count_if((F.col("_incomplete") == 0) & F.col("_tagged").isNotNull()).cast("long").alias("tagged"),
    )


# White space at either end of a value (space, tab, line feed, vertical tab,
# form feed, carriage return).
EDGE_BLANKS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# Accepted form of a closing time: 'YYYY-MM-DDTHH:MM:SSZ'.
CLOSED_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

VALIDATION_CHECKS = (
    "repeated_question_rows",
    "null_title",
    "null_body",
    "null_score",
    "null_creation_date",
    "empty_title",
    "empty_body",
    "bad_closed_date",
    "repeated_tag_rows",
    "null_tag",
    "unnormalised_tag",
    "orphan_tag_questions",
    "untagged_questions",
)


def _valid_closed_date(c: Column) -> Column:
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return c.rlike(CLOSED_DATE_PATTERN) & parsed.isNotNull()


def validate_raw_inputs(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Count each kind of defect in the raw inputs; every check is reported.

    Each row is first reduced to integer defect flags, so the aggregates on
    ``Id`` (questions) and on (Id, Pos) (tags) shuffle only fixed-width flags,
    never the text. Repeated copies share their flags, so ``max`` per key is
    the key's flag. The two cross-table checks come from a full outer join
    of distinct ids. The result is unpivoted to one row per check.
    """
    cd = F.col("ClosedDate")
    flag = {
        "null_title": F.col("Title").isNull(),
        "null_body": F.col("Body").isNull(),
        "null_score": F.col("Score").isNull(),
        "null_creation_date": F.col("CreationDate").isNull(),
        "empty_title": F.coalesce(F.col("Title") == "", F.lit(False)),
        "empty_body": F.coalesce(F.col("Body") == "", F.lit(False)),
        "bad_closed_date": cd.isNotNull() & (cd != "NA") & ~F.coalesce(_valid_closed_date(cd), F.lit(False)),
    }
    q = questions.groupBy("Id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(c.cast("int")).alias(n) for n, c in flag.items()]
    )
    q_counts = q.agg(
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_question_rows"),
        *[F.count_if(F.col(n) == 1).alias(n) for n in flag],
    )
    tag = F.col("Tag")
    t_flag = {
        "null_tag": tag.isNull(),
        "unnormalised_tag": tag.isNotNull() & (tag != F.regexp_replace(F.lower(tag), EDGE_BLANKS, "")),
    }
    t = tags.groupBy("Id", "Pos").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(c.cast("int")).alias(n) for n, c in t_flag.items()]
    )
    t_counts = t.agg(
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_tag_rows"),
        *[F.count_if(F.col(n) == 1).alias(n) for n in t_flag],
    )
    ids = (
        questions.select("Id").distinct().withColumn("_q", F.lit(1))
        .join(tags.select("Id").distinct().withColumn("_t", F.lit(1)), "Id", "full_outer")
    )
    x_counts = ids.agg(
        F.count_if(F.col("_q").isNull()).alias("orphan_tag_questions"),
        F.count_if(F.col("_t").isNull()).alias("untagged_questions"),
    )
    parts = [q_counts, t_counts, x_counts]
    long = None
    for part in parts:
        names = part.columns
        rows = part.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names]).unpivot(
            [], names, "check", "rows"
        )
        long = rows if long is None else long.unionByName(rows)
    return long


# Reference SQL (DuckDB dialect) over the raw ``questions`` and ``tags`` views:
# the clean corpus, one row per kept question.
CLEAN_CORPUS_SQL = """
SELECT q.Id, q.OwnerUserId, q.CreationDate, q.ClosedDate, q.Score, q.Title, q.Body,
       regexp_replace(q.Body, '<[^>]+>', '', 'g') AS Body_clean,
       q.Title || ' ' || regexp_replace(q.Body, '<[^>]+>', '', 'g') AS text,
       CAST(length(q.Title || ' ' || regexp_replace(q.Body, '<[^>]+>', '', 'g')) AS INTEGER) AS text_length,
       t.tag_list,
       array_to_string(t.tag_list, ' ') AS tags_string
FROM (SELECT DISTINCT Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body
      FROM questions
      WHERE Title IS NOT NULL AND Body IS NOT NULL AND Score IS NOT NULL) q
JOIN (SELECT Id,
             coalesce(list(Tag ORDER BY Pos) FILTER (WHERE Tag IS NOT NULL), []::VARCHAR[]) AS tag_list
      FROM (SELECT DISTINCT Id, Pos, Tag FROM tags)
      GROUP BY Id) t
  ON q.Id = t.Id
"""

# Reference SQL: the audit counts of preparation.
CLEANING_FUNNEL_SQL = """
WITH per_q AS (
  SELECT Id, count(*) AS n_rows,
         max(CASE WHEN Title IS NULL OR Body IS NULL OR Score IS NULL THEN 1 ELSE 0 END) AS incomplete
  FROM questions GROUP BY Id
), tagged AS (SELECT DISTINCT Id FROM tags)
SELECT CAST(sum(n_rows) AS BIGINT) AS rows_loaded,
       CAST(count(*) AS BIGINT) AS questions,
       CAST(count(*) FILTER (WHERE incomplete = 1) AS BIGINT) AS dropped_incomplete,
       CAST(count(*) FILTER (WHERE incomplete = 0) AS BIGINT) AS cleaned,
       CAST(count(*) FILTER (WHERE incomplete = 0 AND t.Id IS NOT NULL) AS BIGINT) AS tagged
FROM per_q LEFT JOIN tagged t ON per_q.Id = t.Id
"""

# Reference SQL: defect counts of the raw inputs, one row per check.
VALIDATE_RAW_INPUTS_SQL = r"""
WITH q AS (
  SELECT Id, count(*) AS n_rows, any_value(Title) AS Title, any_value(Body) AS Body,
         count(Title) AS has_title, count(Body) AS has_body, count(Score) AS has_score,
         count(CreationDate) AS has_date, any_value(ClosedDate) AS ClosedDate
  FROM questions GROUP BY Id
), t AS (
  SELECT Id, Pos, count(*) AS n_rows, any_value(Tag) AS Tag, count(Tag) AS has_tag FROM tags GROUP BY Id, Pos
), qi AS (SELECT DISTINCT Id FROM questions), ti AS (SELECT DISTINCT Id FROM tags)
SELECT 'repeated_question_rows' AS "check", CAST(sum(n_rows) - count(*) AS BIGINT) AS "rows" FROM q
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE has_title = 0) FROM q
UNION ALL SELECT 'null_body', count(*) FILTER (WHERE has_body = 0) FROM q
UNION ALL SELECT 'null_score', count(*) FILTER (WHERE has_score = 0) FROM q
UNION ALL SELECT 'null_creation_date', count(*) FILTER (WHERE has_date = 0) FROM q
UNION ALL SELECT 'empty_title', count(*) FILTER (WHERE Title = '') FROM q
UNION ALL SELECT 'empty_body', count(*) FILTER (WHERE Body = '') FROM q
UNION ALL SELECT 'bad_closed_date', count(*) FILTER (
    WHERE ClosedDate IS NOT NULL AND ClosedDate <> 'NA'
      AND NOT coalesce(regexp_full_match(ClosedDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                       AND try_strptime(ClosedDate, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false)) FROM q
UNION ALL SELECT 'repeated_tag_rows', CAST(coalesce(sum(n_rows) - count(*), 0) AS BIGINT) FROM t
UNION ALL SELECT 'null_tag', count(*) FILTER (WHERE has_tag = 0) FROM t
UNION ALL SELECT 'unnormalised_tag', count(*) FILTER (
    WHERE Tag IS NOT NULL
      AND Tag <> regexp_replace(lower(Tag), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) FROM t
UNION ALL SELECT 'orphan_tag_questions', count(*) FROM ti WHERE Id NOT IN (SELECT Id FROM qi)
UNION ALL SELECT 'untagged_questions', count(*) FROM qi WHERE Id NOT IN (SELECT Id FROM ti)
"""

# Reference SQL: distinct questions per UTC creation year (null year for a null date).
DISTINCT_QUESTIONS_PER_YEAR_SQL = """
SELECT CAST(year(timezone('UTC', CreationDate)) AS INTEGER) AS year, count(DISTINCT Id) AS count
FROM questions GROUP BY 1
"""

# Reference SQL: distinct (Id, Pos) assignments per non-null tag.
TAG_ASSIGNMENT_COUNTS_SQL = """
SELECT Tag, count(*) AS count FROM (SELECT DISTINCT Id, Pos, Tag FROM tags WHERE Tag IS NOT NULL) GROUP BY Tag
"""
