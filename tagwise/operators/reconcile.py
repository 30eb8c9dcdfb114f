"""Report asset checks as table operators: content matching, slot verification, spelling.

Files are matched on their bytes: both sides are keyed by a SHA-256 digest
and length, and the join then also compares the bytes themselves, so the
match is exact. For the first match, the pool side is first reduced to one
row per distinct content (the preferred file), so the join is many-to-one and
a content shared by many files cannot multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.operators.ranking import ordinal_position

EMBEDDED_POOL = "document"
SOURCE_POOLS = ("appendix", "backup", "plot")

# British spellings applied to the written report, in order (left text, replacement).
SPELLING_RULES = (
    ("utilized", "utilised"),
    ("utilizes", "utilises"),
    ("summarizes", "summarises"),
    ("optimized", "optimised"),
    ("penalize", "penalise"),
    ("penalized", "penalised"),
    ("synthesize", "synthesise"),
    ("synthesized", "synthesised"),
    ("Visualization", "Visualisation"),
    ("visualization", "visualisation"),
    ("inner joined", "inner-joined"),
)

# Text containing any of these is a web address and is left as it is.
WEB_MARKERS = ("http", "www.", ".org", ".com")


def content_key(content: Column) -> Column:
    """A compact join key for file bytes: SHA-256 digest and length."""
    return F.struct(F.sha2(content, 256).alias("digest"), F.length(content).alias("size"))


def _pool_files(pool: DataFrame, order: Sequence[str]) -> DataFrame:
    return pool.filter(F.col("pool").isin(list(order))).select(
        F.col("pool").alias("match_pool"),
        F.col("name").alias("match_name"),
        F.col("content").alias("_pc"),
        content_key(F.col("content")).alias("_key"),
        ordinal_position("pool", order).alias("_prank"),
    )


def match_by_content(
    items: DataFrame, pool: DataFrame, order: Sequence[str] = SOURCE_POOLS, all_matches: bool = False
) -> DataFrame:
    """For each item (name, content), the first or every pool file with the same bytes.

    First match: pool order ``order``, then name in byte order. Unmatched
    items are kept with null match columns.
    """
    files = _pool_files(pool, order)
    left = items.select("name", F.col("content").alias("_ic"), content_key(F.col("content")).alias("_key"))
    if all_matches:
        joined = left.join(files, (left["_key"] == files["_key"]) & (left["_ic"] == files["_pc"]), "left")
        return joined.select("name", "match_pool", "match_name")
    best = files.groupBy("_key", "_pc").agg(
        F.min(F.struct("_prank", "match_name", "match_pool")).alias("_best")
    )
    joined = left.join(best, (left["_key"] == best["_key"]) & (left["_ic"] == best["_pc"]), "left")
    return joined.select("name", F.col("_best.match_pool").alias("match_pool"), F.col("_best.match_name").alias("match_name"))


def _content_status(expected: str, actual: str) -> Column:
    """MISSING without actual bytes, OK when they equal the expected ones, else MISMATCH."""
    return (
        F.when(F.col(actual).isNull(), F.lit("MISSING"))
        .when(F.col(actual) == F.col(expected), F.lit("OK"))
        .otherwise(F.lit("MISMATCH"))
    )


def verify_content(expected: DataFrame, actual: DataFrame, key: str = "name") -> DataFrame:
    """Per expected key: 'OK' when the actual bytes equal the expected ones, 'MISMATCH'
    when they differ, 'MISSING' when no actual row has the key.

    Both inputs have ``key`` and ``content``; keys are unique on each side.
    """
    exp = expected.select(key, F.col("content").alias("_exp"))
    act = actual.select(key, F.col("content").alias("_act"))
    joined = exp.join(act, key, "left")
    return joined.select(key, _content_status("_exp", "_act").alias("status"))


def reconcile_slots(figures: DataFrame, slots: DataFrame, order: Sequence[str] = SOURCE_POOLS) -> DataFrame:
    """Per report slot: OK, MISMATCH or MISSING against its expected file, and the image's source.

    MISSING when no embedded image has the slot as name; OK when its bytes
    equal the expected file's; MISMATCH otherwise, also when that file does
    not exist. The source is the first file with identical bytes.
    """
    embedded = figures.filter(F.col("pool") == EMBEDDED_POOL).select(
        F.col("name").alias("slot"), F.col("content").alias("_emb")
    )
    expected = figures.select(
        F.col("pool").alias("expected_pool"), F.col("name").alias("expected_name"), F.col("content").alias("_exp")
    )
    sources = match_by_content(
        figures.filter(F.col("pool") == EMBEDDED_POOL), figures, order
    ).withColumnRenamed("name", "slot")
    joined = (
        slots.select("slot", "label", "expected_pool", "expected_name")
        .join(embedded, "slot", "left")
        .join(expected, ["expected_pool", "expected_name"], "left")
        .join(sources, "slot", "left")
    )
    return joined.select(
        "slot",
        "label",
        _content_status("_exp", "_emb").alias("status"),
        F.when(F.col("_emb").isNotNull(), F.col("match_pool")).alias("source_pool"),
        F.when(F.col("_emb").isNotNull(), F.col("match_name")).alias("source_name"),
    )


def normalize_spelling(
    df: DataFrame,
    col: str = "text",
    rules: Sequence[tuple[str, str]] = SPELLING_RULES,
    skip_markers: Sequence[str] = WEB_MARKERS,
) -> DataFrame:
    """Apply literal replacements in order; ``fixes`` counts the rules that fired.

    A rule fires when its left text is present in the text left by the rules
    before it. Text containing a web marker stays unchanged with 0 fixes.
    """
    rule_array = F.array(*[F.struct(F.lit(a).alias("old"), F.lit(b).alias("new")) for a, b in rules])
    start = F.struct(F.col(col).alias("text"), F.lit(0).alias("fixes"))
    applied = F.aggregate(
        rule_array,
        start,
        lambda acc, r: F.struct(
            F.replace(acc["text"], r["old"], r["new"]).alias("text"),
            (acc["fixes"] + F.when(F.contains(acc["text"], r["old"]), 1).otherwise(0)).alias("fixes"),
        ),
    )
    skip = F.lit(False)
    for m in skip_markers:
        skip = skip | F.contains(F.col(col), F.lit(m))
    out = df.withColumn("_fixed", F.when(skip, start).otherwise(applied))
    return out.withColumn(col, F.col("_fixed.text")).withColumn("fixes", F.col("_fixed.fixes").cast("int")).drop("_fixed")


def _spelling_sql() -> str:
    expr = "text"
    fixes = []
    for a, b in SPELLING_RULES:
        fixes.append(f"CASE WHEN contains({expr}, '{a}') THEN 1 ELSE 0 END")
        expr = f"replace({expr}, '{a}', '{b}')"
    skip = " OR ".join(f"contains(text, '{m}')" for m in WEB_MARKERS)
    return f"""
SELECT para_id, document, para_no,
       CASE WHEN {skip} THEN text ELSE {expr} END AS text,
       CAST(CASE WHEN {skip} THEN 0 ELSE {' + '.join(fixes)} END AS INTEGER) AS fixes
FROM report_paragraphs
"""


# Reference SQL (DuckDB): corrected paragraphs with the number of rules fired.
REPORT_SPELLING_SQL = _spelling_sql()

_FIRST_MATCH = """
WITH files AS (
  SELECT pool, name, content,
         CASE pool WHEN 'appendix' THEN 1 WHEN 'backup' THEN 2 WHEN 'plot' THEN 3 END AS prank
  FROM figures WHERE pool IN ('appendix', 'backup', 'plot')
), items AS (SELECT name, content FROM figures WHERE pool = 'document'),
m AS (
  SELECT i.name, f.pool, f.name AS fname,
         row_number() OVER (PARTITION BY i.name ORDER BY f.prank, f.name) AS rn
  FROM items i JOIN files f ON i.content = f.content
)
"""

# Reference SQL (DuckDB): first identical source file of each embedded image.
MATCH_FIGURES_BY_CONTENT_SQL = _FIRST_MATCH + """
SELECT i.name, m.pool AS match_pool, m.fname AS match_name
FROM items i LEFT JOIN m ON m.name = i.name AND m.rn = 1
"""

# Reference SQL (DuckDB): every identical source file of each embedded image.
ALL_FIGURE_MATCHES_SQL = """
WITH files AS (SELECT pool, name, content FROM figures WHERE pool IN ('appendix', 'backup', 'plot')),
items AS (SELECT name, content FROM figures WHERE pool = 'document')
SELECT i.name, f.pool AS match_pool, f.name AS match_name
FROM items i LEFT JOIN files f ON i.content = f.content
"""

# Reference SQL (DuckDB): slot reconciliation.
FIGURE_RECONCILIATION_SQL = _FIRST_MATCH + """
SELECT s.slot, s.label,
       CASE WHEN e.content IS NULL THEN 'MISSING'
            WHEN x.content IS NOT NULL AND e.content = x.content THEN 'OK' ELSE 'MISMATCH' END AS status,
       CASE WHEN e.content IS NOT NULL THEN m.pool END AS source_pool,
       CASE WHEN e.content IS NOT NULL THEN m.fname END AS source_name
FROM figure_slots s
LEFT JOIN items e ON e.name = s.slot
LEFT JOIN figures x ON x.pool = s.expected_pool AND x.name = s.expected_name
LEFT JOIN m ON m.name = s.slot AND m.rn = 1
"""
