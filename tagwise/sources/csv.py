"""CSV import of raw exports and CSV export of result tables.

Raw questions are multi-line CSV with doubled quotes. Results are written with
a header and read back with a declared schema. Null is written as an empty
unquoted field and the empty string as ``""``, so the two stay apart, and
words such as ``null``, ``nan`` or ``NA`` stay strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.operators.corpus import cast_columns
from tagwise.sources.schemas import QUESTIONS_SCHEMA, TAGS_SCHEMA

# Options shared by every reader and writer here: RFC 4180 quoting (a quote
# inside a field is doubled), no trimming of edge blanks, and a null marker
# that no real value uses so that empty and quoted-empty fields differ.
_COMMON = {
    "header": "true",
    "timeZone": "UTC",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ = {
    **_COMMON,
    "mode": "FAILFAST",
    # An unquoted empty field is null (the parser reports it as null) and a
    # quoted empty field is ''. The null marker is a control character that
    # no exported value consists of, so no real value is mistaken for null.
    "nullValue": "\u0000",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_posts_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a questions export: multi-line fields, doubled quotes, declared types.

    Multi-line CSV cannot be split inside a file, so large exports should be
    delivered as many files; each file is still read by one task.
    """
    return spark.read.options(**_READ).option("multiLine", "true").schema(schema or QUESTIONS_SCHEMA).csv(path)


def read_tags_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read tag assignments from single-line CSV; the file splits across tasks."""
    return spark.read.options(**_READ).option("multiLine", "false").schema(schema or TAGS_SCHEMA).csv(path)


def read_archive_csv(spark: SparkSession, questions_path: str, tags_path: str, encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Questions and tags of a raw archive export, ready for corpus preparation.

    Scores are read as text and cast, so a score that is no number becomes
    null. Raw tag files have no positions; the order of the lines stands for
    them, so repeated tags and the author's order survive later shuffles.
    """
    text_score = T.StructType([T.StructField(f.name, T.StringType() if f.name == "Score" else f.dataType) for f in QUESTIONS_SCHEMA])
    reader = spark.read.options(**_READ).option("encoding", encoding)
    questions = cast_columns(reader.option("multiLine", "true").schema(text_score).csv(questions_path), {"Score": "int"})
    tags = reader.option("multiLine", "false").schema("Id long, Tag string").csv(tags_path)
    return questions, tags.select("Id", F.monotonically_increasing_id().alias("Pos"), "Tag")


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result as a CSV folder with a header, replacing earlier output.

    Strings that are empty are written quoted (``""``) and nulls as nothing.
    ``single_file`` coalesces to one part file for small results only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a result written by :func:`export_csv` with a declared schema."""
    return spark.read.options(**_READ).option("multiLine", "true").schema(schema).csv(path)
