"""Declared schemas of the archive's inputs and of the clean corpus."""

from pyspark.sql import types as T

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("OwnerUserId", T.StringType()),
        T.StructField("CreationDate", T.TimestampType()),
        T.StructField("ClosedDate", T.StringType()),
        T.StructField("Score", T.IntegerType()),
        T.StructField("Title", T.StringType()),
        T.StructField("Body", T.StringType()),
    ]
)

TAGS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Pos", T.IntegerType()),
        T.StructField("Tag", T.StringType()),
    ]
)

CORPUS_SCHEMA = T.StructType(
    QUESTIONS_SCHEMA.fields
    + [
        T.StructField("Body_clean", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_length", T.IntegerType()),
        T.StructField("tag_list", T.ArrayType(T.StringType())),
        T.StructField("tags_string", T.StringType()),
    ]
)

PARAGRAPHS_SCHEMA = T.StructType(
    [
        T.StructField("para_id", T.LongType()),
        T.StructField("document", T.StringType()),
        T.StructField("para_no", T.IntegerType()),
        T.StructField("style", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

FIGURES_SCHEMA = T.StructType(
    [
        T.StructField("figure_id", T.LongType()),
        T.StructField("pool", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FIGURE_SLOTS_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("expected_pool", T.StringType()),
        T.StructField("expected_name", T.StringType()),
    ]
)
