"""Readers and writers: Parquet tables, raw CSV exports, the clean corpus, result CSVs."""

from tagwise.sources.csv import export_csv, read_posts_csv, read_result_csv, read_tags_csv
from tagwise.sources.schemas import (
    CORPUS_SCHEMA,
    FIGURE_SLOTS_SCHEMA,
    FIGURES_SCHEMA,
    PARAGRAPHS_SCHEMA,
    QUESTIONS_SCHEMA,
    TAGS_SCHEMA,
)
from tagwise.sources.tables import read_corpus, read_table, write_corpus

__all__ = [
    "CORPUS_SCHEMA",
    "FIGURES_SCHEMA",
    "FIGURE_SLOTS_SCHEMA",
    "PARAGRAPHS_SCHEMA",
    "QUESTIONS_SCHEMA",
    "TAGS_SCHEMA",
    "export_csv",
    "read_corpus",
    "read_posts_csv",
    "read_result_csv",
    "read_table",
    "read_tags_csv",
    "write_corpus",
]
