"""Report asset jobs: figure reconciliation and the spelling pass."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import reconcile
from tagwise.session import work_dir
from tagwise.sources.tables import read_table


def match_figures_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """First identical source file of each embedded report image."""
    figures = read_table(spark, folder, "figures")
    items = figures.filter(F.col("pool") == reconcile.EMBEDDED_POOL)
    return reconcile.match_by_content(items, figures)


def all_figure_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every identical source file of each embedded report image."""
    figures = read_table(spark, folder, "figures")
    items = figures.filter(F.col("pool") == reconcile.EMBEDDED_POOL)
    return reconcile.match_by_content(items, figures, all_matches=True)


def run_figure_reconciliation(figures: DataFrame, slots: DataFrame, out_path: str) -> DataFrame:
    """Write the reconciliation table as Parquet (replacing earlier output) and read it back."""
    reconcile.reconcile_slots(figures, slots).write.mode("overwrite").parquet(out_path)
    return figures.sparkSession.read.parquet(out_path)


def figure_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slot status and image source, written and read back."""
    out = os.path.join(work_dir(spark, "figure_reconciliation"), "reconciliation")
    return run_figure_reconciliation(read_table(spark, folder, "figures"), read_table(spark, folder, "figure_slots"), out)


def run_report_spelling(paragraphs: DataFrame, out_path: str) -> tuple[DataFrame, int]:
    """Write corrected paragraphs as Parquet and return them with the total number of fixes.

    The total also goes to a table of one row in ``<out_path>_total``.
    """
    fixed = reconcile.normalize_spelling(paragraphs.select("para_id", "document", "para_no", "text"))
    fixed.select("para_id", "document", "para_no", "text", "fixes").write.mode("overwrite").parquet(out_path)
    stored = paragraphs.sparkSession.read.parquet(out_path)
    totals = stored.agg(F.coalesce(F.sum("fixes"), F.lit(0)).cast("long").alias("fixes"))
    totals.write.mode("overwrite").parquet(f"{out_path}_total")
    return stored, paragraphs.sparkSession.read.parquet(f"{out_path}_total").first()["fixes"]


def report_spelling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs after the spelling rules, written and read back."""
    out = os.path.join(work_dir(spark, "report_spelling"), "paragraphs")
    stored, _total = run_report_spelling(read_table(spark, folder, "report_paragraphs"), out)
    return stored
