"""Command line for the jobs, for use with spark-submit or python -m tagwise.

    python -m tagwise prepare  --tables DIR --out CORPUS
    python -m tagwise prepare-csv --questions FILES --tags FILES --out CORPUS
    python -m tagwise explore  --corpus CORPUS --tables DIR --out DIR
    python -m tagwise classify --corpus CORPUS --out DIR
    python -m tagwise regress  --corpus CORPUS --out DIR
    python -m tagwise topics   --corpus CORPUS --out DIR
    python -m tagwise charts   --results DIR --out DIR
    python -m tagwise figures  --tables DIR --out PATH
    python -m tagwise spelling --tables DIR --out PATH

``--tables`` is a folder holding the raw tables as ``<name>.parquet``;
``CORPUS`` is the clean corpus written by ``prepare``. Each job replaces its
earlier output and prints a short summary.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tagwise.operators.corpus import labelled_rows
from tagwise.plans import charts, classifier, exploration, prepare, regression, reports, topics
from tagwise.sources.csv import read_archive_csv
from tagwise.sources.tables import read_corpus, read_table

_ARGS = {
    "prepare": ("tables", "out"),
    "prepare-csv": ("questions", "tags", "out"),
    "explore": ("corpus", "tables", "out"),
    "classify": ("corpus", "out"),
    "regress": ("corpus", "out"),
    "topics": ("corpus", "out"),
    "charts": ("results", "out"),
    "figures": ("tables", "out"),
    "spelling": ("tables", "out"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagwise", description="Run a tagwise job.")
    sub = parser.add_subparsers(dest="job", required=True)
    for job, names in _ARGS.items():
        p = sub.add_parser(job)
        for name in names:
            p.add_argument(f"--{name}", required=True)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    """Run the chosen job; returns summary lines."""
    job = args.job
    if job == "prepare":
        funnel = prepare.run_prepare_corpus(read_table(spark, args.tables, "questions"), read_table(spark, args.tables, "tags"), args.out)
        return [str(r.asDict()) for r in funnel.collect()]
    if job == "prepare-csv":
        funnel = prepare.run_prepare_corpus(*read_archive_csv(spark, args.questions, args.tags), args.out)
        return [str(r.asDict()) for r in funnel.collect()]
    if job == "explore":
        listed = exploration.run_exploration_report(read_corpus(spark, args.corpus), read_table(spark, args.tables, "tags"), args.out)
        return [f"{r['table']}: {r['rows']} rows" for r in listed.collect()]
    if job == "classify":
        return [f"{k}: {v}" for k, v in classifier.run_tag_classifier(labelled_rows(read_corpus(spark, args.corpus)), args.out).items()]
    if job == "regress":
        return [f"{k}: {v}" for k, v in regression.run_score_regression(read_corpus(spark, args.corpus), args.out).items()]
    if job == "topics":
        return [f"{k}: {v}" for k, v in topics.run_topic_discovery(read_corpus(spark, args.corpus), args.out).items()]
    if job == "charts":
        return [f"{r['chart']}: {r['rows']} rows" for r in charts.run_chart_data(spark, args.results, args.out).collect()]
    if job == "figures":
        table = reports.run_figure_reconciliation(read_table(spark, args.tables, "figures"), read_table(spark, args.tables, "figure_slots"), args.out)
        return [f"{r['status']}: {r['n']}" for r in table.groupBy("status").count().withColumnRenamed("count", "n").collect()]
    if job == "spelling":
        _stored, total = reports.run_report_spelling(read_table(spark, args.tables, "report_paragraphs"), args.out)
        return [f"fixes: {total}"]
    raise ValueError(f"unknown job {job}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tagwise-{args.job}").getOrCreate()
    for line in run(spark, args):
        print(line)
    return 0


if __name__ == "__main__":
    sys.exit(main())
