"""Physical plans stay JVM-side and push work into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tagwise.plans import exploration, reports, sampling, sketches, text

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

PLANS = {
    "avg_score_by_tag": exploration.avg_score_by_tag,
    "top_tags": exploration.top_tags,
    "questions_per_year": exploration.questions_per_year,
    "validate_raw_inputs": exploration.validate_raw_inputs,
    "cleaning_funnel": exploration.cleaning_funnel,
    "tokenize_text": text.tokenize_text,
    "build_vocabulary": text.build_vocabulary,
    "count_vectors": text.count_vectors,
    "hashed_term_counts": text.hashed_term_counts,
    "train_test_split": sampling.train_test_split,
    "figure_reconciliation_job": reports.figure_reconciliation_job,
    "match_figures_by_content": reports.match_figures_by_content,
    "approx_top_tags": sketches.approx_top_tags,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_or_cartesian_operators(name, spark, folder):
    plan = _plan(PLANS[name](spark, folder))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(exploration.avg_score_by_tag(spark, folder))
    assert "PushedFilters: [IsNotNull(Title), IsNotNull(Body), IsNotNull(Score), IsNotNull(Id)]" in plan
    assert "ReadSchema: struct<Id:bigint,Score:int,Title:string,Body:string>" in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_term_counting_needs_no_shuffle_per_document(spark, folder):
    from tagwise.operators import features

    plan = _plan(features.document_terms(text.topic_words(spark, folder)))
    # The only exchanges are those of corpus preparation (dedupe and tag lists).
    assert plan.count("Exchange hashpartitioning") <= 2
