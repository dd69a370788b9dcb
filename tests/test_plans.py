"""Physical plan shapes: pushed filters, one shuffle for the clean, no global sorts for rankings."""

from __future__ import annotations

import contextlib
import io
import re

from paysift import catalog


def _optimized(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _count(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}", plan, re.M))


def test_flagship_clean_is_one_scan_one_shuffle_with_pushed_filters(spark, sf_dir):
    plan = _optimized(catalog.clean_transactions(spark, sf_dir))
    assert _count(plan, "Exchange") == 1
    assert _count(plan, "Scan parquet") == 1
    assert "GreaterThanOrEqual(customer_id,0)" in plan
    assert "GreaterThan(tx_amount,0.0)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stage_audit_is_one_scan(spark, sf_dir):
    plan = _optimized(catalog.stage_audit(spark, sf_dir))
    assert _count(plan, "Scan parquet") == 1


def test_rankings_use_partial_group_limit_not_a_global_sort(spark, sf_dir):
    for query in (catalog.most_frequent, catalog.least_frequent, catalog.preview_rows):
        plan = _optimized(query(spark, sf_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan, query.__name__
        assert "rangepartitioning" not in plan, query.__name__


def test_latest_score_is_an_aggregate_not_a_window(spark, sf_dir):
    plan = _optimized(catalog.score_latest(spark, sf_dir))
    assert "Window" not in plan
    assert "max_by" in plan


def test_boundary_sample_is_top_k(spark, sf_dir):
    plan = _optimized(catalog.boundary_sample(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_model_counts_scan_payments_once(spark, small_dir):
    counts = catalog.confusion_counts(spark, small_dir)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "payments.parquet" in line for line in plan.splitlines()) == 1
