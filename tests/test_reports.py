"""Each report over the staged tables equals its expected-result SQL run by DuckDB."""

from __future__ import annotations

import pytest

from paysift import catalog


def test_file_summary_counts_over_parts_of_bounded_size(spark, small_dir):
    """Rows are dealt out anew before each is held once for every distinct count."""
    plan = catalog.file_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS" in plan[plan.index("Expand") :]
