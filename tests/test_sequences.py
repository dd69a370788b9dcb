"""Card tests and bursts of payments on rows made up for the test; whole tables are compared with SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from paysift import catalog
from paysift.operators import sequences
from tests.compare import assert_same

COLUMNS = "tx_id long, tx_datetime timestamp, customer_id int, terminal_id int, tx_amount float, tx_is_fraud byte"
# Close to an edge between two spans of a customer's time, which are 8 days long.
EDGE = datetime(1970, 1, 1) + timedelta(days=8 * 2340)


def payments(spark, rows):
    """Rows of (id, hours after the edge, customer, amount)."""
    made = [(i, None if h is None else EDGE + timedelta(hours=h), c, 7, a, 0) for i, h, c, a in rows]
    return spark.createDataFrame(made, COLUMNS)


def test_only_small_payments_right_before_a_large_one_are_tests(spark):
    rows = [
        (1, -3, 1, 2.0), (2, -2, 1, 20.0), (2, -2, 1, 20.0), (3, 1, 1, 100.0),  # over the edge, one payment twice
        (4, 2, 1, 500.0),  # no test since the last large one
        (5, -9, 2, 1.0), (6, -8, 2, 1.0), (7, -7, 2, 50.0), (8, -6, 2, 1.0), (9, -5, 2, 300.0),  # broken by 50
        (10, 0, 3, 1.0), (11, 1, 3, 1.0), (12, 24, 3, 200.0), (13, 30, 3, 1.0), (14, 31, 3, 1.0), (15, 55, 3, 200.0),  # 14 alone is in time
        (16, 0, 4, 1.0), (17, 0, 4, 1.0), (18, 0, 4, 150.0), (19, None, 4, 1.0), (20, 1, 4, float("nan")),
    ]
    found = sequences.card_testing_runs(payments(spark, rows)).collect()
    assert sorted((r.customer_id, r.tx_id, r.tests, r.tested_amount) for r in found) == [(1, 3, 2, 22.0), (3, 12, 2, 2.0), (4, 18, 2, 2.0)]
    assert {r.tx_id: r.first_test for r in found}[3] == EDGE - timedelta(hours=3)


def test_bursts_end_after_more_than_the_idle_time(spark):
    rows = [(1, -1.5, 1, 1.0), (2, -0.5, 1, 2.0), (3, 0.5, 1, 3.0), (4, 1.51, 1, 4.0), (5, 0.5, 2, 5.0), (5, 0.5, 2, 5.0), (6, None, 2, 1.0)]
    found = sequences.payment_sessions(payments(spark, rows)).collect()
    at = [EDGE + timedelta(hours=h) for h in (-1.5, 0.5, 1.51)]
    assert sorted(map(tuple, found)) == [(1, at[0], at[1], 3, 6.0, 0), (1, at[2], at[2], 1, 4.0, 0), (2, at[1], at[1], 1, 5.0, 0)]


def test_empty_tables(spark):
    nothing = payments(spark, [(1, 0, 1, 1.0)]).limit(0)
    assert sequences.card_testing_runs(nothing).count() == sequences.payment_sessions(nothing).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_reports_match_sql(spark, data_root, folder):
    for report, sql in ((catalog.card_testing_runs, sequences.CARD_TESTS_SQL), (catalog.payment_sessions, sequences.PAYMENT_BURSTS_SQL)):
        assert_same(report(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")
