"""Results worked out by hand for small made-up payments."""

from datetime import datetime
from pathlib import Path

import pytest

from paysift.operators import activity, profile

PAYMENTS = (
    "tx_id long, tx_datetime timestamp, customer_id int, terminal_id int, tx_amount float, tx_time_in_seconds int, "
    "tx_time_in_days int, tx_is_fraud byte, tx_fraud_scenario byte, source_file string, line_no long"
)
BATCH = "2021-03-01.txt"


def payments(spark, *rows):
    """Rows of id, customer, amount, label and day of March 2021."""
    return spark.createDataFrame(
        [
            (i, datetime(2021, 3, day), customer, 7, amount, 0, 0, fraud, 0, BATCH, n)
            for n, (i, customer, amount, fraud, day) in enumerate(rows)
        ],
        PAYMENTS,
    )


def test_deviation_of_large_close_values(spark):
    rows = payments(spark, *[(1879794130 + k, 1, 5.0, 0, 2) for k in range(5)])
    found = {r.column_name: r for r in profile.profile_batch(rows).collect()}
    assert found["tx_id"].stddev == pytest.approx(2.5**0.5)
    assert found["tx_id"].mean == 1879794132
    assert found["tx_amount"].stddev == 0


def test_uniqueness_before_and_after(spark):
    rows = payments(spark, (1, 1, 5.0, 0, 2), (1, 1, 5.0, 0, 2), (2, -1, 5.0, 0, 2), (3, 1, 5.0, 0, 2), (3, 1, 6.0, 0, 2))
    found = {r.stage: tuple(r)[1:] for r in profile.key_uniqueness(rows).collect()}
    assert found == {"raw": (5, 3, 2, 0, False), "clean": (3, 2, 1, 0, False)}


def test_profile_before_and_after(spark):
    rows = payments(spark, (1, 1, 4.0, 0, 2), (1, 1, 4.0, 0, 2), (2, -1, 10.0, 0, 2), (3, 1, 8.0, 0, 2))
    found = {r.column_name: r for r in profile.before_after_profile(rows).collect()}["tx_amount"]
    assert (found.non_null_before, found.mean_before, found.max_before) == (4, 6.5, 10)
    assert (found.non_null_after, found.mean_after, found.max_after) == (2, 6, 8)


def test_late_rows_and_file_summary(spark):
    rows = payments(spark, (1, 1, 4.0, 0, 2), (2, 2, 6.0, 1, 30), (3, 2, 1.0, 0, 31))
    assert [r.tx_id for r in activity.late_rows(rows).collect()] == [3]
    summary = activity.file_summary(rows).first().asDict()
    assert summary[next(k for k in summary if k in ("rows", "transactions"))] == 3
