"""Properties of the cleaning rules on generated rows."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysift.operators import audit, cleaning
from paysift.schema import BATCH_COLUMNS

SCHEMA = (
    "tx_id bigint, tx_datetime timestamp, customer_id int, terminal_id int, tx_amount float, "
    "tx_time_in_seconds int, tx_time_in_days int, tx_is_fraud tinyint, tx_fraud_scenario tinyint, source_file string"
)

row = st.tuples(
    st.integers(1, 4),
    st.sampled_from([None, datetime(2024, 1, 1, 10, 0, 0), datetime(2024, 1, 2, 0, 0, 0)]),
    st.sampled_from([None, -1, 0, 3]),
    st.sampled_from([None, 0, 7]),
    st.sampled_from([None, -1.0, 0.0, -0.0, 2.5, float("nan")]),
    st.just(1),
    st.just(0),
    st.sampled_from([None, 0, 1]),
    st.just(0),
    st.sampled_from(["a.txt", "b.txt"]),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _value(v):
    # -0.0 and 0.0 are the same amount.
    return 0.0 if isinstance(v, float) and v == 0 else v


def _bag(df):
    return sorted(repr(tuple(_value(v) for v in r)) for r in df.collect())


@SETTINGS
@given(st.lists(row, max_size=25))
def test_clean_is_idempotent_and_order_free(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = cleaning.clean_transactions(df)
    assert _bag(cleaning.clean_transactions(once)) == _bag(once)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    assert _bag(cleaning.clean_transactions(shuffled)) == _bag(once)


@SETTINGS
@given(st.lists(row, max_size=25))
def test_fused_audit_equals_stagewise_counts(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    fused = [(r.stage_no, r.rows_before, r.rows_after) for r in audit.stage_audit(df).orderBy("stage_no").collect()]
    timed = audit.timed_stage_audit(spark, df).orderBy("stage_no").collect()
    assert fused == [(r.stage_no, r.rows_before, r.rows_after) for r in timed]
    assert sum(r.rows_removed for r in timed) == len(rows) - cleaning.clean_transactions(df).count()


@SETTINGS
@given(st.lists(row, max_size=25))
def test_rejected_plus_kept_equals_input(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    rejected = audit.rejected_rows(df)
    kept = cleaning.clean_transactions(df)
    assert rejected.count() + kept.count() == len(rows)
    assert _bag(rejected.select(*BATCH_COLUMNS).unionByName(kept)) == _bag(df)
