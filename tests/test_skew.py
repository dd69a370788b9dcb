"""Hot keys: one terminal and one group of exact copies each hold a third of all rows."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

from pyspark.sql import functions as F

from paysift.operators import activity, audit, cleaning

SCHEMA = (
    "tx_id bigint, tx_datetime timestamp, customer_id int, terminal_id int, tx_amount float, "
    "tx_time_in_seconds int, tx_time_in_days int, tx_is_fraud tinyint, tx_fraud_scenario tinyint, "
    "source_file string, line_no bigint"
)
N = 30_000


def _skewed(spark):
    ids = spark.range(N).withColumn("k", F.col("id") % 3)
    # Made-up rows: a third are copies of one transaction, a third use terminal 0, a third are spread out.
    return ids.select(
        F.when(F.col("k") == 0, F.lit(N + 7)).otherwise(F.col("id")).cast("bigint").alias("tx_id"),
        F.lit(datetime(2024, 1, 1, 10, 0, 0)).alias("tx_datetime"),
        F.when(F.col("k") == 0, F.lit(1)).otherwise(F.col("id") % 97).cast("int").alias("customer_id"),
        F.when(F.col("k") == 2, F.col("id") % 50 + 1).otherwise(F.lit(0)).cast("int").alias("terminal_id"),
        F.lit(12.5).cast("float").alias("tx_amount"),
        F.lit(0).alias("tx_time_in_seconds"),
        F.lit(0).alias("tx_time_in_days"),
        F.lit(0).cast("tinyint").alias("tx_is_fraud"),
        F.lit(0).cast("tinyint").alias("tx_fraud_scenario"),
        F.lit("2024-01-01.txt").alias("source_file"),
        F.col("id").alias("line_no"),
    ).repartition(8)


def test_hot_copy_group_and_hot_terminal_are_exact(spark):
    rows = _skewed(spark)
    cleaned = cleaning.clean_transactions(rows)
    assert cleaned.count() == 1 + 2 * N // 3
    stages = {r.stage_no: r.rows_removed for r in audit.stage_audit(rows).collect()}
    assert stages == {1: N // 3 - 1, 2: 0, 3: 0}
    quarantine = audit.rejected_rows(rows)
    assert quarantine.count() == N // 3 - 1
    terminals = {r.terminal_id: r.transactions for r in activity.terminal_activity(cleaned).collect()}
    assert terminals[0] == 1 + N // 3
    assert sum(terminals.values()) == cleaned.count()


def test_hot_keys_are_pre_aggregated_before_the_shuffle(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        activity.terminal_activity(cleaning.clean_transactions(_skewed(spark))).explain()
    lines = out.getvalue().splitlines()
    hashed = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(hashed) == 3
    # Every hash shuffle (dedup, distinct customers per terminal, per terminal) reads a map-side aggregate.
    for i in hashed:
        assert "HashAggregate" in lines[i + 1], lines[i + 1]
