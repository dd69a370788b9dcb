"""Releasing fraud models, the published cleaning log, and delays of verdicts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from paysift.operators.audit import audit_chain_check
from paysift.plans.cleaning_log import LOG_SCHEMA, publish_cleaning_log
from paysift.streaming.verdicts import verdict_delays

SCORED = "score double, tx_is_fraud int, tx_amount float"


def test_cleaning_log_is_appended(spark, work_dir):
    raw = Path(work_dir) / "raw"
    raw.mkdir()
    # Made-up payments: a copy, a negative customer, a zero amount and two that stay.
    line = "{},2022-06-24 00:00:01,{},5,{},1,0,0,0\n"
    lines = [(1, 7, "10.5"), (1, 7, "10.50"), (2, -1, "3.0"), (3, 8, "0"), (4, 9, "1.0")]
    (raw / "2022-06-24.txt").write_text("#tx_id|...\n\n" + "".join(line.format(*x) for x in lines))
    (raw / "2022-07-24.txt").write_text("#tx_id|...\n")
    folders = [str(raw), *(f"{work_dir}/{name}" for name in ("out", "ledger", "log", "work"))]

    found = publish_cleaning_log(spark, *folders).orderBy("source_file", "stage_no").collect()
    assert [(r.rows_before, r.rows_after) for r in found] == [(5, 4), (4, 3), (3, 2), (0, 0), (0, 0), (0, 0)]
    assert found[0].text_bytes == (raw / "2022-06-24.txt").stat().st_size
    assert spark.read.parquet(f"{work_dir}/out/2022-06-24.parquet").count() == 2

    assert publish_cleaning_log(spark, *folders).count() == 0
    (raw / "2022-08-23.txt").write_text(line.format(5, 1, "2.0"))
    assert publish_cleaning_log(spark, *folders).count() == 3
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{work_dir}/log")
    assert log.count() == 9
    assert all(r.complete and r.chain_ok for r in audit_chain_check(log).collect())


def test_delays_count_from_arrival_to_readable(spark, work_dir):
    start = datetime(2022, 1, 1)
    for batch, seconds in ((0, 3), (1, 8)):
        arrived = [("a", start), ("a", start + timedelta(seconds=1))] if batch == 0 else [("b", start)]
        spark.createDataFrame(arrived, "line string, arrived_at timestamp").write.parquet(f"{work_dir}/verdicts/batch={batch}")
        written = spark.createDataFrame([(start + timedelta(seconds=seconds),)], "readable_at timestamp")
        written.write.parquet(f"{work_dir}/written/batch={batch}")
    found = {r.line: tuple(r)[1:] for r in verdict_delays(spark, work_dir, "line").collect()}
    assert found == {"a": (2, 2.5, 3.0), "b": (1, 8.0, 8.0)}
