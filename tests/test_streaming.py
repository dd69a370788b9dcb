"""Streaming jobs on small hand-made inputs, stopped and restarted from their checkpoints."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from paysift.streaming import jobs as streams

# Made-up batch lines for the test.
LINE_A = "1,2024-01-01 10:00:00,5,7,10.50,36000,0,0,0\n"
LINE_B = "2,2024-01-01 10:00:30,6,7,3.00,36030,0,1,2\n"
LINE_BAD = "3,2024-01-01 10:01:00,-1,7,3.00,36060,0,0,0\n"

SCHEMA = (
    "tx_id bigint, tx_datetime timestamp, customer_id int, terminal_id int, tx_amount float, "
    "tx_time_in_seconds int, tx_time_in_days int, tx_is_fraud tinyint, tx_fraud_scenario tinyint, source_file string"
)


def test_clean_files_stream_survives_a_restart(spark, work_dir):
    root = Path(work_dir)
    watch = root / "in"
    watch.mkdir()
    out, counts, ckpt = str(root / "out"), str(root / "counts"), str(root / "ckpt")
    (watch / "2024-01-01.txt").write_text("#h|x\n" + LINE_A + LINE_A + LINE_BAD)
    streams.start_clean_files(spark, str(watch), out, counts, ckpt).awaitTermination()
    (watch / "2024-01-31.txt").write_text("#h|x\n" + LINE_A + LINE_B)
    streams.start_clean_files(spark, str(watch), out, counts, ckpt).awaitTermination()
    rows = sorted((r.source_file, r.tx_id) for r in streams.read_cleaned_files(spark, out).collect())
    assert rows == [("2024-01-01.txt", 1), ("2024-01-31.txt", 1), ("2024-01-31.txt", 2)]
    stage = {(r.source_file, r.stage_no): (r.rows_before, r.rows_after) for r in spark.read.parquet(counts).collect()}
    assert stage[("2024-01-01.txt", 1)] == (3, 2)
    assert stage[("2024-01-01.txt", 2)] == (2, 1)
    assert stage[("2024-01-31.txt", 3)] == (2, 2)


def _rows(n_from: int, n_to: int):
    return [
        (i, datetime(2024, 1, 1, 10, i % 3, 0), i, 7, 1.5, 0, 0, i % 2, 0, "a.txt") for i in range(n_from, n_to)
    ]


def test_dedupe_and_rates_streams_across_a_restart(spark, work_dir):
    root = Path(work_dir)
    src = str(root / "in")
    first = _rows(0, 6)
    second = _rows(3, 9)
    schema = spark.createDataFrame(first, SCHEMA).schema
    spark.createDataFrame(first, SCHEMA).write.mode("append").parquet(src)
    streams.start_dedupe(spark, src, schema, str(root / "dedupe"), str(root / "ck1")).awaitTermination()
    streams.start_minute_rates(spark, src, schema, str(root / "rates"), str(root / "ck2")).awaitTermination()
    # Rows 3-5 arrive again after the restart: the dedupe must drop them, the rates must count them.
    spark.createDataFrame(second, SCHEMA).write.mode("append").parquet(src)
    streams.start_dedupe(spark, src, schema, str(root / "dedupe"), str(root / "ck1")).awaitTermination()
    streams.start_minute_rates(spark, src, schema, str(root / "rates"), str(root / "ck2")).awaitTermination()
    ids = sorted(r.tx_id for r in spark.read.parquet(str(root / "dedupe")).collect())
    assert ids == list(range(9))
    rates = {r.window_start.minute: r.transactions for r in streams.read_minute_rates(spark, str(root / "rates")).collect()}
    assert sum(rates.values()) == 12
    assert rates == {0: 4, 1: 4, 2: 4}


def test_dedupe_keeps_late_payments(spark, work_dir):
    root = Path(work_dir)
    src = str(root / "in")
    rows = _rows(0, 4)
    schema = spark.createDataFrame(rows, SCHEMA).schema
    for part in (rows[2:], rows[:3]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    streams.start_dedupe(spark, src, schema, str(root / "out"), str(root / "ck")).awaitTermination()
    assert sorted(r.tx_id for r in spark.read.parquet(str(root / "out")).collect()) == [0, 1, 2, 3]


def test_small_files_share_a_micro_batch_and_state_lies_on_disk(spark, work_dir):
    root, provider = Path(work_dir), "spark.sql.streaming.stateStore.providerClass"
    src, before = str(root / "in"), spark.conf.get(provider)
    rows = spark.createDataFrame(_rows(0, 6), SCHEMA)
    rows.repartition(3).write.parquet(src)
    for name, start in (("dedupe", streams.start_dedupe), ("rates", streams.start_minute_rates)):
        start(spark, src, rows.schema, str(root / name), str(root / f"{name}-ck"), bytes_per_batch=10**6).awaitTermination()
        first, *others = [path for path in (root / f"{name}-ck" / "offsets").iterdir() if path.name.isdigit()]
        assert not others and "RocksDBStateStoreProvider" in first.read_text()
    assert spark.read.parquet(str(root / "dedupe")).count() == 6
    assert spark.conf.get(provider) == before
