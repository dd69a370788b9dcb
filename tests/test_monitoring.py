"""Running totals, overdue verdicts, the development copy and rejects, on small made-up rows."""

import hashlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paysift import catalog
from paysift.functions.running import percentile_buckets, running_totals
from paysift.plans.publishing import with_customer_key, write_development_copy
from paysift.streaming import alarms
from tests.compare import assert_same
from tests.test_hand_written_results import payments


def test_running_totals_with_ties_over_many_buckets(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 500).alias("x"), F.lit(1).alias("n"))
    found = running_totals(percentile_buckets(rows, ["g"], "x", 16), ["g"], "x", {"total": "n"}).collect()
    given = [(r.g, r.x) for r in rows.collect()]
    expected = {key: sum(g == key[0] and x <= key[1] for g, x in given) for key in set(given)}
    assert len(found) == 3000 and len({r.bucket for r in found}) == 16
    assert all(r.total == expected[r.g, r.x] for r in found)


def test_alarms_are_raised_and_withdrawn(spark, work_dir):
    start, schema = datetime(2022, 5, 1), "tx_id long, event string, event_time timestamp"
    source, sink, progress = (f"{work_dir}/{name}" for name in ("in", "out", "progress"))

    def deliver(*messages):
        given = [(i, event, start + timedelta(seconds=second)) for i, event, second in messages]
        spark.createDataFrame(given, schema).write.mode("append").parquet(source)
        files = spark.read.parquet(source)
        alarms.start_overdue_verdicts(spark, source, files.schema, sink, progress).awaitTermination()
        return {r.tx_id: r.delay_seconds for r in alarms.read_overdue_verdicts(spark, sink).collect()}

    assert deliver((1, "received", 0), (2, "received", 0), (3, "received", 0), (3, "verdict", 1)) == {1: None, 2: None}
    assert deliver((1, "verdict", 0.5), (2, "verdict", 4), (4, "verdict", 9)) == {2: 4.0}


def test_development_copy_hides_customers(spark, small_dir, work_dir):
    cleaned = catalog.clean_transactions(spark, small_dir)
    given = spark.read.parquet(f"{small_dir}/payments.parquet")
    copies = [write_development_copy(given, f"{work_dir}/{n}", secret) for n, secret in enumerate(["made up", "made up", "other"])]
    assert "customer_id" not in copies[0].columns and copies[0].count() == cleaned.count()

    def sizes(rows, key):
        return sorted(r["count"] for r in rows.groupBy(key).count().collect())

    keys = [{r[0] for r in copy.select("customer_key").distinct().collect()} for copy in copies]
    assert sizes(copies[0], "customer_key") == sizes(cleaned, "customer_id")
    assert keys[0] == keys[1] and not keys[0] & keys[2] and None not in keys[0]
    with pytest.raises(ValueError):
        write_development_copy(given, f"{work_dir}/none", "")


def test_plans_do_not_show_the_key(spark, small_dir):
    """The secret is made up for the test."""
    rows = with_customer_key(spark.read.parquet(f"{small_dir}/payments.parquet"), "made up")
    assert rows.first()["customer_key"]
    key = hashlib.sha256(b"made up").digest()
    plans = rows._jdf.queryExecution().toString().lower().replace(" ", "")
    assert "aes" in plans
    assert not any(part in plans for part in ("madeup", key.hex(), key[:4].hex(), str(list(key[:3]))[1:-1].replace(" ", "")))


def test_overdue_verdicts_of_all_messages(spark, small_dir, work_dir):
    events = spark.read.parquet(f"{small_dir}/payment_events.parquet")
    events.repartition(3).write.parquet(f"{work_dir}/in")
    alarms.start_overdue_verdicts(spark, f"{work_dir}/in", events.schema, f"{work_dir}/out", f"{work_dir}/progress").awaitTermination()
    assert_same(alarms.read_overdue_verdicts(spark, f"{work_dir}/out"), alarms.OVERDUE_VERDICTS_SQL, small_dir)
