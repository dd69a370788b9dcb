"""The store of all transactions, against SQL and hand-written rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysift import catalog
from paysift.plans import transaction_store as store
from tests.compare import assert_same, bag

COLUMNS = (
    "tx_id long, tx_datetime string, customer_id int, terminal_id int, tx_amount float, tx_time_in_seconds int, "
    "tx_time_in_days int, tx_is_fraud int, tx_fraud_scenario int, source_file string"
)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_store_holds_each_transaction_once(spark, data_root, name):
    assert_same(catalog.transaction_store(spark, f"{data_root}/{name}"), store.STORED_TRANSACTIONS_SQL, f"{data_root}/{name}")


def batch(spark, name, *rows):
    """Made-up payments: id, time, customer and amount."""
    full = [(i, time, customer, 5, amount, 1, 0, 0, None, name) for i, time, customer, amount in rows]
    return spark.createDataFrame(full, COLUMNS).withColumn("tx_datetime", F.col("tx_datetime").cast("timestamp"))


def contents(spark, folder, version=None):
    rows = store.read_store(spark, folder, version).select("tx_id", "tx_amount", "first_file", "last_file", "files")
    return bag(map(tuple, rows.collect()))


def test_versions_order_and_repeats(spark, work_dir):
    march, april = "2022-03-05 10:00:00", "2022-04-05 10:00:00"
    a = batch(spark, "a", (1, march, 7, 2.5), (1, march, 7, 2.5), (2, None, 7, float("nan")), (3, march, -1, 1.0), (4, march, 7, 0.0))
    b = batch(spark, "b", (1, march, 7, 2.5), (1, march, 7, 3.5), (5, april, 0, 1.0))
    c = batch(spark, "c", (6, april, 0, 1.0), (2, None, 7, float("nan")))
    one, other = f"{work_dir}/one", f"{work_dir}/other"
    for folder, order in ((one, (a, b, c, b)), (other, (c, b, a))):
        store.create_store(spark, folder)
        assert not contents(spark, folder)
        for rows in order:
            store.add_batches(rows, folder)
    after_a = bag([(1, 2.5, "a", "a", 1), (2, float("nan"), "a", "a", 1)])
    after_b = bag([(1, 2.5, "a", "b", 2), (2, float("nan"), "a", "a", 1), (1, 3.5, "b", "b", 1), (5, 1.0, "b", "b", 1)])
    after_c = after_b - bag([(2, float("nan"), "a", "a", 1)]) + bag([(2, float("nan"), "a", "c", 2), (6, 1.0, "c", "c", 1)])
    assert [contents(spark, one, version) for version in range(5)] == [bag([]), after_a, after_b, after_c, after_c]
    assert contents(spark, one) == contents(spark, other) == after_c
    renewed = {row.version: row.months for row in store.versions(spark, one).collect()}
    assert renewed[2] == ["2022-03-01", "2022-04-01"] and renewed[3] == ["2022-04-01", "none"]


def test_stopped_addition_changes_nothing(spark, work_dir, monkeypatch):
    folder, time = f"{work_dir}/store", "2022-03-05 10:00:00"
    store.create_store(spark, folder)
    store.add_batches(batch(spark, "a", (1, time, 7, 2.5)), folder)
    before = contents(spark, folder)
    with monkeypatch.context() as patched:
        # The rows are written, but no record of them.
        patched.setattr(store, "VERSIONS", "no type")
        patched.setattr(store, "versions", lambda spark, folder: spark.read.parquet(f"{folder}/versions"))
        with pytest.raises(Exception):
            store.add_batches(batch(spark, "b", (2, time, 7, 2.5)), folder)
    assert len(list(Path(folder).glob("rows-*"))) == 2 and contents(spark, folder) == before
    store.add_batches(batch(spark, "b", (2, time, 7, 2.5)), folder)
    assert sum(contents(spark, folder).values()) == 2


def test_rows_without_anything_to_store(spark, work_dir):
    store.create_store(spark, f"{work_dir}/store")
    store.add_batches(batch(spark, "a", (1, None, None, 1.0)), f"{work_dir}/store")
    assert store.versions(spark, f"{work_dir}/store").count() == 0
