"""The research copy against its definition."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paysift import catalog
from paysift.plans import anonymous_copy

NAMES = ["time_from", "time_to", "amount_from", "amount_to"]


def check(cleaned, copy, k):
    """Each group has k customers, no payment fits two groups, and no cut would leave k customers on both sides."""
    rows = cleaned.where("tx_datetime is not null").select(F.unix_micros("tx_datetime"), "tx_amount", "customer_id", "tx_is_fraud", "tx_fraud_scenario").collect()
    found = copy.select(*[F.unix_micros(n) for n in NAMES[:2]], *NAMES[2:], "tx_is_fraud", "tx_fraud_scenario").collect()

    def place(amount):
        return (amount != amount, 0 if amount != amount else amount)

    groups = Counter((r[0], r[1], place(r[2]), place(r[3])) for r in found)
    members = defaultdict(list)
    for row in rows:
        own = [box for box in groups if box[0] <= row[0] <= box[1] and box[2] <= place(row[1]) <= box[3]]
        assert len(own) == 1
        members[own[0]].append(row)
    assert {box: len(part) for box, part in members.items()} == dict(groups)
    assert Counter((r[4], r[5]) for r in found) == Counter((r[3], r[4]) for r in rows)
    for part in members.values():
        assert len({r[2] for r in part}) >= k
        for value in (lambda r: r[0], lambda r: place(r[1])):
            for cut in {value(r) for r in part}:
                sides = [{r[2] for r in part if (value(r) <= cut) == below} for below in (True, False)]
                assert min(map(len, sides)) < k


@pytest.mark.parametrize("small", [200_000, 300])
def test_copy_fits_its_definition(spark, small_dir, monkeypatch, small):
    """With and without cells that Spark cuts; one customer has a third of the payments."""
    monkeypatch.setattr(anonymous_copy, "SMALL", small)
    cleaned = catalog.clean_transactions(spark, small_dir).limit(1500).withColumn("customer_id", F.when(F.col("tx_id") % 3 == 0, 1).otherwise(F.col("customer_id")))
    odd = F.when(F.col("tx_id") % 5 == 0, float("nan")).when(F.col("tx_id") % 7 == 0, float("inf")).otherwise(F.col("tx_amount"))
    cleaned = cleaned.withColumn("tx_amount", odd.cast("float")).checkpoint()
    check(cleaned, anonymous_copy.k_anonymous(cleaned), 10)
    same = cleaned.withColumns({"tx_amount": F.lit(1.0).cast("float"), "tx_datetime": F.lit("2021-03-01").cast("timestamp")})
    assert anonymous_copy.k_anonymous(same).distinct().count() <= 12


def test_evenly_spread_payments_are_cut_in_two_passes(spark, monkeypatch):
    """Strips leave no cell so large that all its payments have to be read again for each further cut."""
    monkeypatch.setattr(anonymous_copy, "SMALL", 500)
    monkeypatch.setattr(anonymous_copy, "_allowed_cuts", None)
    # Made-up payments: 4,000 at different times, with unrelated amounts.
    cleaned = spark.range(4000).select(
        (F.col("id") % 97).cast("int").alias("customer_id"),
        F.timestamp_seconds(F.col("id") * 60).alias("tx_datetime"),
        (F.col("id") * 7919 % 4001 + 1).cast("float").alias("tx_amount"),
        F.lit(0).cast("tinyint").alias("tx_is_fraud"),
        F.lit(0).cast("tinyint").alias("tx_fraud_scenario"),
    )
    check(cleaned, anonymous_copy.k_anonymous(cleaned), 10)


def test_too_few_customers_give_no_rows(spark, small_dir, work_dir):
    payments = spark.read.parquet(f"{small_dir}/payments.parquet").withColumn("customer_id", F.col("tx_id").cast("int") % 9)
    assert anonymous_copy.write_anonymous_copy(payments, f"{work_dir}/none").count() == 0
    assert anonymous_copy.write_anonymous_copy(payments, f"{work_dir}/some", k=9).count() > 0
