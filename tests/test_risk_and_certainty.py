"""Terminal risk, metric intervals and stored sketches against plain computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift import catalog
from paysift.operators import risk
from paysift.operators.intervals import metric_intervals
from paysift.operators.risk import terminal_risk
from paysift.plans.batch_sketches import period_summaries, store_sketches
from tests.test_hand_written_results import payments


def solved(rows):
    """Risks by solving all equations at once; `rows` are (customer, terminal, fraud)."""
    customers, terminals = (sorted({row[i] for row in rows}) for i in (0, 1))
    counts = np.zeros((len(customers), len(terminals)))
    fraud = np.zeros(len(terminals))
    for customer, terminal, label in rows:
        counts[customers.index(customer), terminals.index(terminal)] += 1
        fraud[terminals.index(terminal)] += label == 1
    by_customer, by_terminal = counts / counts.sum(axis=1, keepdims=True), counts / counts.sum(axis=0)
    rate = fraud / counts.sum(axis=0)
    solution = np.linalg.solve(np.eye(len(terminals)) - by_terminal.T @ by_customer / 2, rate / 2)
    return {t: (counts[:, k].sum(), rate[k], solution[k]) for k, t in enumerate(terminals)}


def test_risk_solves_the_equations(spark, small_dir, odd_dir):
    chain = [(c, t, 0) for c in range(12) for t in (c, c + 1)] + [(0, 0, 1), (99, 99, 0), (99, 98, None), (50, 60, 1)]
    made_up = spark.createDataFrame(chain, "customer_id int, terminal_id int, tx_is_fraud int")
    for cleaned in (made_up, made_up.where("tx_is_fraud = 0"), catalog.clean_transactions(spark, small_dir), catalog.clean_transactions(spark, odd_dir)):
        rows = cleaned.where("terminal_id is not null").select("customer_id", "terminal_id", "tx_is_fraud").collect()
        truth, found = solved(rows), {r.terminal_id: tuple(r)[1:] for r in terminal_risk(cleaned).collect()}
        assert truth.keys() == found.keys()
        for terminal, (count, rate, risk) in truth.items():
            assert found[terminal][:2] == (count, pytest.approx(rate))
            assert found[terminal][2] == (pytest.approx(risk, rel=1e-4) if risk > 1e-12 else 0)


def test_risk_takes_few_rounds(spark, small_dir, monkeypatch):
    rounds, spread = [], risk._spread
    monkeypatch.setattr(risk, "_spread", lambda *given: rounds.append(1) or spread(*given))
    assert terminal_risk(catalog.clean_transactions(spark, small_dir)).count() and len(rounds) <= 12


def test_undefined_measures_are_null(spark):
    given = payments(spark, (1, 1, 5.0, 0, 1), (2, 1, 6.0, 0, 2))
    scores = spark.createDataFrame([(i, "2021-03-01.txt", "m", 0.1, None) for i in (1, 2)], "tx_id long, source_file string, model string, score double, scored_at timestamp")
    found = {r.measure: tuple(r)[2:] for r in metric_intervals(given, scores.withColumn("scored_at", F.current_timestamp())).collect()}
    assert found == {**dict.fromkeys(("f0.5", "f1", "f2"), (None, None, None)), "missed_loss": (0.0, 0.0, 0.0)}


def check_periods(cleaned, found):
    files = defaultdict(list)
    for row in cleaned.select("source_file", "customer_id", "terminal_id", "tx_amount").collect():
        files[row[0]].append(row[1:])
    names = sorted(files)
    assert {(r.first_file, r.last_file) for r in found} == {(a, b) for a in names for b in names if a <= b}
    for r in found:
        rows = [row for name in names if r.first_file <= name <= r.last_file for row in files[name]]
        amounts = np.sort([a for _, _, a in rows if a == a])
        assert r.transactions == len(rows)
        assert r.customers == pytest.approx(len({c for c, _, _ in rows}), rel=0.05)
        assert r.terminals == pytest.approx(len({t for _, t, _ in rows} - {None}), rel=0.05)
        for share, value in ((0.5, r.amount_p50), (0.99, r.amount_p99)):
            if not len(amounts):
                assert value is None
                continue
            first, last = np.searchsorted(amounts, value, "left") + 1, np.searchsorted(amounts, value, "right")
            wanted, error = np.ceil(share * len(amounts)), 0.01 * len(amounts)
            assert value in amounts and first - error <= wanted <= last + error


def test_every_period_from_stored_sketches(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        check_periods(catalog.clean_transactions(spark, folder), catalog.stored_batch_sketches(spark, folder).collect())


def test_a_replaced_file_renews_only_its_summary(spark, small_dir, work_dir):
    cleaned = catalog.clean_transactions(spark, small_dir)
    first, second = sorted(r[0] for r in cleaned.select("source_file").distinct().collect())[:2]
    both = cleaned.where(F.col("source_file").isin(first, second))
    store_sketches(both, f"{work_dir}/sketches")
    kept = [path for path in spark.read.parquet(f"{work_dir}/sketches").inputFiles() if first in path]
    odd = both.where((F.col("source_file") == second) & (F.col("tx_id") % 2 == 1)).withColumn("tx_amount", F.lit(float("nan")).cast("float")).withColumn("terminal_id", F.lit(None).cast("int"))
    store_sketches(odd, f"{work_dir}/sketches")
    assert kept and set(kept) < set(spark.read.parquet(f"{work_dir}/sketches").inputFiles())
    check_periods(both.where(F.col("source_file") == first).unionByName(odd), period_summaries(spark, f"{work_dir}/sketches").collect())
