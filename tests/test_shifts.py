"""Changes of a terminal's fraud rate against a search through all ways to cut its days."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from math import log

import numpy as np
import pytest

from paysift import catalog
from paysift.operators.shifts import best_cuts, fraud_rate_shifts


def searched(rows, fraud):
    """The cheapest of all sets of cuts; then the smallest, then the earliest."""

    def cost(a, b):
        n, f = sum(rows[a:b]), sum(fraud[a:b])
        return -sum(x * log(x / n) for x in (f, n - f) if x)

    days, found = len(rows), []
    for size in range(days):
        for cuts in combinations(range(1, days), size):
            edges = [0, *cuts, days]
            found.append((sum(map(cost, edges, edges[1:])) + 2 * size * log(sum(rows)), size, cuts))
    least = min(found)[0]
    return list(min((size, cuts) for total, size, cuts in found if total <= least + 1e-6)[1])


def test_cuts_are_the_cheapest():
    rng, several = np.random.default_rng(2), 0
    for _ in range(150):
        days = int(rng.integers(1, 10))
        rows = rng.integers(1, 40, days)
        fraud = rng.binomial(rows, np.where(np.arange(days) // 3 % 2, 0.9, 0.02))
        cuts = best_cuts(rows, fraud)
        assert cuts == searched(rows.tolist(), fraud.tolist())
        several += len(cuts) > 1
    assert several > 10


def test_a_compromise_is_found(spark):
    """Terminal 1 has only fraud from 10 to 14 June; the others never change."""
    start = datetime(2021, 6, 1, 23, 59, 59)
    rows = [(1, start + timedelta(days=d), int(9 <= d < 14)) for d in range(30) for _ in range(5)]
    rows += [(2, start, 0), (3, start, 1), (None, start, 1), (1, None, 1), (1, start, None), (4, start, 1), (4, start, 0)]
    found = fraud_rate_shifts(spark.createDataFrame(rows, "terminal_id int, tx_datetime timestamp, tx_is_fraud int"))
    assert sorted(map(tuple, found.collect())) == [(1, date(2021, 6, 10), 0.0, 1.0), (1, date(2021, 6, 15), 1.0, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rates_match_the_rows(spark, data_root, folder):
    cleaned = catalog.clean_transactions(spark, f"{data_root}/{folder}")
    found, rows = defaultdict(list), defaultdict(list)
    for r in catalog.fraud_rate_shifts(spark, f"{data_root}/{folder}").collect():
        found[r.terminal_id].append(tuple(r)[1:])
    for r in cleaned.select("terminal_id", "tx_datetime", "tx_is_fraud").dropna().collect():
        rows[r.terminal_id].append((r.tx_datetime.date(), r.tx_is_fraud))
    assert found.keys() <= rows.keys()
    for terminal, shifts in found.items():
        shifts.sort()
        days = [date.min, *(day for day, _, _ in shifts), date.max]
        rates = [np.mean([fraud == 1 for day, fraud in rows[terminal] if a <= day < b]) for a, b in zip(days, days[1:])]
        assert [before for _, before, _ in shifts] == pytest.approx(rates[:-1])
        assert [after for _, _, after in shifts] == pytest.approx(rates[1:])
