"""Approximate summaries within their error bounds, and components against union-find."""

from __future__ import annotations

import math

from paysift import catalog
from paysift.operators import graph
from tests.compare import duck_rows

CLEANED = """
SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
       tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
FROM payments WHERE customer_id >= 0 AND tx_amount > 0
"""


def test_amount_quantiles_within_rank_error(spark, sf_dir):
    got = {r.source_file: r for r in catalog.approx_amount_quantiles(spark, sf_dir).collect()}
    _, rows = duck_rows(f"SELECT source_file, tx_amount FROM ({CLEANED}) WHERE NOT isnan(tx_amount)", sf_dir)
    by_file: dict[str, list[float]] = {}
    for f, a in rows:
        by_file.setdefault(f, []).append(a)
    assert set(got) == set(by_file)
    for f, values in by_file.items():
        values.sort()
        n = len(values)
        for name, p in [("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
            v = getattr(got[f], name)
            lo = next(i for i, x in enumerate(values) if x == v) + 1
            hi = max(i for i, x in enumerate(values) if x == v) + 1
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (f, name, v)


def test_distinct_counts_within_five_percent(spark, odd_dir):
    got = {r.source_file: r for r in catalog.approx_distinct_counts(spark, odd_dir).collect()}
    _, rows = duck_rows(
        "SELECT source_file, count(DISTINCT tx_id), count(DISTINCT customer_id), count(DISTINCT terminal_id) "
        "FROM payments GROUP BY 1",
        odd_dir,
    )
    for f, ids, customers, terminals in rows:
        for approx, exact in [(got[f].tx_ids, ids), (got[f].customers, customers), (got[f].terminals, terminals)]:
            assert abs(approx - exact) <= 0.05 * exact


def test_top_terminals_bounds(spark, sf_dir):
    got = {r.terminal_id: r.transactions for r in catalog.approx_top_terminals(spark, sf_dir).collect()}
    _, rows = duck_rows(
        f"SELECT terminal_id, count(*) FROM ({CLEANED}) WHERE terminal_id IS NOT NULL GROUP BY 1", sf_dir
    )
    _, total = duck_rows(f"SELECT count(*) FROM ({CLEANED})", sf_dir)
    n = total[0][0]
    exact = dict(rows)
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * n


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, t in edges:
        a, b = find(("c", c)), find(("t", t))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for c, t in edges:
        for v in (("c", c), ("t", t)):
            groups.setdefault(find(v), set()).add(v)
    out = {}
    for members in groups.values():
        customers = sorted(v[1] for v in members if v[0] == "c")
        terminals = [v for v in members if v[0] == "t"]
        for c in customers:
            out[c] = (customers[0], len(customers), len(terminals))
    return out


def test_components_match_union_find(spark, sf_dir):
    got = {
        r.customer_id: (r.component_id, r.component_customers, r.component_terminals)
        for r in catalog.customer_terminal_components(spark, sf_dir).collect()
    }
    _, edges = duck_rows(
        f"SELECT DISTINCT customer_id, terminal_id FROM ({CLEANED}) "
        "WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL",
        sf_dir,
    )
    assert got == _union_find_components(edges)


def test_components_on_a_chain(spark):
    # A path c1-t1-c2-t2-...: labels must travel the whole chain, plus a separate pair.
    chain = [(i, i) for i in range(1, 40)] + [(i + 1, i) for i in range(1, 39)] + [(100, 500)]
    edges = spark.createDataFrame(chain, "customer_id int, terminal_id int")
    customers, terminals = graph.customer_components(edges)
    labels = dict(customers.collect())
    assert all(labels[i] == 1 for i in range(1, 40))
    assert labels[100] == 100
    assert dict(terminals.collect())[500] == 100
