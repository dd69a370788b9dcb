import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import hard_negatives
from paysift.llm.hard_negatives import SEGMENTS, relabelled_hard_negatives, summaries

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, is_anchor, positives=5, negatives=5):
    """Every anchor compared with every row."""
    vectors = {i: (label, np.floor(np.array(v, float) * 256).astype(np.int64)) for i, label, v in rows}
    out = set()
    for anchor, (label, own) in vectors.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(v @ own), i) for i, (_, v) in vectors.items() if i != anchor)
        for best, positive in [(-s, i) for s, i in scored if vectors[i][0] == label][:positives]:
            near = [(-s, i) for s, i in scored if vectors[i][0] != label and 80 * best <= -100 * s <= 100 * best]
            out |= {(anchor, positive, rank, i, best, s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return out


def usable(rows):
    return [r for r in rows if None not in r and r[2] and None not in r[2] and np.isfinite(r[2]).all()]


def test_query_matches_brute_force(spark, data_root):
    for name in ("sf0.1", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
        rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, v) for i, label, v in usable(rows)]
        found = relabelled_hard_negatives(spark, f"{data_root}/{name}").collect()
        truth = expected(rows, lambda i: i % 100 == 0)
        assert {tuple(r) for r in found} == truth and len(found) == len(truth) > 0


@pytest.mark.parametrize("width", [1, 5, 48])
def test_clusters_ties_and_many_blocks(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((6, width))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.standard_normal(width) * (i % 4) / 8).tolist()) for i in range(700)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 60).collect()
    rows = [(i, label, np.float32(v)) for i, label, v in rows]
    assert {tuple(r) for r in found} == expected(rows, lambda i: i < 60)


def test_odd_rows(spark):
    inf, good = float("inf"), [1.0, 0.5]
    rows = [(0, 1, good), (1, 1, good), (2, 2, good), (2, 2, good), (2, 3, [9.0, 9.0]), (3, None, good), (4, 2, None), (5, 2, [inf, 1.0])]
    rows += [(6, 2, [1.0, None]), (7, 2, [1.0]), (8, 2, [float("nan"), 1.0]), (9, 2, [5000.0, 1.0]), (None, 2, good), (10, 2, [])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("block", F.lit("own column"))
    everything = hard_negatives.hard_negatives(table, F.lit(True)).collect()
    score = 256**2 + 128**2
    assert sorted(map(tuple, everything)) == [(0, 1, 1, 2, score, score), (1, 0, 1, 2, score, score)]
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_hold_on_every_level():
    one, other = np.random.default_rng(4).standard_normal((2, 300, 64)) + 0.3
    spreads = []
    for length in SEGMENTS:
        (means, deviations), (own_means, own_deviations) = summaries(one, length), summaries(other, length)
        middle, spread = (means * own_means).sum(axis=1), (deviations * own_deviations).sum(axis=1)
        assert (np.abs((one * other).sum(axis=1) - middle) <= spread + 1e-9).all()
        spreads.append(spread.mean())
    assert spreads == sorted(spreads, reverse=True)
