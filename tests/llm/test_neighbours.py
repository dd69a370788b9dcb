import numpy as np

from paysift.llm import neighbours
from paysift.llm.neighbours import nearest_vectors, neighbours_of_every_twentieth

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, queries, nearest=20):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, v in queries:
        scores = (vectors * np.array(v, float)).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:nearest]
        out[i] = [(int(ids[k]), float(scores[k])) for k in order]
    return out


def result(found):
    out = {}
    for row in sorted(found.collect(), key=lambda row: (row["query_id"], row["rank"])):
        out.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


def recall(found, truth):
    assert found.keys() == truth.keys() and all(len(found[i]) == len(truth[i]) for i in truth)
    return np.mean([len(dict(found[i]).keys() & dict(truth[i]).keys()) / len(truth[i]) for i in truth])


def test_recall_against_brute_force(spark, data_root):
    for name in ("sf0.1", "odd"):
        rows = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding").collect()
        rows = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
        truth = expected(rows, [(i, v) for i, v in rows if i % 20 == 0])
        assert recall(result(neighbours_of_every_twentieth(spark, f"{data_root}/{name}")), truth) >= 0.95


def test_lengths_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS", 200)
    rng = np.random.default_rng(1)
    values = rng.standard_normal((1500, 12)) * rng.uniform(0.5, 3, (1500, 1))
    values[700:760] = values[0]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(values)]
    found = result(nearest_vectors(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:50], SCHEMA)))
    truth = expected(rows, rows[:50])
    assert recall(found, truth) >= 0.95
    assert [i for i, _ in found[0]] == [i for i, _ in truth[0]]


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (20, None), (40, [0.0, 0.0]), (60, [1.0, None]), (80, [inf, 1.0]), (100, [nan, 1.0]), (1, [1.0]), (2, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert result(nearest_vectors(vectors, vectors)) == {0: [(2, 2.0)], 2: [(0, 2.0)]}
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0
    assert nearest_vectors(vectors.where("vec_id = 0"), vectors.where("vec_id = 0")).count() == 0


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, 8)).astype(np.float32))]
    again = spark.createDataFrame(rows * 3 + [(5, [9.0] * 8)], SCHEMA)
    queries = spark.createDataFrame(rows[:3] * 4, SCHEMA)
    found = result(nearest_vectors(again, queries))
    assert all(len({i for i, _ in near}) == 20 for near in found.values())
    truth = expected([(i, min(v, [9.0] * 8) if i == 5 else v) for i, v in rows], rows[:3])
    assert recall(found, truth) >= 0.95


def test_index_finds_every_code_in_the_radius():
    codes = np.random.default_rng(6).integers(0, 2**16, (800, neighbours.PARTS)).astype(np.uint16)
    codes[400:] = codes[:400] ^ (1 << np.random.default_rng(7).integers(0, 16, (400, neighbours.PARTS))).astype(np.uint16)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 5, 16, 17, 30, 40, 110, 130, 256):
        assert (index.within(codes[:50], radius) == (neighbours.distances(codes, codes[:50]) <= radius)).all()
