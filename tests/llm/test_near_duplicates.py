import random
import re
from collections import defaultdict

import numpy as np

import corpus_pipeline
from paysift.llm import near_duplicates as module
from paysift.llm.near_duplicates import document_duplicates, keep_one_of_each, near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows):
    """All pairs that share a shingle, counted through an index of shingles."""
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    index = defaultdict(list)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        shared = defaultdict(int)
        for s in sets[i]:
            for j in index[s]:
                shared[j] += 1
            index[s].append(i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n) and top(i) != top(j):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def test_tables_match_brute_force(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        found = {r[0]: (r[1], r[2], r[3]) for r in document_duplicates(spark, folder).collect()}
        assert found == expected(rows)


def edited(words, share, rng):
    return [f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def test_chains_hubs_and_odd_rows(spark, monkeypatch):
    """Made-up texts: copies of copies, so that many links don't touch the smallest id."""
    rng, rows = random.Random(11), []
    for group in range(6):
        text = [f"g{group}x{i}" for i in range(300)]
        for k in range(60):
            rows.append(" ".join(edited(text, 0.025, rng)))
            if k % 7 == 0:
                text = edited(text, 0.03, rng)
    rows += [None, "", " \n", "One two", "one  TWO", "one two three four", "x " * 40_000, rows[0], rows[0].upper()]
    rng.shuffle(rows)
    numbered = list(enumerate(rows))
    documents = spark.createDataFrame([(*r, "x") for r in numbered], "doc_id long, text string, component string")
    truth = expected(numbered)
    for block in (module.BLOCK, 16):
        monkeypatch.setattr(module, "BLOCK", block)
        found = {r[0]: (r[1], r[2], r[3]) for r in near_duplicates(documents).collect()}
        assert found == truth
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r[0] for r in kept.collect()) == sorted(i for i, r in truth.items() if r[2])
    assert near_duplicates(documents.limit(0)).count() == 0


def test_estimate_is_close_to_the_similarity():
    signer = module.Signer()
    values = np.random.default_rng(2).integers(0, 2**64, 4000, dtype=np.uint64)
    for similarity in (0.2, 0.5, 0.8, 0.95):
        own = int(2000 * (1 - similarity) / (1 + similarity))
        one, other = (signer.planes(signer.minima(x)) for x in (values[:2000], values[own : 2000 + own]))
        differing = np.bitwise_or.reduce((one ^ other).view(np.uint64).reshape(module.BITS, -1), axis=0)
        assert abs(module.agreement(int(np.bitwise_count(differing).sum())) - similarity) < 0.12


def test_longer_shingles_ask_for_closer_copies(spark):
    """One word in 40 differs: a similarity of 0.82 by four words and 0.78 by five."""
    words = [f"w{i}" for i in range(400)]
    changed = [f"x{i}" if i % 40 == 20 else word for i, word in enumerate(words)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [near_duplicates(documents, shingle_words=n).where("kept").count() for n in (4, 5)] == [1, 2]
    assert corpus_pipeline.near_duplicates(spark, documents, "").count() == 2
