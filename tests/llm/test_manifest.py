import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paysift.llm import manifest
from paysift.llm.manifest import document_proofs, folded, prove_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fold_levels(leaves):
    """Digest above all leaves, and for each leaf the digests before and after its path."""
    nodes, members, beside = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    beside[leaf].append(("".join(nodes[run.start : own]), "".join(nodes[own + 1 : run.stop])))
        members = [sum((members[own] for own in run), []) for run in runs]
        nodes = [digest(*(nodes[own] for own in run)) for run in runs]
    return nodes[0], beside


def expected(rows):
    """Subroot, root and path of each (id, group, leaf), by plain recursion over sorted lists."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = {}
    for name in names:
        groups[name].sort(key=lambda row: (row[0], row[2]))
        built[name] = fold_levels([leaf for _, _, leaf in groups[name]])
    root, tops = fold_levels([built[name][0] for name in names])
    return [
        (*row, built[name][0], root, tuple(path + top))
        for name, top in zip(names, tops)
        for row, path in zip(groups[name], built[name][1])
    ]


def proofs(rows):
    return [
        (r["id"], r["lang"], r["leaf"], r["subroot"], r["root"], tuple((level["before"].hex(), level["after"].hex()) for level in r["proof"]))
        for r in rows.collect()
    ]


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"": 1, "é": 3, "z": 600, None: 70, "Z": 1}, {str(k): 1 for k in range(75)}])
def test_proofs_match_plain_lists(spark, sizes, monkeypatch):
    """Both ways of joining are tried: with few and with many nodes near the root."""
    monkeypatch.setattr(manifest, "MOST_BROADCAST", 20)
    rows = [(i // 2, name, digest(str(name), str(i // 3))) for name, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string").withColumn("node", F.lit("own column"))
    found = prove_rows(table, "leaf", "lang", "id")
    assert found.columns == ["id", "lang", "leaf", "node", "subroot", "root", "proof"]
    assert sorted(map(repr, proofs(found))) == sorted(map(repr, expected(rows) if rows else []))
    assert found.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_document_proofs(spark, sf_dir, odd_dir):
    def leaf(row, text):
        values = [None if v is None else str(v) for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)]
        return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for folder in (sf_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
        now = {}
        for row in rows:
            tampered = row["text"] and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0
            now[leaf(row, row["text"])] = leaf(row, row["text"].translate(upper) if tampered else row["text"])
        truth = set()
        for doc_id, _, own, subroot, root, path in expected([(r["doc_id"], r["lang"], leaf(r, r["text"])) for r in rows]):
            again = now[own]
            for before, after in path:
                again = digest(before, again, after)
            truth.add((doc_id, own, subroot, root, digest(*(b + a for b, a in path)), again, again == root))
        found = document_proofs(spark, folder).collect()
        assert len(found) == len(rows) and {tuple(r) for r in found} == truth
        assert 0 < sum(r["verified"] for r in found) < len(found)
