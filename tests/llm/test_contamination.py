import hashlib
import re

from paysift.llm.contamination import (
    AUTOMATON_WORDS,
    document_contamination,
    drop_contaminated,
    find_passages,
    passage_spans,
)
from paysift.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(documents, benchmark):
    """Every window tried at every word."""
    out = {}
    patterns = [
        (item, items[i : i + 13])
        for item, text in benchmark
        if (items := words(text))
        for i in range(max(1, len(items) - 12))
    ]
    heads = {}
    for item, window in patterns:
        heads.setdefault(window[0], []).append((item, window))
    for key, text in documents:
        own, hit, found = words(text), set(), set()
        for i, word in enumerate(own):
            for item, window in heads.get(word, []):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[key] = (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))
    return out


def found(spark, folder):
    rows = document_contamination(spark, folder).collect()
    return {r[0]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in rows}


def test_matches_brute_force(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        tables = [
            [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
            for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
        ]
        result = found(spark, folder)
        assert result == expected(*tables)
        assert any(row[4] for row in result.values())


ITEM = "What is the, name of a THING that I've seen over there by day two?"
ROWS = [
    (1, "x " + ITEM.upper() + " y"),
    (2, None),
    (3, ""),
    (4, "short one"),
    (4, "short one"),
    (5, "the thing"),
    (6, "É short ONE. " + "z " * 5000),
]


def test_small_tables_and_several_automata(spark, monkeypatch):
    benchmark = [("a", ITEM), ("b", "Short one"), ("b", "short one"), (None, "the thing"), ("c", None), ("d", "!")]
    documents = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, items string")
    items = spark.createDataFrame(benchmark, "item_id string, text string")
    once = sorted(map(str, find_passages(documents, items).collect()))
    assert [r["items"] for r in find_passages(documents, items).collect()] == [["a"], [], [], ["b"], ["b"], [], ["b"]]
    kept = drop_contaminated(documents, items)
    assert sorted(r[0] for r in kept.collect()) == [2, 3, 6] and kept.columns == documents.columns
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", 6)
    assert sorted(map(str, find_passages(documents, items).collect())) == once
    assert AUTOMATON_WORDS > 6
    assert find_passages(documents, items.limit(0)).where("size(ranges) > 0").count() == 0


def test_spans_lie_in_the_original_text():
    text = "É short ONE. z"
    assert [text[a:b] for a, b in passage_spans(text, [(1, 2), (0, 0)])] == ["short ONE", "É"]


def test_items_that_share_passages():
    """Made-up items: two hold the same 14 words, the third only 13 of them."""
    passages, common = contamination.Passages(), " ".join(f"w{i}" for i in range(14))
    for item, text in (("a", f"one {common}"), ("b", f"{common} two"), ("c", common[3:]), (None, common), ("a", common)):
        passages.add(item, text)
    assert passages.scan(f"x {common}!") == (15, [(1, 13), (2, 14)], {"a", "b", "c"})
    assert passages.scan(common[:-4]) == (13, [(0, 12)], {"a", "b"})
    assert passages.scan(f"one {common[:-8]}") == (13, [(0, 12)], {"a"})


def test_memory_of_a_full_automaton():
    passages = contamination.Passages()
    for i in range(0, AUTOMATON_WORDS, 100):
        passages.add(str(i), " ".join(str(k * 7919 % 100_003) for k in range(i, i + 100)))
    assert passages.automaton.get_stats()["total_size"] < 300_000_000
