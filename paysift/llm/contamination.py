"""Benchmark passages in documents, found by one Aho-Corasick automaton.

The automaton holds every window of 13 consecutive words of the benchmark's texts, each word as a number.
Each document is normalised like them and scanned once; matches are mapped back to places in its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.llm.rows import table, texts_of
from paysift.llm.words import ALPHANUMERIC, normalised

WINDOW = 13

#: Benchmark words in one automaton at most, which then takes about 250 MB; larger benchmarks take several scans.
AUTOMATON_WORDS = 400_000

#: What parts words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FOUND = "n_words long, ranges array<struct<first:int,last:int>>, items array<string>"


class Passages:
    """Benchmark items as numbers of their words. A worker builds the automaton of their windows once.

    Windows are runs of `size` words, or the whole item if it has fewer.
    """

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[str | None, np.ndarray]] = []

    def add(self, item: str | None, text: str | None) -> None:
        words = normalised(text, ALPHANUMERIC).split()
        if words:
            self.items.append((item, np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint32)))

    @cached_property
    def automaton(self):
        """Each window leads to its number of words and a place in `holders`, in one number."""
        import ahocorasick

        found = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.holders = [set() if item is None else {item} for item, _ in self.items]
        for own, (_, numbers) in enumerate(self.items):
            words, name = numbers.tolist(), self.holders[own]
            for i in range(max(1, len(words) - self.size + 1)):
                window = tuple(words[i : i + self.size])
                place = found.get(window, -1) // (self.size + 1)
                if place >= len(self.items):
                    self.holders[place] |= name
                elif place < 0 or not name <= self.holders[place]:
                    # The first item's set serves all its windows, so one that others share gets its own.
                    if place >= 0:
                        self.holders.append(self.holders[place] | name)
                    key = own if place < 0 else len(self.holders) - 1
                    found.add_word(window, key * (self.size + 1) + len(window))
        found.make_automaton()
        return found

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, ranges of words in found windows, and ids of the windows' items."""
        words = normalised(text, ALPHANUMERIC).split()
        if not words or not len(self.automaton):
            return len(words), [], set()
        hits = list(self.automaton.iter(tuple([self.numbers.get(word, 0) for word in words])))
        places = {place // (self.size + 1) for _, place in hits}
        ranges = [(last - place % (self.size + 1) + 1, last) for last, place in hits]
        return len(words), ranges, set().union(*(self.holders[place] for place in places))


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: `id`, `n_words`, `ranges` of words inside benchmark windows, and `items`.

    Words count from 0. `benchmark` has `item_id` and `text`; items without an id mark words but
    aren't listed, and items without words mark nothing. Null texts have no words. The benchmark
    goes to every executor in parts of about `AUTOMATON_WORDS` at most; the documents are scanned once
    for each part, which is once unless the benchmark is larger than that.
    """
    rows = texts_of(documents, id_column, text_column)
    id_type = rows.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    parts = max(1, -(-size // AUTOMATON_WORDS))
    rows = rows.withColumns({"n_words": F.lit(0).cast("long"), "ranges": F.expr("cast(array() as array<struct<first:int,last:int>>)"), "items": F.expr("cast(array() as array<string>)")})
    for part in range(parts):
        passages = Passages()
        for item, text in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toLocalIterator():
            passages.add(item, text)
        shared = documents.sparkSession.sparkContext.broadcast(passages)

        def scanned(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in batches:
                ids, texts, _, ranges, items = batch.columns
                rows = [passages.scan(text) for text in texts.to_pylist()]
                before = zip(ranges.to_pylist(), items.to_pylist()) if parts > 1 else (((), ()) for _ in rows)
                after = [
                    (n, joined([*new, *((r["first"], r["last"]) for r in old)]) if new or old else [], sorted({*names, *known}))
                    for (n, new, names), (old, known) in zip(rows, before)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        texts,
                        pa.array([n for n, _, _ in after], pa.int64()),
                        pa.array(
                            [[{"first": a, "last": b} for a, b in ranges] for _, ranges, _ in after],
                            pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])),
                        ),
                        pa.array([names for _, _, names in after], pa.list_(pa.string())),
                    ],
                    ["id", "text", "n_words", "ranges", "items"],
                )

        rows = rows.mapInArrow(scanned, f"id {id_type}, text string, {FOUND}")
        if part < parts - 1:
            shared_folder(documents.sparkSession)
            rows = rows.checkpoint()
    return rows


def hit_words() -> Column:
    return F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)


def is_contaminated(n_hit: str, n_words: str) -> Column:
    """Benchmark windows cover at least a twentieth of the words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def passage_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ranges of words begin and end in the original text, in characters."""
    data = normalised(text, ALPHANUMERIC)
    inside = np.concatenate(([0], np.frombuffer(data, np.uint8) != 0x20, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80)))
    return [(int(characters[edges[2 * a]]), int(characters[edges[2 * b + 1]])) for a, b in ranges]


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items it touches."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", is_contaminated("n_hit", "n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that hold too much of the benchmark."""
    found = find_passages(documents, benchmark).select("id", "n_words", hit_words().alias("n_hit"))
    bad = found.where(is_contaminated("n_hit", "n_words")).select(F.col("id").alias("doc_id")).distinct()
    return documents.join(bad, "doc_id", "left_anti").select(documents.columns)
