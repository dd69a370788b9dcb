"""Near-duplicate documents by b-bit MinHash.

A document is the set of its shingles, runs of a few words. Documents with equal sets form a class, and one
of each class goes on. Bands of its minima put it in buckets with likely neighbours; the low
bits of the minima, packed into bit planes, then give an estimate of the similarity that is
corrected for chance agreement. Only members with a likely neighbour get their texts back, and
their pairs are confirmed on the full sets until what can be connected is connected. No step
returns pairs: a bucket gives the ids of such members, then at most one link for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.functions.components import connected_components
from paysift.functions.shared import shared_folder
from paysift.llm.rows import table, texts_of
from paysift.llm.words import MULTIPLIER, SPACED, WordHasher, mixed, normalised, shingles

#: Minima of a signature and the low bits kept of each.
MINIMA, BITS = 256, 4
#: 28 bands of 5 minima miss a pair of similarity 0.8 with a chance of 0.000015.
BANDS, BAND_ROWS = 28, 5
#: Pairs estimated below this aren't confirmed: 4.5 deviations of the estimate under 0.8.
LEAST_ESTIMATE = 0.68
#: Members of a bucket in one block; two blocks are compared at once.
BLOCK = 512

WORDS = MINIMA // 64
SIGNATURE = "id long, n_shingles long, shingle_set binary, planes array<long>, bands array<long>"


class Signer:
    """MinHash signatures of shingle sets, alike in every process."""

    def __init__(self):
        rng = np.random.default_rng(7)
        self.factors = rng.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
        self.shifts = rng.integers(0, 2**32, MINIMA, dtype=np.uint32)

    def minima(self, found: np.ndarray) -> np.ndarray:
        short, least = (found >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 2**32 - 1, np.uint32)
        for i in range(0, len(short), 2048):
            np.minimum(least, (short[i : i + 2048, None] * self.factors + self.shifts).min(axis=0), out=least)
        return least

    def planes(self, minima: np.ndarray) -> np.ndarray:
        """The low bits of all minima: 4 words of first bits, 4 of second bits, and so on."""
        bits = (minima >> np.arange(BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
        return np.packbits(bits.astype(np.uint8), axis=1).reshape(-1).view(np.int64)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        rows = minima[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)
        for row in rows.T:
            keys = mixed(keys * np.uint64(MULTIPLIER) + row)
        return keys.view(np.int64)


def signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, a 128-bit hash of the set, bit planes and bands of each text; no words, no hash."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, signer = WordHasher(), Signer()
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = shingles(hasher.of(normalised(text, SPACED)), shingle_words)
                if len(found):
                    minima = signer.minima(found)
                    rows.append((len(found), xxhash.xxh3_128_digest(found), signer.planes(minima), signer.bands(minima)))
                else:
                    rows.append((0, None, None, None))
            sizes, sets, planes, bands = zip(*rows) if rows else ((), (), (), ())
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(planes, longs), pa.array(bands, longs)],
                ["id", "n_shingles", "shingle_set", "planes", "bands"],
            )

    return texts.mapInArrow(signed, SIGNATURE)


def agreement(differing: np.ndarray) -> np.ndarray:
    """Similarity from the number of differing minima, without those that agree by chance."""
    return (1 - differing / MINIMA - 2.0**-BITS) / (1 - 2.0**-BITS)


def likely_pairs(bucket: int, planes: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Places of members that are likely similar enough, the likeliest pairs first.

    A pair that shares several buckets belongs to the first of them.
    """
    planes, found = planes.view(np.uint64), [np.empty((3, 0))]
    for i in range(0, len(planes), 64):
        differing = (planes[i : i + 64, None] ^ planes[None, i:]).reshape(-1, len(planes) - i, BITS, WORDS)
        similar = agreement(np.bitwise_count(np.bitwise_or.reduce(differing, axis=2)).sum(axis=2))
        one, other = np.nonzero(np.triu(similar >= LEAST_ESTIMATE, 1))
        first = (bands[i + one] == bands[i + other]).argmax(axis=1)
        own = bands[i + one, first] == bucket
        found.append(np.stack([i + one, i + other, similar[one, other]])[:, own])
    pairs = np.concatenate(found, axis=1)
    return pairs[:2, np.argsort(-pairs[2], kind="stable")].astype(np.int64)


def links(ids: list[int], sets: list[np.ndarray], pairs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that share 80 of 100 shingles or more; none between members that are connected yet."""
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in pairs.T.tolist():
        if (a := top(i)) != (b := top(j)):
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                root[a] = b
                yield ids[i], ids[j]


def by_group(rows: DataFrame, work: Callable[[pa.Table], Iterator[tuple]], result: str) -> DataFrame:
    """Hand all rows of each `bucket`, `low` and `high` to `work` at once, and gather its tuples."""
    keys = ["bucket", "low", "high"]
    schema = to_arrow_schema(StructType.fromDDL(result))

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(table: pa.Table, edges: list[int]) -> pa.RecordBatch:
            out = [row for a, b in zip(edges, edges[1:]) for row in work(table.slice(a, b - a))]
            columns = zip(*out) if out else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([*waiting, batch])
            places = np.stack([table.column(key).to_numpy() for key in keys])
            edges = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1).tolist()]
            yield results(table, edges)
            waiting = table.slice(edges[-1]).to_batches()
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield results(table, [0, len(table)])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(worked, result)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def members_with_neighbours(group: pa.Table) -> Iterator[tuple]:
    """Keys and ids of a group's members that are likely similar enough to another."""
    bucket, low, high = (group.column(i)[0].as_py() for i in range(3))
    pairs = likely_pairs(bucket, matrix(group.column("planes")), matrix(group.column("bands")))
    ids = group.column("id").to_numpy()
    return ((bucket, low, high, i) for i in ids[np.unique(pairs)].tolist())


def confirmed_links(hasher: WordHasher, signer: Signer, shingle_words: int) -> Callable[[pa.Table], Iterator[tuple]]:
    """Links between a group's members by the full sets of their texts."""

    def confirmed(group: pa.Table) -> Iterator[tuple]:
        sets = [shingles(hasher.of(normalised(t, SPACED)), shingle_words) for t in group.column("text").to_pylist()]
        minima = [signer.minima(found) for found in sets]
        planes, bands = (np.stack([make(m) for m in minima]) for make in (signer.planes, signer.bands))
        return links(group.column("id").to_pylist(), sets, likely_pairs(group.column("bucket")[0].as_py(), planes, bands))

    return confirmed


def near_links(texts: DataFrame, signed: DataFrame, shingle_words: int) -> DataFrame:
    """Links `a`, `b` that connect all that similar pairs connect, for texts with different sets."""
    keyed = signed.select("id", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    own, blocks = F.pmod(F.xxhash64("id"), F.col("blocks")), F.ceil(F.col("size") / BLOCK)
    dealt = (
        keyed.join(shared, "bucket")
        .select("id", "bucket", blocks.alias("blocks"))
        .select("id", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id")
        .join(signed.select("id", "planes", "bands"), "id")
        .select("bucket", "low", "high", "id", "planes", "bands")
    )
    likely = by_group(dealt, members_with_neighbours, "bucket long, low long, high long, id long").checkpoint()
    return by_group(
        likely.join(texts, "id").select("bucket", "low", "high", "id", "text"),
        confirmed_links(WordHasher(), Signer(), shingle_words),
        "a long, b long",
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Per row: `id`, `n_shingles`, `component`, the smallest id it is linked with directly or
    through others, and `kept`, true for that smallest one.

    Ids are whole numbers. Rows with the same id count as one document. Null, empty and blank
    texts have no shingles and are linked with nothing; texts with fewer words than a shingle have one.
    """
    texts = texts_of(documents, id_column, text_column).withColumn("id", F.col("id").cast("long"))
    shared_folder(documents.sparkSession)
    signed = signatures(texts, shingle_words).checkpoint()
    classes = signed.where("shingle_set is not null").groupBy("shingle_set").agg(F.min("id").alias("class")).checkpoint()
    first = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    components = connected_components(near_links(texts, first, shingle_words))

    joined = classes.join(components.toDF("class", "component"), "class", "left").select(
        "shingle_set", F.coalesce("component", "class").alias("component")
    )
    return signed.select("id", "n_shingles", "shingle_set").join(joined, "shingle_set", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"), (F.coalesce("component", "id") == F.col("id")).alias("kept")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one to keep of each."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept"
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Documents without those that are near copies of one with a smaller id in their group."""
    copies = near_duplicates(documents, shingle_words=shingle_words).where("not kept").select(F.col("id").alias("doc_id")).distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
