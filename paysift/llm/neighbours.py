"""Nearest vectors by multi-index hashing.

Learned rotations turn a vector into 256 signs. The code is split into 16 parts with an index
each: codes that differ from a query's in at most r places differ in at most r / 16 places in
some part, so looking up the near values of every part finds them all. What lies within the
radius is ranked by the inner product of the original vectors.

Vectors are dealt out in blocks. A task indexes each of its blocks once, and all queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.rows import table

BITS, PARTS = 256, 16
#: Vectors in a block.
VECTORS = 16_384
#: All changes to a part of a code, those of fewest bits first, and how many change at most 0, 1, 2... bits.
CHANGES = np.array(sorted(range(2**16), key=int.bit_count), np.uint16)
REACH = np.searchsorted(np.bitwise_count(CHANGES), np.arange(17), side="right")
#: Looking up a value takes as long as comparing with so many.
LOOK_UP = 8

FOUND = "query_id long, vec_id long, score double"


class Codes:
    """Signs of rotated vectors, and the radius in which nearest vectors lie."""

    def __init__(self, rotation: np.ndarray, longest: float, radius: int):
        self.rotation, self.longest, self.radius = rotation, longest, radius

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """One more component makes all vectors equally long, so angles order inner products."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def of(self, directions: np.ndarray) -> np.ndarray:
        """Codes as 16 numbers of 16 bits."""
        return np.packbits(directions @ self.rotation > 0, axis=1).view(np.uint16)


def query_directions(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries, np.zeros(len(queries))])


def learned_rotation(directions: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Rotations, found in turns with the signs, under which signs are close to the vectors."""
    rng, size, out = np.random.default_rng(9), directions.shape[1], []
    while sum(r.shape[1] for r in out) < BITS:
        rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(directions.T @ np.sign(directions @ rotation))
            rotation = left @ right
        out.append(rotation)
    return np.concatenate(out, axis=1)[:, :BITS]


def distances(codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Differing bits of every query's code and every code."""
    codes, queries = codes.view(np.uint64), queries.view(np.uint64)
    return sum(np.bitwise_count(q[:, None] ^ c).astype(np.int16) for q, c in zip(queries.T, codes.T))


def fit_codes(vectors: np.ndarray, longest: float, nearest: int) -> Codes:
    """Learn from sample vectors. The radius holds 99 of 100 nearest neighbours in the sample."""
    codes = Codes(np.zeros((vectors.shape[1] + 1, BITS)), longest, BITS)
    if len(vectors) < 2:
        return codes
    codes.rotation = learned_rotation(codes.directions(vectors))
    queries = vectors[:500]
    products = queries @ vectors.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1)[:, : min(nearest, len(vectors) - 1)]
    apart = distances(codes.of(codes.directions(vectors)), codes.of(query_directions(queries)))
    codes.radius = int(np.percentile(np.take_along_axis(apart, near, axis=1), 99))
    return codes


class MultiIndex:
    """For each part of the codes, its values and which vectors have them."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.parts = codes, []
        for part in codes.T:
            values, places = np.unique(part, return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=2**16))])
            self.parts.append((values, places, starts, np.argsort(part, kind="stable")))

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Whether each query's code and each vector's are at most `radius` apart."""
        found = np.zeros((len(queries), len(self.codes)), bool)
        for k, (values, places, starts, order) in enumerate(self.parts):
            near = radius // PARTS - (k > radius % PARTS)
            if near < 0:
                continue
            if REACH[near] * LOOK_UP < len(values):
                wanted = (queries[:, k, None] ^ CHANGES[: REACH[near]]).astype(np.int64)
                first, count = starts[wanted].ravel(), (starts[wanted + 1] - starts[wanted]).ravel()
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                found[np.repeat(np.arange(wanted.size) // wanted.shape[1], count), order[at]] = True
            else:
                found |= (np.bitwise_count(queries[:, k, None] ^ values) <= near)[:, places]
        one, other = np.nonzero(found)
        apart = np.bitwise_count(queries.view(np.uint64)[one] ^ self.codes.view(np.uint64)[other]).sum(axis=1)
        found[one, other] = apart <= radius
        return found


def ids_and_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.concatenate([part.flatten().to_numpy() for part in getattr(rows["embedding"], "chunks", [rows["embedding"]])])
    return rows["vec_id"].to_numpy(), vectors.reshape(len(rows), -1)


class Block:
    """Vectors with their index. Of rows with the same id, the one with the smallest vector counts."""

    def __init__(self, rows: pa.Table, codes: Codes):
        ids, vectors = ids_and_vectors(rows)
        order = np.lexsort([*vectors.T[::-1], ids])
        order = order[np.unique(ids[order], return_index=True)[1]]
        self.ids, self.vectors, self.codes = ids[order], vectors[order], codes
        self.index = MultiIndex(codes.of(codes.directions(self.vectors)))

    def nearest(self, queries: pa.RecordBatch, most: int) -> pa.RecordBatch:
        """The best of the vectors in each query's radius; of all, if too few are in it."""
        asked, wanted = ids_and_vectors(queries)
        probes, out = self.codes.of(query_directions(wanted)), []
        for i in range(0, len(asked), 64):
            other = self.ids != asked[i : i + 64, None]
            found = self.index.within(probes[i : i + 64], self.codes.radius) & other
            found[found.sum(axis=1) < most] = True
            for query, near in enumerate(found & other, i):
                places = np.flatnonzero(near)
                scores = (self.vectors[places] * wanted[query]).sum(axis=1)
                best = np.lexsort((self.ids[places], -scores))[:most]
                out.append((np.full(len(best), asked[query]), self.ids[places][best], scores[best]))
        return pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Parts of the batch with one block's vectors, or the queries to it."""
    if len(batch):
        blocks, asked = batch["block"].to_numpy(), batch["asked"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(blocks) != 0) | (asked[1:] != asked[:-1])) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
            yield blocks[a], asked[a], batch.slice(a, b - a)


def usable(vectors: Column, size: int | None = None) -> Column:
    """Not null or all zeros, without null or infinite components, and of the given size."""
    plain = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    right = vectors.isNotNull() & plain & F.exists(vectors, lambda x: x != 0)
    return F.coalesce(right if size is None else right & (F.size(vectors) == size), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = 20, most_samples: int = 10_000
) -> DataFrame:
    """Per query: its `nearest` vectors with another id by inner product, as `query_id`, `rank`
    from 1, `vec_id` and `score`; ties go to the smaller id.

    Both tables have `vec_id` and `embedding`. Vectors that are null, zero, not finite or not of
    the commonest size take no part. Codes are learned from about `most_samples` vectors.
    Rows with the same id count as one, that with the smallest vector.
    A query with too few vectors in its radius is compared with its whole block.
    """
    sizes = vectors.where(usable(F.col("embedding"))).groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = [
        rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            usable(F.col("embedding"), common["size"])
        )
        for rows in (vectors, queries)
    ]
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    counted = [rows.agg(F.count("*").alias("rows"), F.sqrt(F.max(square)).alias("longest")).first() for rows in chosen]
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1e6 < most_samples / counted[0]["rows"]
    sample = np.array([row[0] for row in chosen[0].where(drawn).select("embedding").collect()])
    codes = fit_codes(sample.reshape(-1, common["size"]), counted[0]["longest"], nearest)
    blocks = -(-counted[0]["rows"] // VECTORS)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = chosen[1].groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    dealt = chosen[0].select("vec_id", "embedding", own.alias("block"), F.lit(False).alias("asked")).unionByName(
        asked.select("vec_id", "embedding", every.alias("block"), F.lit(True).alias("asked"))
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows, block = None, [], None
        for batch in batches:
            for number, queries, part in runs(batch):
                if number != place:
                    place, rows, block = number, [], None
                if not queries:
                    rows.append(part)
                elif rows:
                    block = block or Block(pa.Table.from_batches(rows), codes)
                    yield block.nearest(part, nearest)

    found = dealt.repartition("block").sortWithinPartitions("block", "asked").mapInArrow(searched, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of those whose id is divisible by 20, among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
