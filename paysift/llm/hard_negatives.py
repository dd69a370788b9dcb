"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

A vector is split into segments, and each segment's mean and deviation are stored. For a segment of
two vectors, the product of the means plus or minus that of the deviations, times its length, bounds
the inner product. Sums of these bounds rule out most vectors by a few long segments, more by many
short ones, and only what is left is scored exactly. No result is lost.

Vectors are dealt out in blocks, once. The anchors, which are few, visit every block as a stream.
Anchors first look for their positives, then for the negatives that those scores allow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.llm.rows import table

#: Most vectors in a block.
BLOCK = 65_536
#: Lengths of segments, each a multiple of the next.
SEGMENTS = (16, 4)
#: Components are 1/256 in size. Below 4,096, sums of 8,192 products are exact in double precision.
STEPS, LARGEST = 256, 4096

ROWS = "block int, vec_id long, label int, steps array<int>, positives array<long>"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, both times the root of the segments' length."""
    segments = vectors.reshape(len(vectors), -1, length)
    return segments.mean(axis=2) * length**0.5, segments.std(axis=2) * length**0.5


class Block:
    """Vectors with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = [summaries(vectors, length) for length in SEGMENTS]

    def scores(self, anchor: np.ndarray, places: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Places and exact scores of the vectors that may matter, among those at `places`.

        `needed` says which may, from the least and the largest score that each can have.
        """
        for (means, deviations), length in zip(self.levels, SEGMENTS):
            mean, deviation = (part[0] for part in summaries(anchor[None], length))
            middle, spread = means[places] @ mean, deviations[places] @ deviation
            # Bounds are rounded outwards.
            spread += 1e-9 * (np.abs(middle) + spread) + 0.5
            places = places[needed(middle - spread, middle + spread)]
        return places, (self.vectors[places] @ anchor).astype(np.int64)

    def best(self, places: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids[places], -scores))[:most]
        return self.ids[places[order]], scores[order]


def nearest_alike(block: Block, anchor_id: int, label: int, anchor: np.ndarray, most: int) -> Iterator[tuple]:
    """The anchor's `most` best vectors of its label in the block, but itself."""
    alike = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))

    def needed(least: np.ndarray, largest: np.ndarray) -> np.ndarray:
        return largest >= (np.partition(least, -most)[-most] if len(least) > most else -np.inf)

    for vec_id, score in zip(*block.best(*block.scores(anchor, alike, needed), most)):
        yield anchor_id, None, None, vec_id, score


def nearly_as_near(
    block: Block, anchor_id: int, label: int, anchor: np.ndarray, positives: list[int], most: int, share: int
) -> Iterator[tuple]:
    """For each positive, given as id and score in turns, the `most` best vectors of other labels in
    the block that score at most as high and at least `share` percent of it."""
    pairs = list(zip(positives[::2], positives[1::2]))

    def needed(least: np.ndarray, largest: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce([(100 * largest >= share * score) & (least <= score) for _, score in pairs])

    places, scores = block.scores(anchor, np.flatnonzero(block.labels != label), needed)
    for positive_id, positive_score in pairs:
        near = (100 * scores >= share * positive_score) & (scores <= positive_score)
        for vec_id, score in zip(*block.best(places[near], scores[near], most)):
            yield anchor_id, positive_id, positive_score, vec_id, score


def searched(vectors: DataFrame, anchors: DataFrame, blocks: int, width: int, search: Callable[..., Iterator[tuple]]) -> DataFrame:
    """What `search` finds for each anchor in each block of vectors. Both tables have the columns of ROWS."""
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    names = ["vec_id", "label", "steps", "positives"]
    both = vectors.select("block", *names).union(anchors.select(every, *names))
    # Vectors have no positives, and nulls come first. Of vectors with the same id, the first counts.
    streams = both.repartition(blocks, "block").sortWithinPartitions("block", F.col("positives").isNotNull(), "vec_id", "label", "steps")

    def matrix(steps: pa.Array) -> np.ndarray:
        rows = steps.flatten().to_numpy(zero_copy_only=False).reshape(len(steps), width).astype(float)
        return np.pad(rows, ((0, 0), (0, -width % SEGMENTS[0])))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            rows, numbers = [], batch.column(0).to_numpy()
            for start, end in runs(numbers, batch.column(4).is_valid().to_numpy(zero_copy_only=False)):
                part = batch.slice(start, end - start)
                if numbers[start] != current:
                    current, parts, block = numbers[start], [], None
                ids, labels, values = part.column(1).to_numpy(), part.column(2).to_numpy(), matrix(part.column(3))
                if not part.column(4)[0].is_valid:
                    parts.append((ids, labels, values))
                    continue
                if not parts:
                    continue
                if block is None:
                    joined = [np.concatenate(column) for column in zip(*parts)]
                    first = np.unique(joined[0], return_index=True)[1]
                    block = Block(*(column[first] for column in joined))
                for anchor_id, label, anchor, positives in zip(ids.tolist(), labels, values, part.column(4).to_pylist()):
                    rows += search(block, anchor_id, label, anchor, positives)
            columns = zip(*rows) if rows else [()] * 5
            names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return streams.mapInArrow(found, FOUND)


def runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Starts and ends of stretches in which no column changes."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    places = [0, *(np.flatnonzero(changes) + 1).tolist(), len(columns[0])]
    return zip(places[:-1], places[1:]) if len(columns[0]) else iter(())


def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= most)


def whole_steps(vectors: Column) -> Column:
    """Components in whole steps, rounded down; null unless all are numbers below the largest size."""
    plain = F.forall(vectors, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(plain, F.transform(vectors, lambda x: F.floor(x.cast("double") * STEPS).cast("int")))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80
) -> DataFrame:
    """Per anchor and positive, the hard negatives by `rank`, from 1.

    `vectors` has `vec_id`, `label` and `embedding`. A score is the inner product of components in
    whole steps of 1/256. An anchor's positives are the best other vectors of its label. Negatives
    have another label, at most the positive's score and at least `share` percent of it. Higher
    scores come first, then smaller ids.

    Rows with a null id, label or vector take no part, nor do vectors with a component that is null,
    not finite or 4,096 or more in size, or that don't have the commonest length. Of rows with the
    same id, the one with the smallest label and vector counts.
    """
    shared_folder(vectors.sparkSession)
    steps = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), whole_steps(F.col("embedding")).alias("steps"), is_anchor.alias("anchor")
    ).where("vec_id is not null and label is not null and size(steps) > 0")
    common = steps.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, rows = common or (1, 0)
    blocks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // BLOCK))
    steps = steps.where(F.size("steps") == width).withColumn("positives", F.lit(None).cast("array<long>"))
    steps = steps.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = steps.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "steps")).alias("row"))
    anchors = anchors.select("vec_id", "row.*", F.array().cast("array<long>").alias("positives"))

    def near(*anchor: object) -> Iterator[tuple]:
        return nearest_alike(*anchor[:4], positives)

    def hard(*anchor: object) -> Iterator[tuple]:
        return nearly_as_near(*anchor, negatives, share)

    best = ranked(searched(steps, anchors, blocks, width, near), ["anchor_id"], positives)
    pairs = best.groupBy("anchor_id").agg(F.flatten(F.collect_list(F.array("vec_id", "score"))).alias("positives"))
    asking = anchors.drop("positives").join(pairs, F.col("vec_id") == F.col("anchor_id")).checkpoint()
    return ranked(searched(steps, asking, blocks, width, hard), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def relabelled_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after every seventh moved to the next of ten labels."""
    vectors = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
