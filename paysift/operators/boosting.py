"""Gradient-boosted trees as a pipeline stage for very many rows.

Every tree corrects the sum of the trees before it, and each of its levels takes one pass over all
rows. Passes are cheap, since a row is kept as one byte for each column, its label and its sum so
far: 12 bytes for seven columns. Tasks add up what is left to correct by node, column and bin,
Spark adds up their sums, and the best splits follow from these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A byte names the bin of a value.
BINS = 256
#: Fewest rows that are worth a task of their own. A task takes at most eight times as many.
ROWS_IN_TASK = 250_000
#: Most trees that are added to kept sums at once.
TREES_AT_ONCE = 6
#: Corrections are added up as whole numbers of this size, so sums don't depend on the order of rows.
UNIT = 2.0**-20
#: Pulls the corrections of small leaves towards 0.
PRIOR_WEIGHT = 1.0
BLOCK = "bins binary, label binary, total binary"


def binned(columns: list[np.ndarray], cuts: list[list[float]]) -> np.ndarray:
    """Each value's bin, one row per column. A value equal to a cut lies below it."""
    return np.stack([np.searchsorted(at, column).astype(np.uint8) for at, column in zip(cuts, columns)])


def nodes_of(bins: np.ndarray, levels: list) -> np.ndarray:
    """The node that each row reaches. A level lists the column and the last bin to the left for each of its nodes."""
    node = np.zeros(bins.shape[1], dtype=np.int64)
    rows = np.arange(bins.shape[1])
    for columns, last in levels:
        if len(columns) == 1:
            node = (bins[columns[0]] > last[0]).astype(np.int64)
        else:
            node = 2 * node + (bins[np.asarray(columns)[node], rows] > np.asarray(last)[node])
    return node


def best_splits(sums: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """Column and last bin to the left of each node's best split, and the corrections of its two sides.

    ``sums`` holds slopes and weights by node, column and bin. A node that no split improves keeps all rows on the left.
    """
    left = sums.cumsum(axis=3)
    both = left[..., -1:]
    gains = sum(side[0] ** 2 / (side[1] + PRIOR_WEIGHT) for side in (left, both - left))
    best = gains.reshape(gains.shape[0], -1).argmax(axis=1)
    # Without a gain, the last bin ends the left side.
    flat = gains.reshape(gains.shape[0], -1)
    nodes = np.arange(len(best))
    best = np.where(flat[nodes, best] > flat[:, BINS - 1] * (1 + 1e-9), best, BINS - 1)
    columns, last = best // BINS, best % BINS
    chosen, whole = left[:, nodes, columns, last], both[:, nodes, columns, 0]
    sides = np.stack([chosen, whole - chosen], axis=2).reshape(2, -1)
    return columns.tolist(), last.tolist(), sides[0] / (sides[1] + PRIOR_WEIGHT)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``probability`` of both labels, as a vector, to rows that have the columns it was trained on."""

    columns = Param(Params._dummy(), "columns", "names of the columns that it looks at")
    cuts = Param(Params._dummy(), "cuts", "values that part each column's bins")
    start = Param(Params._dummy(), "start", "what the trees add to")
    trees = Param(Params._dummy(), "trees", "levels and leaves of each tree")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cuts, start, trees = (self.getOrDefault(name) for name in ("cuts", "start", "trees"))

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            bins = binned([column.to_numpy() for column in columns], cuts)
            total = np.full(bins.shape[1], start)
            for levels, leaves in trees:
                total += np.asarray(leaves)[nodes_of(bins, levels)]
            return pd.Series(1 / (1 + np.exp(-total)))

        found = dataset.withColumn("probability", probability(*self.getOrDefault("columns")))
        return found.withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), "probability")))


class BoostedTrees(Estimator):
    """Trains trees on numeric ``columns`` that are never NULL and a ``label`` of 0 or 1.

    Splits lie at ``BINS`` quantiles of a column. ``step`` is the part of each correction that is made.
    """

    def __init__(self, columns: list[str], trees: int = 30, depth: int = 5, step: float = 0.2):
        super().__init__()
        self.columns, self.trees, self.depth, self.step = columns, trees, depth, step

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        names, width = self.columns, len(self.columns)
        shares = [i / BINS for i in range(1, BINS)]
        rows, mean, *quantiles = dataset.agg(F.count("*"), F.avg("label"), *[F.percentile_approx(name, shares, 10_000) for name in names]).first()
        cuts = [sorted({value for value in at or [] if math.isfinite(value)}) for at in quantiles]
        share = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
        start = math.log(share / (1 - share))

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if rows := list(batches):
                table = pa.Table.from_batches(rows)
                bins = binned([table[name].to_numpy() for name in names], cuts)
                label = table["label"].to_numpy().astype(np.uint8)
                total = np.full(len(label), start, dtype=np.float32)
                block = [[part.tobytes()] for part in (bins, label, total)]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()) for part in block], ["bins", "label", "total"])

        def corrected(trees: list):
            def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    totals = []
                    for bins, total in zip(batch["bins"], batch["total"]):
                        bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(width, -1)
                        total = np.frombuffer(total.as_buffer(), np.float32)
                        for levels, leaves in trees:
                            total = total + np.asarray(leaves, np.float32)[nodes_of(bins, levels)]
                        totals.append(total.tobytes())
                    yield batch.set_column(2, "total", pa.array(totals, pa.binary()))

            return correct

        def added_up(levels: list):
            cells = 2 ** len(levels) * width * BINS

            def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                sums = np.zeros((2, cells))
                for batch in batches:
                    for bins, label, total in zip(*batch.columns):
                        bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(width, -1)
                        likely = 1 / (1 + np.exp(-np.frombuffer(total.as_buffer(), np.float32)))
                        slope = np.rint((np.frombuffer(label.as_buffer(), np.uint8) - likely) / UNIT).astype(np.float64)
                        weight = np.rint(likely * (1 - likely) / UNIT).astype(np.float64)
                        first = nodes_of(bins, levels) * (width * BINS)
                        for i in range(width):
                            cell = first + bins[i]
                            cell += i * BINS
                            sums[0] += np.bincount(cell, slope, cells)
                            sums[1] += np.bincount(cell, weight, cells)
                used = np.flatnonzero(sums.any(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], ["cell", "slope", "weight"])

            return add_up

        # A pass takes little time, so the start of many small tasks would take most of it.
        cores = dataset.sparkSession.sparkContext.defaultParallelism
        tasks = math.ceil(rows / ROWS_IN_TASK) or 1
        tasks = tasks if tasks < cores else cores * math.ceil(tasks / cores / 8)
        blocks = dataset.select(*names, "label").mapInArrow(packed, BLOCK)
        blocks = blocks.coalesce(tasks).persist()
        # Sums are kept after every tree. They start from those of a few trees ago, as long chains take Spark long to plan.
        base, recent, unused, trees = blocks, [], [], []
        for _ in range(self.trees):
            levels: list = []
            for _ in range(self.depth):
                parts = blocks.mapInArrow(added_up(levels), "cell long, slope double, weight double")
                cells = parts.groupBy("cell").agg(F.sum("slope"), F.sum("weight")).toArrow()
                while unused:
                    unused.pop().unpersist()
                sums = np.zeros((2, 2 ** len(levels) * width * BINS))
                sums[:, cells[0].to_numpy()] = cells[1].to_numpy() * UNIT, cells[2].to_numpy() * UNIT
                columns, last, leaves = best_splits(sums.reshape(2, -1, width, BINS))
                levels.append([columns, last])
            trees.append([levels, (self.step * leaves).tolist()])
            recent = [*recent, trees[-1]]
            if blocks is not base:
                unused.append(blocks)
            blocks = base.mapInArrow(corrected(recent), BLOCK).persist()
            if len(recent) == TREES_AT_ONCE:
                unused.append(base)
                base, recent = blocks, []
        for kept in {*unused, base, blocks}:
            kept.unpersist()
        model = BoostedTreesModel()
        return model._set(columns=names, cuts=cuts, start=start, trees=trees)
