"""Quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.rows import kept_rows, table, texts_of

#: Bytes of each kind whose share of a text is a statistic.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?", b"!", b"\n", b"#$%&*+/<=>@[\\]^_`{|}~"]


def statistics(text: str | None) -> list[float]:
    """Length, shares of kinds of characters, word lengths and repetition of a whole text."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    size, n_words = max(1, len(data)), max(1, len(words))
    longest = max(map(len, words), default=0)
    return [
        float(len(data)),
        float(len(words)),
        *(float(counts[list(kind)].sum()) / size for kind in KINDS),
        float(counts[128:].sum()) / size,
        len(data) / n_words,
        float(longest),
        len(set(words)) / n_words,
        len(set(zip(words, words[1:]))) / n_words,
        len(set(lines)) / len(lines),
        n_words / len(lines),
    ]


class BoostedTrees:
    """Trees of one depth as arrays: a node's children stand at twice its place plus 1 and 2."""

    def __init__(self, prior: float, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray):
        self.prior, self.features, self.limits, self.leaves = prior, features, limits, leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        total, each = np.full(len(rows), self.prior), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[each, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2
) -> BoostedTrees:
    """Boost trees on the logistic loss, splitting between histogram bins.

    Without rows every score is 0.5; with one label only, scores lean to it.
    """
    chance = (labels.sum() + 1) / (len(labels) + 2)
    prior, inner = float(np.log(chance / (1 - chance))), 2**depth - 1
    if not len(rows):
        rounds = 0
    features = np.zeros((rounds, inner), np.int64)
    limits = np.full((rounds, inner), np.inf)
    leaves = np.zeros((rounds, inner + 1))
    if not rounds:
        return BoostedTrees(prior, features, limits, leaves)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    total = np.full(len(rows), prior)
    for k in range(rounds):
        expected = 1 / (1 + np.exp(-total))
        slope, bend = expected - labels, np.maximum(expected * (1 - expected), 1e-9)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes = 2**level

            def sums(weights: np.ndarray) -> np.ndarray:
                each = [np.bincount(node * bins + b, weights, nodes * bins) for b in binned]
                return np.cumsum(np.reshape(each, (len(binned), nodes, bins)), axis=2)

            left, left_bend = sums(slope), sums(bend)
            right, right_bend = left[:, :, -1:] - left, left_bend[:, :, -1:] - left_bend
            gain = left**2 / (left_bend + 1) + right**2 / (right_bend + 1)
            gain -= left[:, :, -1:] ** 2 / (left_bend[:, :, -1:] + 1)
            gain[(left_bend < 1) | (right_bend < 1)] = 0
            gain[:, :, -1] = 0
            best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
            feature, split = best // bins, best % bins
            useful = gain[feature, np.arange(nodes), split] > 1e-9
            at = slice(nodes - 1, 2 * nodes - 1)
            features[k, at] = feature
            limits[k, at] = np.where(useful, edges[feature, np.minimum(split, bins - 2)], np.inf)
            node = 2 * node + (useful[node] & (binned[feature[node], np.arange(len(rows))] > split[node]))
        leaf = -np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + 1)
        leaves[k] = rate * leaf
        total += leaves[k][node]
    return BoostedTrees(prior, features, limits, leaves)


def table_of(texts: list[str | None]) -> np.ndarray:
    return np.array([statistics(text) for text in texts]).reshape(len(texts), len(statistics("")))


def fit_quality(
    documents: DataFrame, labels: DataFrame, eligible: Column | None = None, most_rows: int = 20_000
) -> BoostedTrees:
    """Learn `quality` of `labels` from texts of about `most_rows` labelled documents at most.

    The sample is drawn by a hash of `doc_id`, evenly over all labelled rows.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    if eligible is not None:
        known = known.where(eligible)
    share = most_rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6 < share).select("doc_id", "quality")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(table_of(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found, pa.list_(pa.float64()))], ["quality", "found"]
            )

    rows = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("quality").cast("int").alias("quality"))
        .mapInArrow(measured, "quality int, found array<double>")
        .collect()
    )
    found = np.array([row["found"] for row in rows]).reshape(len(rows), len(statistics("")))
    return fit_trees(found, np.array([row["quality"] for row in rows], float))


def score_quality(
    documents: DataFrame, trees: BoostedTrees, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: `id` and `score`, the chance that its quality label is 1.

    Null texts score like empty ones. Repeated rows each get a result; other columns are
    ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trees.scores(table_of(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    texts = texts_of(documents, id_column, text_column)
    return texts.mapInArrow(scored, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that learns from three quarters of the ids."""

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string")) % 4 == 2

    documents = table(spark, folder, "documents")
    trees = fit_quality(documents, table(spark, folder, "labels"), ~held_out("doc_id"))
    return score_quality(documents, trees).select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents that are likelier good than bad by what `labels` teach."""
    trees = fit_quality(documents, labels)
    return kept_rows(documents, "text", lambda texts: trees.scores(table_of(texts)) >= least_score)
