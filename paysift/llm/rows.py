"""Reading tables and passing their texts through Python, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and the text, under those names; other columns can't clash with results."""
    return rows.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def kept_rows(rows: DataFrame, text_column: str, keep: Callable[[Iterable[str | None]], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose texts `keep` gives true."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(text_column).to_pylist()), pa.bool_()))

    return rows.mapInArrow(chosen, rows.schema)


def few_rows(batches: Iterable[pa.RecordBatch], most: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that results needn't be held for a whole one."""
    for batch in batches:
        for start in range(0, len(batch), most):
            yield batch.slice(start, most)
