"""Token totals that follow changes to a corpus.

A batch of changes inserts texts (+1) and deletes them (-1); a revised text is deleted as it was and
inserted as it is. Only the batch's own texts are encoded. Its signed sums by source, language and
tokenizer are added to those of earlier batches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.tokens import TokenIds

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "characters"]
SIGNED_SUMS = "source string, lang string, tokenizer string, documents long, tokens long, characters long, attempt string"


def signed_sums(changes: DataFrame, ranks_file: str) -> DataFrame:
    """Sums by `source`, `lang` and `tokenizer` of texts times their `change`.

    Null texts count as documents without tokens, null sources and languages as groups of their
    own, and rows without a change not at all. The tokenizer's name is its file's.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(ranks_file)
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            sums = [(n, n * len(encoder.of(text)), n * len(text or "")) for text, n in rows]
            totals = [pa.array(column, pa.int64()) for column in zip(*sums)] if sums else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *totals], ["source", "lang", *SUMS])

    texts = changes.where(F.col("change").isNotNull()).select(
        *[F.col(name).cast("string") for name in ("source", "lang", "text")], F.col("change").cast("long")
    )
    return (
        texts.mapInArrow(counted, "source string, lang string, documents long, tokens long, characters long")
        .withColumn("tokenizer", F.lit(os.path.basename(ranks_file)))
        .groupBy(KEYS)
        .agg(*[F.sum(name).alias(name) for name in SUMS])
    )


class TokenTotals:
    """Totals kept in a folder that all executors share.

    A batch's sums are written first, under a name of their own, and count once the batch's record
    names them. A batch that failed half-way can be run again, and one that is recorded is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _records(self) -> DataFrame:
        """The attempt that counts for each batch; the first by name if two ran at once."""
        try:
            records = self.spark.read.schema("batch string, attempt string").parquet(f"{self.folder}/batches/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            records = self.spark.createDataFrame([], "batch string, attempt string")
        return records.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame, ranks_file: str) -> bool:
        """Add a batch of changes; false if it was added before."""
        if not self._records().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        sums = signed_sums(changes, ranks_file).withColumn("attempt", F.lit(attempt))
        sums.write.parquet(f"{self.folder}/sums/{attempt}")
        record = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
        record.write.parquet(f"{self.folder}/batches/{attempt}")
        return True

    def totals(self) -> DataFrame:
        """Documents, tokens and characters by source, language and tokenizer; no empty groups."""
        records = self._records()
        if records.isEmpty():
            return self.spark.createDataFrame([], SIGNED_SUMS).drop("attempt")
        return (
            self.spark.read.schema(SIGNED_SUMS)
            .parquet(f"{self.folder}/sums/*")
            .join(records, "attempt", "left_semi")
            .groupBy(KEYS)
            .agg(*[F.sum(name).alias(name) for name in SUMS])
            .where("documents != 0 or tokens != 0 or characters != 0")
        )
