"""Structured Streaming jobs over arriving batch files and staged rows.

All three jobs keep their progress in a checkpoint folder, so a stopped query
restarted with the same checkpoint neither loses nor repeats input.

* :func:`start_clean_files` watches a folder of raw batch text and cleans each
  arriving file on its own (``maxFilesPerTrigger``). Every micro-batch
  rewrites exactly its files' partitions of the output and of the stage-count
  table (dynamic partition overwrite), so a replayed micro-batch after a
  failure writes the same result again instead of appending twice.
* :func:`start_dedupe` drops exact copies with streaming state: the first
  arrival of a (nine values, file) key is emitted, later copies are dropped,
  also after a restart.
* :func:`start_minute_rates` keeps running per-minute counts by event time
  without a watermark, so no late row is dropped; each micro-batch appends
  the windows it changed, and :func:`read_minute_rates` takes the newest
  value per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.operators.audit import copy_groups, listed_file_stage_counts
from paysift.plans.jobs import cleaned_from_staged
from paysift.schema import BATCH_COLUMNS, CLEAN_TEXT_SCHEMA, SOURCE_FILE, TX_AMOUNT, TX_DATETIME, TX_IS_FRAUD
from paysift.sources.text import LINE, parse_transaction_lines
from paysift.streaming.sources import arriving_rows, start_with_state_on_disk


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.hint("rebalance", SOURCE_FILE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(path)
    )


def _clean_micro_batch(out_dir: str, stage_counts_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(SOURCE_FILE).distinct()
        groups = copy_groups(parse_transaction_lines(batch), BATCH_COLUMNS).persist()
        try:
            _overwrite_partitions(cleaned_from_staged(groups), out_dir)
            counts = listed_file_stage_counts(files, groups).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            _overwrite_partitions(counts, stage_counts_path)
        finally:
            groups.unpersist()

    return handle


def start_clean_files(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    stage_counts_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw batch files as they arrive in ``watch_dir``, one file per micro-batch by default."""
    lines = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.txt")
        .load(watch_dir)
        .select(F.col("_metadata.file_name").alias(SOURCE_FILE), F.col("value").alias(LINE))
    )
    writer = (
        lines.writeStream.foreachBatch(_clean_micro_batch(out_dir, stage_counts_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_cleaned_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cleaned rows written by :func:`start_clean_files`, in the flat column order."""
    # The schema is given so the file column is not re-typed from its partition folder names.
    return spark.read.schema(CLEAN_TEXT_SCHEMA).parquet(out_dir).select(*CLEAN_TEXT_SCHEMA.fieldNames())


def _canonical_amount() -> Column:
    # -0.0 equals 0.0 and NaN equals NaN as values; give each one bit pattern for the state key.
    amount = F.col(TX_AMOUNT)
    return (
        F.when(F.isnan(amount), F.lit(float("nan")).cast("float"))
        .when(amount == 0, F.lit(0.0).cast("float"))
        .otherwise(amount)
    )


def start_dedupe(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Emit each (nine values, file) the first time it arrives; later copies are dropped.

    The state holds one key per distinct transaction and file for ever, so a copy is caught
    however late it arrives and no other row is lost. It lies on disk.
    """
    arrivals = arriving_rows(spark, source_dir, schema, files_per_batch, bytes_per_batch)
    rows = arrivals.select(*BATCH_COLUMNS).withColumn(TX_AMOUNT, _canonical_amount())
    writer = (
        rows.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return start_with_state_on_disk(spark, writer)


def _append_changed_windows(sink_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink_dir)

    return handle


def start_minute_rates(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Running per-minute transactions, fraud and amount by event time, late rows included."""
    rows = arriving_rows(spark, source_dir, schema, files_per_batch, bytes_per_batch)
    per_minute = (
        rows.where(F.col(TX_DATETIME).isNotNull())
        .groupBy(F.window(TX_DATETIME, "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.count_if(F.col(TX_IS_FRAUD) == 1).cast("bigint").alias("fraud_transactions"),
            F.sum(F.col(TX_AMOUNT).cast("double")).alias("amount_sum"),
        )
        .select(F.col("w.start").alias("window_start"), "transactions", "fraud_transactions", "amount_sum")
    )
    writer = (
        per_minute.writeStream.outputMode("update")
        .foreachBatch(_append_changed_windows(sink_dir))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    return start_with_state_on_disk(spark, writer)


def read_minute_rates(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest value of every window written by :func:`start_minute_rates`."""
    updates = spark.read.parquet(sink_dir)
    newest = F.max_by(F.struct("transactions", "fraud_transactions", "amount_sum"), F.col("batch_id"))
    return updates.groupBy("window_start").agg(newest.alias("v")).select(
        "window_start", "v.transactions", "v.fraud_transactions", "v.amount_sum"
    )

