"""Alarms for payments without a verdict in time, while the payment system's messages stream in.

The stream keeps the earliest arrival and verdict of every payment without a watermark, so a message
counts however late it is delivered. Each micro-batch writes the payments whose times it changed. A
payment is in alarm by its newest state: an arrival without a verdict raises one, and a verdict
that turns out to have been in time withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.streaming.sources import arriving_rows, start_with_state_on_disk


def start_overdue_verdicts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Follow messages (``tx_id``, ``event``, ``event_time``) that arrive as Parquet files in ``source_dir``."""
    messages = arriving_rows(spark, source_dir, schema, files_per_batch, bytes_per_batch)
    times = (
        messages.where(F.col("event").isin("received", "verdict"))
        .groupBy("tx_id")
        .agg(
            F.min(F.when(F.col("event") == "received", F.col("event_time"))).alias("received_at"),
            F.min(F.when(F.col("event") == "verdict", F.col("event_time"))).alias("verdict_at"),
        )
    )

    def write(changed: DataFrame, batch_id: int) -> None:
        # A micro-batch that is run again replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = times.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return start_with_state_on_disk(spark, writer)


def read_overdue_verdicts(spark: SparkSession, sink_dir: str, limit_seconds: float = 1.0) -> DataFrame:
    """Payments in alarm now: received, and without a verdict within ``limit_seconds``."""
    newest = F.max_by(F.struct("received_at", "verdict_at"), "batch").alias("now")
    delay = (F.unix_micros("verdict_at") - F.unix_micros("received_at")) / 1e6
    return (
        spark.read.parquet(sink_dir)
        .groupBy("tx_id")
        .agg(newest)
        .select("tx_id", "now.received_at", "now.verdict_at")
        .withColumn("delay_seconds", delay)
        .where(F.col("received_at").isNotNull() & (F.col("verdict_at").isNull() | (F.col("delay_seconds") > limit_seconds)))
    )


# Expected-result SQL (DuckDB) over a ``payment_events`` view, after the last message.
OVERDUE_VERDICTS_SQL = """
WITH t AS (
  SELECT tx_id, min(event_time) FILTER (WHERE event = 'received') AS received_at,
         min(event_time) FILTER (WHERE event = 'verdict') AS verdict_at
  FROM payment_events GROUP BY tx_id)
SELECT tx_id, received_at, verdict_at, (epoch_us(verdict_at) - epoch_us(received_at)) / 1e6 AS delay_seconds
FROM t WHERE received_at IS NOT NULL AND (verdict_at IS NULL OR epoch_us(verdict_at) - epoch_us(received_at) > 1000000)
"""
