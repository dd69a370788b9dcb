"""Online fraud verdicts: score payments as their files arrive, with a trained model.

The stream reads arriving Parquet files of payments, joins each row to the
model's static terminal and customer histories (stream-static joins), applies
the saved pipeline and writes one verdict per payment. ``arrived_at`` is the
arriving file's modification time and ``decided_at`` the micro-batch time, so
the verdict latency of every payment can be read from the output.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.operators.classifier import FraudModel, score
from paysift.plans.release import live_release
from paysift.schema import CUSTOMER_ID, TERMINAL_ID


def start_verdicts(
    spark: SparkSession,
    model_path: str,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_path: str,
    threshold: float = 0.5,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query writing ``(tx_id, source_file, score, fraud, arrived_at, decided_at)`` per payment."""
    model = FraudModel.load(spark, model_path)
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .withColumn("arrived_at", F.col("_metadata.file_modification_time"))
    )
    verdicts = (
        score(model, rows, threshold, keep=("arrived_at",))
        .withColumn("fraud", F.col("predicted") == 1)
        .withColumn("decided_at", F.current_timestamp())
        .select("tx_id", "source_file", "score", "fraud", "arrived_at", "decided_at")
    )
    writer = (
        verdicts.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_verdicts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Verdicts written by :func:`start_verdicts`, with each payment's latency in seconds.

    ``started_at`` is when the payment's micro-batch began, ``decided_at`` when the file with the verdict was written, after scoring.
    """
    out = spark.read.parquet(sink_dir).withColumnRenamed("decided_at", "started_at")
    out = out.withColumn("decided_at", F.col("_metadata.file_modification_time"))
    latency = (F.unix_micros("decided_at") - F.unix_micros("arrived_at")) / F.lit(1_000_000.0)
    return out.withColumn("latency_seconds", latency)


def with_cached_histories(model: FraudModel) -> FraudModel:
    """The model with its histories cached in the order of their keys, so that a micro-batch shuffles only its own payments."""

    def cached(history: DataFrame, key: str) -> DataFrame:
        return history.repartition(key).sortWithinPartitions(key).persist()

    return dataclasses.replace(
        model, terminals=cached(model.terminals, TERMINAL_ID), customers=cached(model.customers, CUSTOMER_ID)
    )


def start_live_verdicts(
    spark: SparkSession,
    models_folder: str,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Let the live model of ``models_folder`` decide payments as they arrive, by its own threshold.

    Every micro-batch asks which model is live, so a new release decides from the next one on.
    Verdicts name the model's ``version``. Without a live model the stream stops with an error.
    """
    live: dict[str, FraudModel] = {}

    def decide(payments: DataFrame, batch_id: int) -> None:
        newest = live_release(spark, models_folder)
        if newest is None:
            raise RuntimeError(f"{models_folder} has no accepted model")
        if newest.version not in live:
            for earlier in live.values():
                earlier.terminals.unpersist()
                earlier.customers.unpersist()
            live.clear()
            live[newest.version] = with_cached_histories(FraudModel.load(spark, f"{models_folder}/{newest.version}"))
        verdicts = score(live[newest.version], payments, newest.threshold, keep=("arrived_at",))
        verdicts.withColumn("version", F.lit(newest.version)).write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    rows = spark.readStream.schema(schema).parquet(source_dir)
    writer = (
        rows.withColumn("arrived_at", F.col("_metadata.file_modification_time"))
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_timed_verdicts(
    spark: SparkSession,
    model_path: str,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_path: str,
    threshold: float = 0.5,
    keep: tuple[str, ...] = (),
) -> StreamingQuery:
    """Give verdicts as soon as payments arrive, and record when each micro-batch's could be read.

    A micro-batch that is repeated after a failure replaces its earlier verdicts.
    """
    model = with_cached_histories(FraudModel.load(spark, model_path))

    def decide(payments: DataFrame, batch_id: int) -> None:
        verdicts = score(model, payments, threshold, keep=(*keep, "arrived_at"))
        verdicts.write.mode("overwrite").parquet(f"{sink_dir}/verdicts/batch={batch_id}")
        written = spark.createDataFrame([(datetime.now(timezone.utc),)], "readable_at timestamp")
        written.coalesce(1).write.mode("overwrite").parquet(f"{sink_dir}/written/batch={batch_id}")

    rows = spark.readStream.schema(schema).parquet(source_dir)
    return (
        rows.withColumn("arrived_at", F.col("_metadata.file_modification_time"))
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def verdict_delays(spark: SparkSession, sink_dir: str, by: str) -> DataFrame:
    """Per value of `by`, verdicts of `start_timed_verdicts` and their mean and longest time from arrival to readable."""
    verdicts, written = (spark.read.parquet(f"{sink_dir}/{name}") for name in ("verdicts", "written"))
    delay = (F.unix_micros("readable_at") - F.unix_micros("arrived_at")) / F.lit(1_000_000.0)
    return (
        verdicts.join(written, "batch")
        .groupBy(by)
        .agg(F.count("*").alias("verdicts"), F.avg(delay).alias("mean_seconds"), F.max(delay).alias("peak_seconds"))
    )


# Load targets for online verdicts: payments per second on average and at peak.
MEAN_LOAD_TARGET = 50
PEAK_LOAD_TARGET = 400


def verdict_latency_report(verdicts: DataFrame) -> DataFrame:
    """One row on how fast verdicts were given, against the load targets.

    ``throughput`` is payments decided per second from the first arrival to
    the last decision; ``meets_mean`` and ``meets_peak`` say whether that
    sustained rate reaches the average and peak load targets. Latencies are
    exact percentiles over every payment.
    """
    arrived = F.unix_micros("arrived_at")
    decided = F.unix_micros("decided_at")
    summary = verdicts.agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.countDistinct("started_at").cast("bigint").alias("micro_batches"),
        ((F.max(decided) - F.min(arrived)) / F.lit(1_000_000.0)).alias("span_seconds"),
        F.percentile("latency_seconds", 0.5).alias("latency_p50"),
        F.percentile("latency_seconds", 0.99).alias("latency_p99"),
        F.max("latency_seconds").alias("latency_max"),
    )
    throughput = F.try_divide(F.col("payments").cast("double"), F.col("span_seconds"))
    return (
        summary.withColumn("throughput", throughput)
        .withColumn("meets_mean", F.col("throughput") >= MEAN_LOAD_TARGET)
        .withColumn("meets_peak", F.col("throughput") >= PEAK_LOAD_TARGET)
    )
