"""Cleaning with a published log: counts and duration of each stage, and the sizes of each file.

Every stage's rows are written before the next stage starts, so a duration holds that stage's work
alone. `paysift.plans.jobs` cleans faster, in one pass, when durations of single stages don't matter.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.predicates import amount_ok, customer_ok
from paysift.operators.audit import COPIES, copy_groups
from paysift.plans import jobs
from paysift.schema import BATCH_COLUMNS, CLEAN_TEXT_SCHEMA, STAGES
from paysift.sources.listing import list_files
from paysift.sources.text import parse_transaction_lines, read_lines

#: Stage records with the bytes of the raw text and of the cleaned output.
LOG_SCHEMA = T.StructType(
    [*jobs.STAGE_COUNTS_SCHEMA.fields, T.StructField("text_bytes", T.LongType()), T.StructField("parquet_bytes", T.LongType())]
)


def bytes_of(spark: SparkSession, path: str, pattern: str = "*") -> int:
    return list_files(spark, path, pattern).agg(F.sum("length")).first()[0] or 0


def clean_in_stages(spark: SparkSession, path: str, name: str, out_dir: str, log_path: str, work_dir: str) -> str:
    """Clean one file stage by stage, replace its output and append its log. Returns the run's id."""
    run_id = jobs.new_run_id()
    work, output = f"{work_dir.rstrip('/')}/{run_id}", jobs.output_folder(out_dir, name)
    seconds = []

    def written(rows: DataFrame, folder: str) -> DataFrame:
        started = time.monotonic()
        rows.write.mode("overwrite").parquet(folder)
        seconds.append(time.monotonic() - started)
        return spark.read.schema(rows.schema).parquet(folder)

    distinct = written(copy_groups(parse_transaction_lines(read_lines(spark, [path])), BATCH_COLUMNS), f"{work}/distinct")
    customers = written(distinct.where(customer_ok()), f"{work}/customers")
    cleaned = written(customers.where(amount_ok()).select(CLEAN_TEXT_SCHEMA.fieldNames()), output)

    counts = [distinct.agg(F.sum(COPIES)).first()[0] or 0, distinct.count(), customers.count(), cleaned.count()]
    sizes = bytes_of(spark, path), bytes_of(spark, output, "*.parquet")
    now = datetime.now(timezone.utc)
    log = [
        (run_id, name, i + 1, stage, counts[i], counts[i + 1], counts[i] - counts[i + 1], seconds[i], now, *sizes)
        for i, stage in enumerate(STAGES)
    ]
    spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    jobs.remove_run_folder(spark, work)
    return run_id


def publish_cleaning_log(
    spark: SparkSession, raw_dir: str, out_dir: str, ledger_path: str, log_path: str, work_dir: str
) -> DataFrame:
    """Clean every batch in `raw_dir` that the ledger doesn't name, and return the log of this run.

    Files are cleaned one after another, so none slows another's stages. A file is recorded as done
    after its output and log; one that a stopped run left is cleaned again, under a new `run_id`.
    """
    run_ids = []
    for path, name in jobs.pending_batches(spark, raw_dir, ledger_path):
        run_ids.append(clean_in_stages(spark, path, name, out_dir, log_path, work_dir))
        jobs.record_batch(spark, name, jobs.output_folder(out_dir, name), run_ids[-1], ledger_path)
    if not run_ids:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("run_id").isin(run_ids))
