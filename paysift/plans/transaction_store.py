"""One table of all transactions, to which batch files are added one after another.

The store is cut by month of the transaction time. An addition merges a file's rows into the months
in which it has any and writes those anew, beside the files of earlier versions. Its record in
`versions` comes last. So every version stays readable, and an addition that was stopped leaves the last one in use.
One addition runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.functions.timeutil import utc_month
from paysift.operators.cleaning import drop_negative_customers, drop_nonpositive_amounts
from paysift.schema import SOURCE_FILE, TX_COLUMNS, TX_DATETIME
from paysift.sources.text import CONCATENATED_BATCHES_SQL

ROWS = (
    "tx_id bigint, tx_datetime timestamp, customer_id int, terminal_id int, tx_amount float, tx_time_in_seconds int, "
    "tx_time_in_days int, tx_is_fraud tinyint, tx_fraud_scenario tinyint, held_by array<string>"
)
VERSIONS = "version int, files array<string>, months array<string>, part string"


def create_store(spark: SparkSession, folder: str) -> None:
    """An empty store in a new folder."""
    spark.createDataFrame([], VERSIONS).write.parquet(f"{folder}/versions")


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each version's number from 1, the batch files added with it and the months that it renewed."""
    return spark.read.schema(VERSIONS).parquet(f"{folder}/versions")


def _stored(spark: SparkSession, folder: str, version: int | None, months: list[str] | None = None) -> DataFrame:
    """Rows of some or all months as of a version."""
    renewed = versions(spark, folder).select("version", "part", F.explode("months").alias("month"))
    if version is not None:
        renewed = renewed.where(F.col("version") <= version)
    # One row for each month reaches the driver.
    newest = renewed.groupBy("month").agg(F.max_by("part", "version").alias("part")).collect()
    paths = [f"{folder}/{row.part}/month={row.month}" for row in newest if months is None or row.month in months]
    return spark.read.schema(ROWS).parquet(*paths) if paths else spark.createDataFrame([], ROWS)


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each transaction, with the names of all files that hold it."""
    return rows.groupBy(*TX_COLUMNS).agg(F.array_distinct(F.flatten(F.collect_set("held_by"))).alias("held_by"))


def add_batches(rows: DataFrame, folder: str) -> None:
    """Add the rows of one or more batch files as a new version.

    Rows without a customer or a positive amount aren't stored. Rows that the store has from the same
    file change nothing; those that it has from other files are kept once and name this file too.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    valid = drop_nonpositive_amounts(drop_negative_customers(rows)).withColumn("held_by", F.array(SOURCE_FILE))
    stored_types = spark.createDataFrame([], ROWS).schema
    month = F.coalesce(utc_month(TX_DATETIME).cast("string"), F.lit("none"))
    added = _merged(valid.select(*[F.col(f.name).cast(f.dataType) for f in stored_types])).checkpoint()
    months = sorted(row[0] for row in added.select(month).distinct().collect())
    if not months:
        return
    files = sorted(row[0] for row in added.select(F.explode("held_by")).distinct().collect())
    last = versions(spark, folder).agg(F.max("version")).first()[0] or 0
    part = f"rows-{uuid.uuid4().hex}"
    merged = _merged(_stored(spark, folder, None, months).unionByName(added)).withColumn("month", month)
    merged.hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/{part}")
    record = spark.createDataFrame([(last + 1, files, months, part)], VERSIONS)
    record.coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def read_store(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Each transaction once, with the first and last name of the files that hold it and their number.

    Without a ``version``, the newest one is read; version 0 is empty.
    """
    return _stored(spark, folder, version).select(
        *TX_COLUMNS,
        F.array_min("held_by").alias("first_file"),
        F.array_max("held_by").alias("last_file"),
        F.size("held_by").cast("bigint").alias("files"),
    )


# Expected-result SQL (DuckDB), over ``payments`` and ``tx_lines`` views.
STORED_TRANSACTIONS_SQL = f"""
SELECT {", ".join(TX_COLUMNS)}, min(source_file) AS first_file, max(source_file) AS last_file,
       count(DISTINCT source_file) AS files
FROM ({CONCATENATED_BATCHES_SQL}) WHERE customer_id >= 0 AND tx_amount > 0 GROUP BY ALL
"""
