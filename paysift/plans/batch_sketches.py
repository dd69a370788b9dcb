"""Small stored summaries of each batch file, which answer questions about any period.

Sketches of several files merge into that of all their rows, so a customer of two files counts once
and no payment is read again. The summaries are a table partitioned by file: a new or replaced file
renews only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.schema import CUSTOMER_ID, SOURCE_FILE, TERMINAL_ID, TX_AMOUNT

#: Sizes of the sketches: distinct counts are right to about 1 %, ranks of amounts to about 0.3 %.
DISTINCT_SIZE, RANK_SIZE = 14, 1000

SUMMARIES = "transactions bigint, amounts bigint, customers binary, terminals binary, ranks binary, source_file string"


def store_sketches(cleaned: DataFrame, folder: str) -> None:
    """Write the summary of each batch file in ``cleaned``, in place of an earlier one of that file."""
    amount = F.when(~F.isnan(TX_AMOUNT), F.col(TX_AMOUNT))
    summaries = cleaned.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("transactions"),
        F.count(amount).alias("amounts"),
        F.hll_sketch_agg(CUSTOMER_ID, DISTINCT_SIZE).alias("customers"),
        F.hll_sketch_agg(TERMINAL_ID, DISTINCT_SIZE).alias("terminals"),
        F.kll_sketch_agg_float(amount, RANK_SIZE).alias("ranks"),
    )
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(SOURCE_FILE).parquet(folder)


def period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """For each period from one batch file to the same or a later one: exact ``transactions``, about
    how many ``customers`` and ``terminals``, and amounts near the middle and the 99th percentile."""
    files = spark.read.schema(SUMMARIES).parquet(folder)
    starts = files.select(F.col(SOURCE_FILE).alias("first_file"))
    so_far = Window.partitionBy("first_file").orderBy(SOURCE_FILE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = files.join(starts, F.col("first_file") <= F.col(SOURCE_FILE)).select(
        "first_file",
        F.col(SOURCE_FILE).alias("last_file"),
        *[F.sum(name).over(so_far).alias(name) for name in ("transactions", "amounts")],
        *[F.hll_union_agg(name).over(so_far).alias(name) for name in ("customers", "terminals")],
        F.kll_merge_agg_float("ranks").over(so_far).alias("ranks"),
    )
    quantiles = [
        F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_float("ranks", F.lit(share))).cast("float").alias(name)
        for name, share in (("amount_p50", 0.5), ("amount_p99", 0.99))
    ]
    distinct = [F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("bigint").alias(name) for name in ("customers", "terminals")]
    return merged.select("first_file", "last_file", "transactions", *distinct, *quantiles)
