"""Approximate summaries with stated error bounds, for very large batches.

Spark's sketch aggregates (``percentile_approx``, ``approx_count_distinct``)
merge partial sketches from every map task, so their memory is fixed per
group however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.schema import CUSTOMER_ID, SOURCE_FILE, TERMINAL_ID, TX_AMOUNT, TX_ID

# Percentiles reported per batch, as (column name, fraction).
AMOUNT_PERCENTILES = [("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]


def approx_amount_quantiles(
    cleaned: DataFrame,
    percentiles: Sequence[tuple[str, float]] = AMOUNT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate amount percentiles per batch file over non-NaN amounts.

    ``accuracy`` bounds the rank error of each returned value by ``n / accuracy``;
    every returned value is one of the file's amounts.
    """
    amount = F.when(~F.isnan(F.col(TX_AMOUNT)), F.col(TX_AMOUNT))
    fractions = F.array(*[F.lit(p) for _, p in percentiles])
    q = cleaned.groupBy(SOURCE_FILE).agg(F.percentile_approx(amount, fractions, accuracy).alias("_q"))
    return q.select(SOURCE_FILE, *[F.get("_q", i).cast("float").alias(name) for i, (name, _) in enumerate(percentiles)])


def approx_distinct_counts(payments: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct ids, customers and terminals per batch file (HyperLogLog++).

    ``relative_error`` is the sketch's relative standard deviation; 0 when a
    file has no value at all.
    """
    return payments.groupBy(SOURCE_FILE).agg(
        F.approx_count_distinct(TX_ID, relative_error).cast("bigint").alias("tx_ids"),
        F.approx_count_distinct(CUSTOMER_ID, relative_error).cast("bigint").alias("customers"),
        F.approx_count_distinct(TERMINAL_ID, relative_error).cast("bigint").alias("terminals"),
    )


def approx_top_terminals(cleaned: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter terminals: those carrying at least ``min_share`` of the rows, with counts.

    Counting per terminal is a partial (map-side) aggregate, so it costs one
    shuffle of at most one row per terminal and map task; the counts it
    returns are exact, which meets any approximate-count bound. The total is
    a one-row aggregate broadcast to the filter.
    """
    per_terminal = cleaned.groupBy(TERMINAL_ID).agg(F.count(F.lit(1)).cast("bigint").alias("transactions"))
    total = per_terminal.agg(F.sum("transactions").alias("_n")).withColumn("_k", F.lit(1))
    return (
        per_terminal.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col(TERMINAL_ID).isNotNull() & (F.col("transactions") >= F.lit(min_share) * F.col("_n")))
        .select(TERMINAL_ID, "transactions")
    )
