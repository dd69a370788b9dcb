"""The cleaning rules and the two cleaning chains built from them.

Every rule is a ``DataFrame -> DataFrame`` function, so they chain with
``DataFrame.transform``. Deduplication always includes ``source_file`` in its
key: a batch is cleaned on its own, and the same transaction delivered in two
batches survives in both.

Plan shape of the flagship chain: the two filters are deterministic predicates
on grouping columns, so Catalyst moves them below the deduplicating aggregate
and into the Parquet scan. The chain is one scan, a partial (map-side)
aggregate and one shuffle. The partial aggregate collapses a hot group of
copies before it is shuffled, so a row repeated millions of times costs one
shuffled row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.predicates import amount_ok, customer_ok
from paysift.schema import BATCH_COLUMNS, FEATURE_COLUMNS, TX_IS_FRAUD


def drop_exact_duplicates(df: DataFrame, columns: Sequence[str] = BATCH_COLUMNS) -> DataFrame:
    """Keep one copy of rows equal in ``columns`` (NULL equals NULL, -0.0 equals 0.0).

    Other columns, such as ``line_no``, are dropped: copies that differ only
    there are the same transaction.
    """
    return df.select(*columns).distinct()


def drop_negative_customers(df: DataFrame) -> DataFrame:
    """Keep rows whose customer id is zero or above; NULL and negatives go."""
    return df.where(customer_ok())


def drop_nonpositive_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose amount is above zero; NULL, zero and negatives go, NaN stays."""
    return df.where(amount_ok())


def drop_label_conflicts(
    df: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    label: str = TX_IS_FRAUD,
) -> DataFrame:
    """Remove every row whose features occur with more than one row.

    Run it after :func:`drop_exact_duplicates`: then a group larger than one
    can only differ in the label, and all its members go. The surviving rows
    keep their label and the input column order.
    """
    out_columns = [c for c in df.columns]
    grouped = (
        df.groupBy(*features)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(label).alias(label))
        .where(F.col("_rows") == 1)
    )
    return grouped.select(*out_columns)


def clean_transactions(df: DataFrame) -> DataFrame:
    """The flagship clean: exact copies, bad customers, non-positive amounts.

    Returns the nine transaction columns and ``source_file``. Idempotent and
    independent of row order and partitioning.
    """
    return df.transform(drop_exact_duplicates).transform(drop_negative_customers).transform(
        drop_nonpositive_amounts
    )


def clean_for_training(df: DataFrame) -> DataFrame:
    """The stricter training clean: the flagship rules plus label conflicts.

    Order matters: conflicts are looked for after exact copies are merged, or
    both copies of a plain duplicate would be removed.
    """
    return (
        df.transform(drop_exact_duplicates)
        .transform(drop_label_conflicts)
        .transform(drop_negative_customers)
        .transform(drop_nonpositive_amounts)
    )


# Expected-result SQL (DuckDB) for the cleaning rules, over a ``payments`` view.
CLEANED_PAYMENTS_SQL = """
SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount,
       tx_time_in_seconds, tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
FROM payments
WHERE customer_id >= 0 AND tx_amount > 0
"""

DEDUPLICATED_PAYMENTS_SQL = """
SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount,
       tx_time_in_seconds, tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
FROM payments
"""

NONNEGATIVE_CUSTOMER_ROWS_SQL = "SELECT * FROM payments WHERE customer_id >= 0"

POSITIVE_AMOUNT_ROWS_SQL = "SELECT * FROM payments WHERE tx_amount > 0"

LABEL_CONSISTENT_ROWS_SQL = """
WITH d AS (""" + DEDUPLICATED_PAYMENTS_SQL + """)
SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
       tx_time_in_days, max(tx_is_fraud) AS tx_is_fraud, tx_fraud_scenario, source_file
FROM d
GROUP BY ALL
HAVING count(*) = 1
"""

TRAINING_ROWS_SQL = """
SELECT * FROM (""" + LABEL_CONSISTENT_ROWS_SQL + """)
WHERE customer_id >= 0 AND tx_amount > 0
"""
