"""The cleaning rules as plain column predicates.

Keeping them as ``Column`` expressions lets Catalyst merge them, move them below
the deduplicating aggregate and push them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schema import CUSTOMER_ID, TX_AMOUNT


def customer_ok(column: str = CUSTOMER_ID) -> Column:
    """True for customer ids of zero or above. NULL for a NULL id, which a filter drops.

    Kept as a bare comparison so the Parquet scan receives it as a pushed filter.
    """
    return F.col(column) >= 0


def customer_bad(column: str = CUSTOMER_ID) -> Column:
    """True for NULL or negative customer ids: the rows :func:`customer_ok` removes."""
    return F.col(column).isNull() | (F.col(column) < 0)


def amount_ok(column: str = TX_AMOUNT) -> Column:
    """True for amounts above zero, NaN included; NULL for a NULL amount."""
    return F.col(column) > 0


def amount_bad(column: str = TX_AMOUNT) -> Column:
    """True for NULL, zero or negative amounts: the rows :func:`amount_ok` removes."""
    return F.col(column).isNull() | (F.col(column) <= 0)


def weighted_count(condition: Column, weight: Column) -> Column:
    """Sum of ``weight`` over rows where ``condition`` holds, as bigint (0 when none)."""
    return F.coalesce(F.sum(F.when(condition, weight).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
