"""Running totals over groups of any size.

A window would sort a whole group in one task. Here a group is split into buckets by the order, and
each total is that of the earlier buckets plus a running one inside the row's own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def percentile_buckets(rows: DataFrame, groups: list[str], order: str, buckets: int = 256) -> DataFrame:
    """The rows with a ``bucket`` from 0: its number rises with ``order``, and a group's buckets are alike in size."""
    limits = rows.groupBy(*groups).agg(
        F.percentile_approx(order, [k / buckets for k in range(1, buckets)]).alias("_limits")
    )
    place = F.size(F.filter("_limits", lambda limit: limit < F.col(order))).cast("bigint")
    return rows.join(limits, groups).withColumn("bucket", place).drop("_limits")


def running_totals(rows: DataFrame, groups: list[str], order: str, sums: dict[str, str]) -> DataFrame:
    """The rows, each with totals of its group up to it by ``order``, rows of the same place included.

    ``sums`` names a column without NULLs for each total. ``rows`` has a ``bucket`` that never
    falls as ``order`` rises. Rows with a NULL in ``groups`` are left out.
    """
    per_bucket = rows.groupBy(*groups, "bucket").agg(*[F.sum(column).alias(f"_{name}") for name, column in sums.items()])
    earlier = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(
        *groups, "bucket", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums]
    )
    inside = Window.partitionBy(*groups, "bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(before, [*groups, "bucket"])
        .withColumns({name: F.col(f"_{name}") + F.sum(column).over(inside) for name, column in sums.items()})
        .drop(*[f"_{name}" for name in sums])
    )
