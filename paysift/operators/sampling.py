"""First rows of batch files, in file order.

``row_number() <= k`` per file is planned with a partial window-group limit
before the shuffle, so each map task sends at most k rows per file whatever
the file's size. For a large k (above Spark's window-group-limit threshold)
the sample is taken per file with ``orderBy(...).limit(k)``, which plans as a
top-k: each task keeps its k smallest rows and one task merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.schema import LINE_NO, SOURCE_FILE


def preview_rows(staged: DataFrame, k: int = 15, order_by: str = LINE_NO) -> DataFrame:
    """The ``k`` first rows of every file by ``order_by`` (copies that share a position both count)."""
    first = F.row_number().over(Window.partitionBy(SOURCE_FILE).orderBy(order_by))
    return staged.withColumn("_rank", first).where(F.col("_rank") <= k).drop("_rank")


def boundary_files(staged: DataFrame) -> list[str]:
    """The first and last file name in byte order (one aggregate row reaches the driver)."""
    row = staged.agg(F.min(SOURCE_FILE).alias("first"), F.max(SOURCE_FILE).alias("last")).first()
    names = [n for n in (row["first"], row["last"]) if n is not None]
    return sorted(set(names))


def boundary_sample(staged: DataFrame, k: int = 10_000, order_by: str = LINE_NO) -> DataFrame:
    """The first ``k`` rows of the first and the last file by name: a sample spanning the period."""
    parts = [
        staged.where(F.col(SOURCE_FILE) == name).orderBy(order_by).limit(k) for name in boundary_files(staged)
    ]
    if not parts:
        return staged.limit(0)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Expected-result SQL (DuckDB) over a ``payments`` view.
FIRST_ROWS_PER_FILE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM payments
) WHERE rn <= 15
"""

BOUNDARY_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM payments
  WHERE source_file = (SELECT min(source_file) FROM payments) OR source_file = (SELECT max(source_file) FROM payments)
) WHERE rn <= 10000
"""
