"""Writing Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_target(path: str) -> str:
    """The target path with a ``.parquet`` suffix added when it is missing."""
    trimmed = path.rstrip("/")
    return trimmed if trimmed.endswith(".parquet") else trimmed + ".parquet"


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing whatever was there; return the path written.

    A missing ``.parquet`` suffix is added. ``single_file`` asks for one part
    file: the rows are shuffled into one partition just before the write, so
    the work upstream (including any final aggregate) stays parallel, unlike
    ``coalesce(1)``, which would pull the whole upstream stage into one task.
    """
    target = parquet_target(path)
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(target)
    return target


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet path written by :func:`write_parquet`."""
    return spark.read.parquet(parquet_target(path))
