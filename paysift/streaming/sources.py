"""How streams read arriving Parquet files and keep their state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE = "org.apache.spark.sql.execution.streaming.state"
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def arriving_rows(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int, bytes_per_batch: int | None = None
) -> DataFrame:
    """Rows of the Parquet files that arrive in ``folder``.

    A micro-batch takes so many files, or with ``bytes_per_batch`` files of about that size in all.
    Many small files then don't each cost a micro-batch.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state lies in RocksDB, so that a micro-batch only handles the keys it changes.

    Spark's default keeps all keys in memory and copies them in each micro-batch. A provider that
    the session has chosen stays, as does that of a stream which is started again.
    """
    if not spark.conf.get(PROVIDER).endswith("HDFSBackedStateStoreProvider"):
        return writer.start()
    before = {name: spark.conf.get(name, None) for name in (PROVIDER, CHANGES_ONLY)}
    try:
        spark.conf.set(PROVIDER, f"{STATE}.RocksDBStateStoreProvider")
        spark.conf.set(CHANGES_ONLY, "true")
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
