"""A copy of the cleaned payments for model development, without customer ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.cleaning import clean_transactions
from paysift.schema import BATCH_COLUMNS, CUSTOMER_ID


def with_customer_key(rows: DataFrame, secret: str) -> DataFrame:
    """The rows with ``customer_key``, the customer id encrypted as one AES block.

    Equal ids have equal keys and different ids different ones. Only the secret leads from one to
    the other. The key comes from a table of one row: a literal would stand in the query plan, which
    Spark shows and logs.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = rows.sparkSession.createDataFrame([(hashlib.sha256(secret.encode()).digest(),)], "_key binary")
    encrypted = F.aes_encrypt(F.col(CUSTOMER_ID).cast("string").cast("binary"), F.col("_key"), F.lit("ECB"), F.lit("PKCS"))
    return rows.crossJoin(F.broadcast(key)).withColumn("customer_key", F.hex(encrypted)).drop("_key")


def write_development_copy(payments: DataFrame, folder: str, secret: str) -> DataFrame:
    """Write the cleaned payments to a new ``folder``, with ``customer_key`` for ``customer_id``, and read them.

    Keep the secret out of code and logs; with the same one, later copies have the same keys.
    """
    columns = ["customer_key" if c == CUSTOMER_ID else c for c in BATCH_COLUMNS]
    with_customer_key(clean_transactions(payments), secret).select(*columns).write.parquet(folder)
    return payments.sparkSession.read.parquet(folder)
