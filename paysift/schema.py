"""Column names, types and stage names of the transaction data model.

A transaction batch is a flat table of nine positional columns. Staged copies
add ``source_file`` (the batch file a row was read from) and ``line_no`` (the
row's position in that file).
"""

from __future__ import annotations

from pyspark.sql import types as T

TX_ID = "tx_id"
TX_DATETIME = "tx_datetime"
CUSTOMER_ID = "customer_id"
TERMINAL_ID = "terminal_id"
TX_AMOUNT = "tx_amount"
TX_SECONDS = "tx_time_in_seconds"
TX_DAYS = "tx_time_in_days"
TX_IS_FRAUD = "tx_is_fraud"
TX_SCENARIO = "tx_fraud_scenario"
SOURCE_FILE = "source_file"
LINE_NO = "line_no"

# The nine transaction columns, in file order.
TX_COLUMNS = [
    TX_ID,
    TX_DATETIME,
    CUSTOMER_ID,
    TERMINAL_ID,
    TX_AMOUNT,
    TX_SECONDS,
    TX_DAYS,
    TX_IS_FRAUD,
    TX_SCENARIO,
]

# The transaction columns plus the batch they came from: the unit of deduplication.
BATCH_COLUMNS = TX_COLUMNS + [SOURCE_FILE]

# Every transaction column except the timestamp, profiled as numbers.
NUMERIC_COLUMNS = [c for c in TX_COLUMNS if c != TX_DATETIME]

# The six columns the frequency reports look at, from nearly unique to binary.
FREQUENCY_COLUMNS = [TX_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_IS_FRAUD, TX_SCENARIO]

# Every column except the label: rows equal here but labelled differently conflict.
FEATURE_COLUMNS = [c for c in BATCH_COLUMNS if c != TX_IS_FRAUD]

# The fixed schema of raw batch text: positional and all-nullable.
TEXT_SCHEMA = T.StructType(
    [
        T.StructField(TX_ID, T.IntegerType(), True),
        T.StructField(TX_DATETIME, T.TimestampType(), True),
        T.StructField(CUSTOMER_ID, T.IntegerType(), True),
        T.StructField(TERMINAL_ID, T.IntegerType(), True),
        T.StructField(TX_AMOUNT, T.FloatType(), True),
        T.StructField(TX_SECONDS, T.IntegerType(), True),
        T.StructField(TX_DAYS, T.IntegerType(), True),
        T.StructField(TX_IS_FRAUD, T.ByteType(), True),
        T.StructField(TX_SCENARIO, T.ByteType(), True),
    ]
)

# Schema of the cleaned output of raw text: the nine columns and the batch name.
CLEAN_TEXT_SCHEMA = T.StructType(
    TEXT_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

# The three cleaning stages, in the order they are applied.
STAGE_DUPLICATES = "drop exact duplicates"
STAGE_CUSTOMERS = "drop negative customer ids"
STAGE_AMOUNTS = "drop non-positive amounts"
STAGES = [STAGE_DUPLICATES, STAGE_CUSTOMERS, STAGE_AMOUNTS]

# Seconds and days offsets in the data count from this instant (UTC), as Unix seconds.
TIME_ORIGIN_UNIX = 1614556800

# A batch file covers this many days from the date in its name.
BATCH_DAYS = 30
