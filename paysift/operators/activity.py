"""Per-file, per-day, per-terminal and per-customer reports over transactions.

Inputs are DataFrames of transaction rows, usually already cleaned with
:func:`paysift.operators.cleaning.clean_transactions`. Every report is a
``groupBy`` with partial aggregation, so a hot key (terminal ``0``, a very
busy customer, a huge batch) is pre-aggregated on the map side before it is
shuffled. Distinct counts are planned by Spark as a two-level aggregate on
(key, value), which is just as skew-tolerant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.timeutil import SECONDS_PER_DAY, epoch_seconds, utc_date, utc_hour
from paysift.operators.cleaning import drop_exact_duplicates
from paysift.schema import (
    BATCH_COLUMNS,
    BATCH_DAYS,
    CUSTOMER_ID,
    FEATURE_COLUMNS,
    SOURCE_FILE,
    TERMINAL_ID,
    TIME_ORIGIN_UNIX,
    TX_AMOUNT,
    TX_COLUMNS,
    TX_DATETIME,
    TX_DAYS,
    TX_ID,
    TX_IS_FRAUD,
    TX_SCENARIO,
    TX_SECONDS,
)

def _is_fraud():
    return F.col(TX_IS_FRAUD) == 1


def _amount():
    return F.col(TX_AMOUNT).cast("double")


def _fraud_count(alias: str):
    return F.count_if(_is_fraud()).cast("bigint").alias(alias)


def file_summary(cleaned: DataFrame) -> DataFrame:
    """Per batch file: rows, distinct ids, customers and terminals, time span, fraud and amounts."""
    # Several distinct counts hold each row four times, so they start from parts of bounded size.
    rows = cleaned.select(SOURCE_FILE, TX_ID, CUSTOMER_ID, TERMINAL_ID, TX_DATETIME, TX_IS_FRAUD, TX_AMOUNT)
    return rows.hint("rebalance").groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct(TX_ID).cast("bigint").alias("distinct_tx_ids"),
        F.countDistinct(CUSTOMER_ID).cast("bigint").alias("distinct_customers"),
        F.countDistinct(TERMINAL_ID).cast("bigint").alias("distinct_terminals"),
        F.min(TX_DATETIME).alias("first_time"),
        F.max(TX_DATETIME).alias("last_time"),
        _fraud_count("fraud_rows"),
        F.sum(_amount()).alias("amount_sum"),
        F.avg(_amount()).alias("amount_mean"),
    )


def daily_volume(cleaned: DataFrame) -> DataFrame:
    """Per UTC calendar day of event time: transactions, fraud, amount and customers.

    Late rows count on their own event date, whatever their file; rows without
    a time form one group with a NULL day.
    """
    return cleaned.groupBy(utc_date(TX_DATETIME).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        _fraud_count("fraud_transactions"),
        F.sum(_amount()).alias("amount_sum"),
        F.countDistinct(CUSTOMER_ID).cast("bigint").alias("customers"),
    )


def hourly_pattern(cleaned: DataFrame) -> DataFrame:
    """Transactions and fraud rate per UTC hour of day; hours without rows are absent."""
    return (
        cleaned.where(F.col(TX_DATETIME).isNotNull())
        .groupBy(utc_hour(TX_DATETIME).alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"), _fraud_count("fraud_transactions"))
        .withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions"))
    )


def fraud_by_scenario(cleaned: DataFrame) -> DataFrame:
    """Rows, fraud rows and amounts per fraud scenario code (NULL is one group)."""
    return cleaned.groupBy(TX_SCENARIO).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        _fraud_count("fraud_rows"),
        F.sum(_amount()).alias("amount_sum"),
        F.avg(_amount()).alias("amount_mean"),
    )


def fraud_rate_by_file(cleaned: DataFrame) -> DataFrame:
    """Fraud share and fraud amount per batch file, to watch label drift between batches."""
    return (
        cleaned.groupBy(SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            _fraud_count("fraud_rows"),
            F.coalesce(F.sum(F.when(_is_fraud(), _amount())), F.lit(0.0)).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))
        .select(SOURCE_FILE, "rows", "fraud_rows", "fraud_rate", "fraud_amount")
    )


def terminal_activity(cleaned: DataFrame) -> DataFrame:
    """Per terminal (NULL one group): transactions, customers, amount, fraud, first and last use."""
    return cleaned.groupBy(TERMINAL_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.countDistinct(CUSTOMER_ID).cast("bigint").alias("customers"),
        F.sum(_amount()).alias("amount_sum"),
        _fraud_count("fraud_transactions"),
        F.min(TX_DATETIME).alias("first_time"),
        F.max(TX_DATETIME).alias("last_time"),
    )


def customer_activity(cleaned: DataFrame) -> DataFrame:
    """Per customer: transactions, terminals, amount total, mean, sample deviation and fraud."""
    return cleaned.groupBy(CUSTOMER_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.countDistinct(TERMINAL_ID).cast("bigint").alias("terminals"),
        F.sum(_amount()).alias("amount_sum"),
        F.avg(_amount()).alias("amount_mean"),
        F.stddev_samp(_amount()).alias("amount_stddev"),
        _fraud_count("fraud_transactions"),
    )


def rare_terminals(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Terminals with fewer than ``k`` cleaned transactions, and the files they occur in."""
    return (
        cleaned.where(F.col(TERMINAL_ID).isNotNull())
        .groupBy(TERMINAL_ID, SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(TERMINAL_ID)
        .agg(F.sum("_n").cast("bigint").alias("transactions"), F.count(SOURCE_FILE).cast("bigint").alias("files"))
        .where(F.col("transactions") < k)
    )


def new_customers_per_file(cleaned: DataFrame) -> DataFrame:
    """Per batch file: customers seen, and customers seen for the first time.

    Files are ordered by name (names are dates). A customer is new in the
    first file, by name, that holds one of its rows; summed over files the new
    customers equal the distinct customers overall.
    """
    seen = cleaned.where(F.col(CUSTOMER_ID).isNotNull()).select(SOURCE_FILE, CUSTOMER_ID).distinct()
    first = F.min(SOURCE_FILE).over(Window.partitionBy(CUSTOMER_ID))
    return (
        seen.withColumn("_first", first)
        .groupBy(SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.count_if(F.col(SOURCE_FILE) == F.col("_first")).cast("bigint").alias("new_customers"),
        )
    )


def repeated_ids(cleaned: DataFrame) -> DataFrame:
    """Transaction ids held by more than one row, with their rows and distinct files."""
    return (
        cleaned.where(F.col(TX_ID).isNotNull())
        .groupBy(TX_ID, SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(TX_ID)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(SOURCE_FILE).cast("bigint").alias("n_files"))
        .where(F.col("rows") > 1)
    )


def cross_file_duplicates(payments: DataFrame) -> DataFrame:
    """Transactions that occur with identical values in more than one batch file.

    Copies are counted per file first. File names are only gathered for transactions whose hash
    occurs in several files, which leaves out nearly all rows.
    """
    per_file = payments.groupBy(*BATCH_COLUMNS).agg(F.count("*").alias("_n")).withColumn("_key", F.xxhash64(*TX_COLUMNS))
    several = per_file.groupBy("_key").agg(F.count("*").alias("_files")).where("_files > 1")
    return (
        per_file.join(several, "_key", "left_semi")
        .groupBy(*TX_COLUMNS)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("_n").alias("rows"),
            F.sort_array(F.collect_list(SOURCE_FILE)).alias("files"),
        )
        .where("n_files > 1")
    )


def label_conflict_groups(payments: DataFrame) -> DataFrame:
    """Groups equal in everything but the label, after exact copies are merged."""
    return (
        drop_exact_duplicates(payments)
        .groupBy(*FEATURE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .where(F.col("rows") > 1)
    )


def batch_window_start(file_name: str = SOURCE_FILE):
    """00:00:00 UTC of the date in a ``yyyy-MM-dd.txt`` name, as Unix seconds (NULL otherwise)."""
    day = F.try_to_date(F.regexp_extract(F.col(file_name), r"^(\d{4}-\d{2}-\d{2})\.txt$", 1), "yyyy-MM-dd")
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def late_rows(payments: DataFrame, window_days: int = BATCH_DAYS) -> DataFrame:
    """Rows whose event time lies outside their file's window, with the side and the lag.

    A batch named ``yyyy-MM-dd.txt`` covers ``window_days`` days from 00:00 UTC
    of that date. Rows before it are ``before`` (lag to the start), rows at or
    after its end are ``after`` (lag from the end).
    """
    start_us = batch_window_start() * 1_000_000
    end_us = start_us + window_days * SECONDS_PER_DAY * 1_000_000
    ts_us = F.unix_micros(F.col(TX_DATETIME))
    side = F.when(ts_us < start_us, F.lit("before")).when(ts_us >= end_us, F.lit("after"))
    lag = F.when(ts_us < start_us, F.floor((start_us - ts_us) / 1_000_000)).otherwise(
        F.floor((ts_us - end_us) / 1_000_000)
    )
    return (
        payments.where(F.col(TX_DATETIME).isNotNull())
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .withColumn("lag_seconds", lag.cast("bigint"))
    )


def time_offset_check(payments: DataFrame, origin_unix: int = TIME_ORIGIN_UNIX) -> DataFrame:
    """Rows whose seconds or days offsets disagree with the timestamp, or are missing."""
    expected = F.floor((F.unix_micros(F.col(TX_DATETIME)) - F.lit(origin_unix * 1_000_000)) / 1_000_000).cast(
        "bigint"
    )
    seconds = F.col(TX_SECONDS)
    days = F.col(TX_DAYS)
    wrong = (
        seconds.isNull()
        | days.isNull()
        | (seconds.cast("bigint") != F.col("expected_seconds"))
        | (days.cast("bigint") != F.floor(seconds / F.lit(SECONDS_PER_DAY)))
    )
    return (
        payments.where(F.col(TX_DATETIME).isNotNull())
        .withColumn("expected_seconds", expected)
        .where(wrong)
    )


def transaction_rate(cleaned: DataFrame, mean_limit: float = 50, peak_limit: int = 400) -> DataFrame:
    """Mean and peak transactions per second against the load targets.

    Rows are counted per whole UTC second (one partial aggregate); the peak
    second is the earliest second holding the most rows.
    """
    per_second = (
        cleaned.where(F.col(TX_DATETIME).isNotNull())
        .groupBy(epoch_seconds(TX_DATETIME).alias("_s"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    span = per_second.agg(
        F.sum("_n").cast("bigint").alias("_rows"),
        (F.max("_s") - F.min("_s") + 1).alias("_span"),
        F.max("_n").cast("bigint").alias("peak_tps"),
        F.min_by("_s", F.struct((-F.col("_n")).alias("n"), F.col("_s").alias("s"))).alias("_peak_s"),
        F.count_if(F.col("_n") > peak_limit).cast("bigint").alias("busy_seconds"),
    )
    return span.select(
        F.try_divide(F.col("_rows").cast("double"), F.col("_span").cast("double")).alias("mean_tps"),
        "peak_tps",
        F.timestamp_seconds("_peak_s").alias("peak_second"),
        "busy_seconds",
        (F.try_divide(F.col("_rows").cast("double"), F.col("_span").cast("double")) <= mean_limit).alias("mean_ok"),
        (F.col("peak_tps") <= peak_limit).alias("peak_ok"),
    )


# Expected-result SQL (DuckDB), over a ``payments`` view. ``cleaned`` is the flagship clean.
_CLEANED = """cleaned AS (
  SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
         tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
  FROM payments WHERE customer_id >= 0 AND tx_amount > 0)"""

FILE_SUMMARY_SQL = f"""
WITH {_CLEANED}
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT tx_id) AS BIGINT) AS distinct_tx_ids,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(count(DISTINCT terminal_id) AS BIGINT) AS distinct_terminals,
       min(tx_datetime) AS first_time, max(tx_datetime) AS last_time,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_rows,
       sum(CAST(tx_amount AS DOUBLE)) AS amount_sum, avg(CAST(tx_amount AS DOUBLE)) AS amount_mean
FROM cleaned GROUP BY source_file
"""

DAILY_VOLUME_SQL = f"""
WITH {_CLEANED}
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(tx_datetime) / 86400000000) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_transactions,
       sum(CAST(tx_amount AS DOUBLE)) AS amount_sum,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM cleaned GROUP BY 1
"""

HOURLY_PATTERN_SQL = f"""
WITH {_CLEANED}
SELECT CAST(floor(epoch_us(tx_datetime) / 3600000000) % 24 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_transactions,
       count(*) FILTER (WHERE tx_is_fraud = 1) / count(*) AS fraud_rate
FROM cleaned WHERE tx_datetime IS NOT NULL GROUP BY 1
"""

FRAUD_BY_SCENARIO_SQL = f"""
WITH {_CLEANED}
SELECT tx_fraud_scenario, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_rows,
       sum(CAST(tx_amount AS DOUBLE)) AS amount_sum, avg(CAST(tx_amount AS DOUBLE)) AS amount_mean
FROM cleaned GROUP BY 1
"""

FRAUD_RATE_BY_FILE_SQL = f"""
WITH {_CLEANED}
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_rows,
       count(*) FILTER (WHERE tx_is_fraud = 1) / count(*) AS fraud_rate,
       coalesce(sum(CAST(tx_amount AS DOUBLE)) FILTER (WHERE tx_is_fraud = 1), 0.0) AS fraud_amount
FROM cleaned GROUP BY 1
"""

TERMINAL_ACTIVITY_SQL = f"""
WITH {_CLEANED}
SELECT terminal_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       sum(CAST(tx_amount AS DOUBLE)) AS amount_sum,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_transactions,
       min(tx_datetime) AS first_time, max(tx_datetime) AS last_time
FROM cleaned GROUP BY 1
"""

CUSTOMER_ACTIVITY_SQL = f"""
WITH {_CLEANED}
SELECT customer_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT terminal_id) AS BIGINT) AS terminals,
       sum(CAST(tx_amount AS DOUBLE)) AS amount_sum, avg(CAST(tx_amount AS DOUBLE)) AS amount_mean,
       stddev_samp(CAST(tx_amount AS DOUBLE)) AS amount_stddev,
       CAST(count(*) FILTER (WHERE tx_is_fraud = 1) AS BIGINT) AS fraud_transactions
FROM cleaned GROUP BY 1
"""

RARE_TERMINALS_SQL = f"""
WITH {_CLEANED}
SELECT terminal_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM cleaned WHERE terminal_id IS NOT NULL GROUP BY 1 HAVING count(*) < 5
"""

NEW_CUSTOMERS_SQL = f"""
WITH {_CLEANED},
seen AS (SELECT DISTINCT source_file, customer_id FROM cleaned WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(source_file) AS source_file FROM seen GROUP BY 1)
SELECT s.source_file, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE f.source_file = s.source_file) AS BIGINT) AS new_customers
FROM seen s JOIN firsts f USING (customer_id) GROUP BY s.source_file
"""

REPEATED_IDS_SQL = f"""
WITH {_CLEANED}
SELECT tx_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
FROM cleaned WHERE tx_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CROSS_FILE_COPIES_SQL = """
SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds, tx_time_in_days,
       tx_is_fraud, tx_fraud_scenario, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       CAST(count(*) AS BIGINT) AS rows, list_sort(list_distinct(list(source_file))) AS files
FROM payments
GROUP BY tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds, tx_time_in_days,
         tx_is_fraud, tx_fraud_scenario
HAVING count(DISTINCT source_file) >= 2
"""

LABEL_CONFLICT_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
                  tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file FROM payments)
SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds, tx_time_in_days,
       tx_fraud_scenario, source_file, CAST(count(*) AS BIGINT) AS rows
FROM d
GROUP BY tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds, tx_time_in_days,
         tx_fraud_scenario, source_file
HAVING count(*) > 1
"""

LATE_ROWS_SQL = """
WITH w AS (
  SELECT *, epoch_us(tx_datetime) AS ts_us,
         CAST(epoch_us(CAST(try_strptime(regexp_extract(source_file, '^(\\d{4}-\\d{2}-\\d{2})\\.txt$', 1), '%Y-%m-%d') AS TIMESTAMP)) AS BIGINT) AS start_us
  FROM payments WHERE tx_datetime IS NOT NULL
)
SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds, tx_time_in_days,
       tx_is_fraud, tx_fraud_scenario, source_file, line_no,
       CASE WHEN ts_us < start_us THEN 'before' ELSE 'after' END AS side,
       CAST(CASE WHEN ts_us < start_us THEN floor((start_us - ts_us) / 1000000)
                 ELSE floor((ts_us - start_us - 2592000000000) / 1000000) END AS BIGINT) AS lag_seconds
FROM w
WHERE ts_us < start_us OR ts_us >= start_us + 2592000000000
"""

TIME_OFFSET_MISMATCH_SQL = """
WITH e AS (
  SELECT *, CAST(floor((epoch_us(tx_datetime) - 1614556800000000) / 1000000) AS BIGINT) AS expected_seconds
  FROM payments WHERE tx_datetime IS NOT NULL
)
SELECT * FROM e
WHERE tx_time_in_seconds IS NULL OR tx_time_in_days IS NULL
   OR tx_time_in_seconds <> expected_seconds
   OR tx_time_in_days <> floor(tx_time_in_seconds / 86400)
"""

TRANSACTION_RATE_SQL = f"""
WITH {_CLEANED},
s AS (SELECT CAST(floor(epoch_us(tx_datetime) / 1000000) AS BIGINT) AS sec, count(*) AS n
      FROM cleaned WHERE tx_datetime IS NOT NULL GROUP BY 1),
a AS (SELECT sum(n) AS rows, max(sec) - min(sec) + 1 AS span, max(n) AS peak,
             arg_min(sec, (-n, sec)) AS peak_s, count(*) FILTER (WHERE n > 400) AS busy FROM s)
SELECT rows / span AS mean_tps, CAST(peak AS BIGINT) AS peak_tps, to_timestamp(peak_s) AS peak_second,
       CAST(busy AS BIGINT) AS busy_seconds, rows / span <= 50 AS mean_ok, peak <= 400 AS peak_ok
FROM a
"""
