"""Column profiling: counts, summary statistics, value frequencies and key checks.

Every profile is one aggregate over the table. Multi-column profiles unpivot
the columns with ``inline`` first so that all columns share one scan and one
shuffle. Frequency rankings use ``row_number() <= k`` over the value counts;
Spark plans that with a partial window-group limit before the shuffle, so no
task ever holds more than k values per column from each map partition, and
no global sort is needed for either end of the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.predicates import amount_ok, customer_ok
from paysift.operators.audit import COPIES, copy_groups
from paysift.operators.cleaning import clean_for_training
from paysift.schema import FREQUENCY_COLUMNS, NUMERIC_COLUMNS, SOURCE_FILE, TX_DATETIME, TX_ID


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, copies and NULLs included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value double)`` rows, keeping ``keep``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(*keep, F.inline(pairs))


def describe_columns(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Non-null count, mean, sample deviation, min and max of each numeric column.

    Typed rather than the strings of ``DataFrame.describe``. NaN sorts above
    every number and turns the mean and deviation into NaN.
    """
    aggs: list[Column] = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(c).cast("bigint").alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("non_null"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__sd").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in columns
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def value_counts(df: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """Rows per distinct value of each column; NULL and NaN are each one group.

    Values are widened to double (exact for the int and float columns).
    """
    return (
        _long_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def _ranked(counts: DataFrame, order: Sequence[Column], k: int, keep: Sequence[str] = ()) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keep, "column_name").orderBy(*order))
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(*keep, "column_name", F.col("rank").cast("int"), "value", "count")
    )


def _head_order() -> list[Column]:
    return [F.col("count").desc(), F.col("value").asc_nulls_last()]


def _tail_order() -> list[Column]:
    # Exactly the head order reversed: the tail of the descending list, rarest first.
    return [F.col("count").asc(), F.col("value").desc_nulls_first()]


def most_frequent(df: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column: count descending, value ascending, NULL last."""
    return _ranked(value_counts(df, columns), _head_order(), k)


def least_frequent(df: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS, k: int = 10) -> DataFrame:
    """The ``k`` rarest values per column, the most-frequent ordering read from its end."""
    return _ranked(value_counts(df, columns), _tail_order(), k)


def frequency_report(df: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS, k: int = 10) -> DataFrame:
    """Both ends of each column's frequency ranking, labelled ``head`` and ``tail``."""
    counts = value_counts(df, columns)
    head = _ranked(counts, _head_order(), k).withColumn("end", F.lit("head"))
    tail = _ranked(counts, _tail_order(), k).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("column_name", "end", "rank", "value", "count")


def column_frequency_report(payments: DataFrame) -> DataFrame:
    """Frequency check of the six profiled columns after the training clean."""
    return frequency_report(clean_for_training(payments))


def time_range(df: DataFrame, column: str = TX_DATETIME) -> DataFrame:
    """Earliest and latest non-NULL time; both NULL when every time is NULL."""
    return df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))


def column_completeness(df: DataFrame) -> DataFrame:
    """Name, short type name, position, non-null and null count of every column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).cast("bigint").alias("__rows")] + [
        F.count(F.col(f"`{f.name}`")).cast("bigint").alias(f"__nn{i}") for i, f in enumerate(fields)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(i + 1).cast("int").alias("position"),
                F.col(f"__nn{i}").alias("non_null"),
                (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def key_uniqueness(payments: DataFrame, key: str = TX_ID) -> DataFrame:
    """Whether the key repeats, on the raw rows and after the flagship clean. Removes nothing.

    Equal rows are grouped once; each key's raw rows are its groups' copies, its clean rows the
    groups that pass the rules.
    """
    stages = {"raw": F.sum(COPIES), "clean": F.count_if(customer_ok() & amount_ok())}
    per_key = copy_groups(payments).groupBy(key).agg(*[n.alias(stage) for stage, n in stages.items()])
    has_key, zero = F.col(key).isNotNull(), F.lit(0).cast("bigint")

    def counts(stage: str) -> Column:
        n = F.col(stage)
        return F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(n), zero).cast("bigint").alias("rows"),
            F.count_if(has_key & (n > 0)).cast("bigint").alias("distinct_ids"),
            F.count_if(has_key & (n > 1)).cast("bigint").alias("repeated_ids"),
            F.coalesce(F.sum(F.when(~has_key, n)), zero).cast("bigint").alias("null_ids"),
        )

    rows = per_key.agg(F.array(*map(counts, stages)).alias("stages")).select(F.inline("stages"))
    return rows.withColumn("is_unique", (F.col("repeated_ids") == 0) & (F.col("null_ids") == 0))


def before_after_profile(payments: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Non-null count, min, max and mean of each numeric column before and after the flagship clean.

    Equal rows are grouped once: all their copies count before, one of each passing group after.
    """
    kept = F.when(customer_ok() & amount_ok(), 1).otherwise(0)
    groups = copy_groups(payments).withColumn("_kept", kept)

    def stats(name: str) -> Column:
        value = F.col(name).cast("double")
        fields = [F.lit(name).alias("column_name")]
        for suffix, times in (("before", F.col(COPIES)), ("after", F.col("_kept"))):
            own = F.when(times > 0, value)
            n = F.coalesce(F.sum(F.when(own.isNotNull(), times)), F.lit(0)).cast("bigint")
            fields += [
                n.alias(f"non_null_{suffix}"),
                F.min(own).alias(f"min_{suffix}"),
                F.max(own).alias(f"max_{suffix}"),
                F.try_divide(F.sum(own * times), n.cast("double")).alias(f"mean_{suffix}"),
            ]
        return F.struct(*fields)

    ends = [f"{stat}_{suffix}" for stat in ("non_null", "min", "max", "mean") for suffix in ("before", "after")]
    return groups.agg(F.array(*map(stats, columns)).alias("_s")).select(F.inline("_s")).select("column_name", *ends)


def profile_batch(payments: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per file and numeric column, after the training clean: counts, range, mean,
    sample deviation and the most frequent value (ties to the smallest).

    Values are counted once per (file, column, value). The deviation is summed from each value's
    distance to the mean, so that it is right for large values close to each other too.
    """
    rows = clean_for_training(payments)
    v, c = F.col("value"), F.col("c")
    present = v.isNotNull()
    keys = [SOURCE_FILE, "column_name"]
    counts = _long_values(rows, columns, keep=[SOURCE_FILE]).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(present, c)), F.lit(0)).cast("bigint").alias("non_null"),
        F.count_if(present).cast("bigint").alias("distinct_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        (F.sum(F.when(present, v * c)) / F.sum(F.when(present, c))).alias("mean"),
        F.min_by(F.when(present, v), F.when(present, F.struct((-c).alias("nc"), v.alias("v")))).alias("top_value"),
        F.max(F.when(present, c)).cast("bigint").alias("top_count"),
    )
    apart = counts.join(stats.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("_squares")
    )
    deviation = F.when(F.col("non_null") >= 2, F.sqrt(F.col("_squares") / (F.col("non_null") - 1)))
    return stats.join(apart, keys).select(
        *keys, "non_null", "distinct_values", "min_value", "max_value", "mean", deviation.alias("stddev"), "top_value", "top_count"
    )


# Expected-result SQL (DuckDB), over a ``payments`` view.
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM payments"

TIME_RANGE_SQL = "SELECT min(tx_datetime) AS earliest, max(tx_datetime) AS latest FROM payments"


def _describe_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS non_null, "
        f"avg(CAST({col} AS DOUBLE)) AS mean, stddev_samp(CAST({col} AS DOUBLE)) AS stddev, "
        f"min(CAST({col} AS DOUBLE)) AS min_value, max(CAST({col} AS DOUBLE)) AS max_value FROM payments"
    )


COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in NUMERIC_COLUMNS)

VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS count "
    f"FROM payments GROUP BY 1, 2"
    for c in FREQUENCY_COLUMNS
)

TOP_VALUES_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank
  FROM ({VALUE_FREQUENCIES_SQL})
) WHERE rank <= 10
"""

BOTTOM_VALUES_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count ASC, value DESC NULLS FIRST) AS rank
  FROM ({VALUE_FREQUENCIES_SQL})
) WHERE rank <= 10
"""

KEY_REPEATS_SQL = """
WITH c AS (SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
                  tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
           FROM payments WHERE customer_id >= 0 AND tx_amount > 0),
raw AS (SELECT tx_id, count(*) AS n FROM payments GROUP BY tx_id),
cln AS (SELECT tx_id, count(*) AS n FROM c GROUP BY tx_id),
s AS (
  SELECT 'raw' AS stage, CAST(sum(n) AS BIGINT) AS rows, CAST(count(tx_id) AS BIGINT) AS distinct_ids,
         CAST(count(*) FILTER (WHERE tx_id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
         CAST(coalesce(sum(n) FILTER (WHERE tx_id IS NULL), 0) AS BIGINT) AS null_ids FROM raw
  UNION ALL
  SELECT 'clean', CAST(sum(n) AS BIGINT), CAST(count(tx_id) AS BIGINT),
         CAST(count(*) FILTER (WHERE tx_id IS NOT NULL AND n > 1) AS BIGINT),
         CAST(coalesce(sum(n) FILTER (WHERE tx_id IS NULL), 0) AS BIGINT) FROM cln
)
SELECT *, repeated_ids = 0 AND null_ids = 0 AS is_unique FROM s
"""

COLUMN_COMPLETENESS_SQL = """
SELECT column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
                      WHEN 'TINYINT' THEN 'tinyint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS position,
       CAST(non_null AS BIGINT) AS non_null, CAST(n - non_null AS BIGINT) AS nulls
FROM information_schema.columns
JOIN (SELECT count(*) AS n,
             unnest(map_values(map {
               'tx_id': count(tx_id), 'tx_datetime': count(tx_datetime), 'customer_id': count(customer_id),
               'terminal_id': count(terminal_id), 'tx_amount': count(tx_amount),
               'tx_time_in_seconds': count(tx_time_in_seconds), 'tx_time_in_days': count(tx_time_in_days),
               'tx_is_fraud': count(tx_is_fraud), 'tx_fraud_scenario': count(tx_fraud_scenario),
               'source_file': count(source_file), 'line_no': count(line_no)})) AS non_null,
             unnest(map_keys(map {
               'tx_id': 0, 'tx_datetime': 0, 'customer_id': 0, 'terminal_id': 0, 'tx_amount': 0,
               'tx_time_in_seconds': 0, 'tx_time_in_days': 0, 'tx_is_fraud': 0, 'tx_fraud_scenario': 0,
               'source_file': 0, 'line_no': 0})) AS cname
      FROM payments) c ON c.cname = column_name
WHERE table_name = 'payments'
"""


def _before_after_sql(col: str) -> str:
    cleaned = (
        "(SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds, "
        "tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file FROM payments "
        "WHERE customer_id >= 0 AND tx_amount > 0)"
    )
    v = f"CAST({col} AS DOUBLE)"
    return (
        f"SELECT '{col}' AS column_name, "
        f"(SELECT CAST(count({col}) AS BIGINT) FROM payments) AS non_null_before, "
        f"(SELECT CAST(count({col}) AS BIGINT) FROM {cleaned}) AS non_null_after, "
        f"(SELECT min({v}) FROM payments) AS min_before, (SELECT min({v}) FROM {cleaned}) AS min_after, "
        f"(SELECT max({v}) FROM payments) AS max_before, (SELECT max({v}) FROM {cleaned}) AS max_after, "
        f"(SELECT avg({v}) FROM payments) AS mean_before, (SELECT avg({v}) FROM {cleaned}) AS mean_after"
    )


BEFORE_AFTER_SQL = "\nUNION ALL\n".join(_before_after_sql(c) for c in NUMERIC_COLUMNS)

_TRAINING_ROWS = """(
  SELECT * FROM (
    SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
           tx_time_in_days, max(tx_is_fraud) AS tx_is_fraud, tx_fraud_scenario, source_file
    FROM (SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
                 tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file FROM payments)
    GROUP BY ALL HAVING count(*) = 1)
  WHERE customer_id >= 0 AND tx_amount > 0)"""


def _batch_profile_sql(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return (
        f"SELECT source_file, '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS non_null, "
        f"CAST(count(DISTINCT {v}) AS BIGINT) AS distinct_values, min({v}) AS min_value, max({v}) AS max_value, "
        f"avg({v}) AS mean, stddev_samp({v}) AS stddev, "
        f"(SELECT v FROM (SELECT {v} AS v, count(*) AS c FROM {_TRAINING_ROWS} i "
        f" WHERE i.source_file = o.source_file AND {col} IS NOT NULL GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) AS top_value, "
        f"(SELECT max(c) FROM (SELECT count(*) AS c FROM {_TRAINING_ROWS} i "
        f" WHERE i.source_file = o.source_file AND {col} IS NOT NULL GROUP BY {v})) AS top_count "
        f"FROM {_TRAINING_ROWS} o GROUP BY source_file"
    )


BATCH_PROFILE_SQL = "\nUNION ALL\n".join(_batch_profile_sql(c) for c in NUMERIC_COLUMNS)

_TRAINING_FREQUENCIES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS count "
    f"FROM {_TRAINING_ROWS} GROUP BY 1, 2"
    for c in FREQUENCY_COLUMNS
)

TRAINING_FREQUENCY_ENDS_SQL = f"""
SELECT column_name, 'head' AS "end", CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank
  FROM ({_TRAINING_FREQUENCIES})) WHERE rank <= 10
UNION ALL
SELECT column_name, 'tail', CAST(rank AS INTEGER), value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count ASC, value DESC NULLS FIRST) AS rank
  FROM ({_TRAINING_FREQUENCIES})) WHERE rank <= 10
"""
