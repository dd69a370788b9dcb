"""What the order of a customer's payments gives away: card tests and bursts.

A customer's payments are never handled as one group. Time is cut into spans, each worked on alone, and
only what reaches over the edge of a span is carried into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.schema import CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_DATETIME, TX_ID, TX_IS_FRAUD

#: Stolen cards are tried with payments of at most SMALL before one of at least LARGE.
SMALL, LARGE, LEAST_TESTS = 20.0, 100.0, 2
#: Hours before the large payment in which tests count, and hours without a payment that end a burst.
TEST_HOURS, IDLE_HOURS = 24, 1
HOUR = 3_600_000_000
#: Test windows in one span of a customer's time.
WINDOWS = 8


def single_payments(cleaned: DataFrame) -> DataFrame:
    """Each payment once, though two files may hold it or its label may differ; it is fraud if any copy is.

    Payments without a time or with a NaN amount are left out.
    """
    whole = cleaned.where(F.col(TX_DATETIME).isNotNull() & ~F.isnan(TX_AMOUNT))
    return whole.groupBy(CUSTOMER_ID, TX_DATETIME, TX_ID, TERMINAL_ID, TX_AMOUNT).agg(F.max(TX_IS_FRAUD).alias(TX_IS_FRAUD))


def card_testing_runs(
    cleaned: DataFrame, small: float = SMALL, large: float = LARGE, least: int = LEAST_TESTS, hours: int = TEST_HOURS
) -> DataFrame:
    """Large payments right after a run of small ones by the same customer.

    A run is made of the small payments since the customer's last one that wasn't small, none of them
    more than ``hours`` before the large payment. Payments at the same time are ordered by id, terminal and amount.
    """
    at, reach = F.unix_micros(TX_DATETIME), hours * HOUR
    spans = F.array_distinct(F.array(*[F.floor((at + more) / F.lit(WINDOWS * reach)) for more in (0, reach)]))
    rows = single_payments(cleaned).select("*", at.alias("at"), (F.col(TX_AMOUNT) <= small).alias("small"), F.explode(spans).alias("span"))
    span = [CUSTOMER_ID, "span"]
    earlier = Window.partitionBy(*span).orderBy("at", TX_ID, TERMINAL_ID, TX_AMOUNT).rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.withColumn("run", F.coalesce(F.count_if(~F.col("small")).over(earlier), F.lit(0)))
    # Each run ends with the one payment that isn't small.
    end = F.max(F.when(~F.col("small"), F.col("at"))).over(Window.partitionBy(*span, "run"))
    test = F.col("small") & (F.col("at") >= F.col("end") - reach)
    last = [TX_ID, TX_DATETIME, TERMINAL_ID, TX_AMOUNT, TX_IS_FRAUD]
    return (
        runs.withColumn("end", end)
        .groupBy(*span, "run", "end")
        .agg(
            F.max(F.when(~F.col("small"), F.struct(*last))).alias("last"),
            F.count_if(test).alias("tests"),
            F.min(F.when(test, F.col(TX_DATETIME))).alias("first_test"),
            F.sum(F.when(test, F.col(TX_AMOUNT).cast("double"))).alias("tested_amount"),
        )
        .where((F.col(f"last.{TX_AMOUNT}") >= large) & (F.col("tests") >= least))
        .where(F.floor(F.col("end") / F.lit(WINDOWS * reach)) == F.col("span"))
        .select(CUSTOMER_ID, "last.*", "tests", "first_test", "tested_amount")
    )


def payment_sessions(cleaned: DataFrame, idle_hours: int = IDLE_HOURS) -> DataFrame:
    """Bursts of a customer's payments: more than ``idle_hours`` without one start the next burst.

    Bursts are found within each day first, then joined where they go on after midnight.
    """
    day = F.floor(F.unix_micros(TX_DATETIME) / F.lit(24 * HOUR))
    totals = {"payments": F.lit(1), "amount": F.col(TX_AMOUNT).cast("double"), "fraud": F.col(TX_IS_FRAUD).eqNullSafe(1).cast("int")}
    idle = F.lit(idle_hours * 3600)
    parts = (
        single_payments(cleaned)
        .groupBy(CUSTOMER_ID, day.alias("day"), F.session_window(TX_DATETIME, f"{idle_hours} hours"))
        .agg(
            F.min(TX_DATETIME).alias("first"), F.max(TX_DATETIME).alias("last"),
            *[F.sum(value).alias(name) for name, value in totals.items()],
        )
    )
    lasting = (F.unix_micros("last") - F.unix_micros("first")) / 1e6 + idle
    return (
        parts.groupBy(CUSTOMER_ID, F.session_window("first", F.make_interval(secs=lasting)))
        .agg(F.min("first").alias("started"), F.max("last").alias("ended"), *[F.sum(name).alias(name) for name in totals])
        .drop("session_window")
    )


# Expected-result SQL (DuckDB), over a ``payments`` view.
_SINGLE = """single AS (
  SELECT customer_id, tx_datetime, tx_id, terminal_id, tx_amount, max(tx_is_fraud) AS tx_is_fraud
  FROM payments
  WHERE customer_id >= 0 AND tx_amount > 0 AND NOT isnan(tx_amount) AND tx_datetime IS NOT NULL
  GROUP BY ALL)"""

CARD_TESTS_SQL = f"""
WITH {_SINGLE}, placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY tx_datetime, tx_id NULLS FIRST,
         terminal_id NULLS FIRST, tx_amount) AS place
  FROM single),
ends AS (
  SELECT *, coalesce(max(CASE WHEN tx_amount > {SMALL} THEN place END) OVER (
         PARTITION BY customer_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM placed)
SELECT e.customer_id, e.tx_id, e.tx_datetime, e.terminal_id, e.tx_amount, e.tx_is_fraud, count(*) AS tests,
       min(t.tx_datetime) AS first_test, sum(CAST(t.tx_amount AS DOUBLE)) AS tested_amount
FROM ends e JOIN placed t ON t.customer_id = e.customer_id AND t.place > e.earlier AND t.place < e.place
     AND t.tx_datetime >= e.tx_datetime - INTERVAL {TEST_HOURS} HOUR
WHERE e.tx_amount >= {LARGE}
GROUP BY e.place, e.customer_id, e.tx_id, e.tx_datetime, e.terminal_id, e.tx_amount, e.tx_is_fraud
HAVING count(*) >= {LEAST_TESTS}
"""

PAYMENT_BURSTS_SQL = f"""
WITH {_SINGLE}, marked AS (
  SELECT *, CASE WHEN tx_datetime - lag(tx_datetime) OVER (PARTITION BY customer_id ORDER BY tx_datetime)
         <= INTERVAL {IDLE_HOURS} HOUR THEN 0 ELSE 1 END AS begins
  FROM single),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS burst FROM marked)
SELECT customer_id, min(tx_datetime) AS started, max(tx_datetime) AS ended, count(*) AS payments,
       sum(CAST(tx_amount AS DOUBLE)) AS amount, count(*) FILTER (tx_is_fraud = 1) AS fraud
FROM numbered GROUP BY customer_id, burst
"""
