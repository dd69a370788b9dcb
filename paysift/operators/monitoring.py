"""Watching fraud models and the online payment system from batch to batch and day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.running import percentile_buckets, running_totals
from paysift.functions.shared import shared_folder
from paysift.functions.timeutil import utc_date
from paysift.operators.cleaning import clean_transactions
from paysift.operators.scoring import DEFAULT_THRESHOLD, LATEST_SCORES_SQL, score_latest
from paysift.schema import CUSTOMER_ID, SOURCE_FILE, TX_ID, TX_IS_FRAUD

FILE_KEY = ["model", SOURCE_FILE]


def model_monitor(payments: DataFrame, scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model and batch file: scored and flagged payments, F1, and the drift of its scores.

    Drift is the largest difference between the shares of payments with at most some score in this
    file and in the model's first file by name (the Kolmogorov-Smirnov distance).
    """
    shared_folder(payments.sparkSession)
    rows = clean_transactions(payments).select(TX_ID, SOURCE_FILE, TX_IS_FRAUD)
    points = (
        rows.join(score_latest(scores), [TX_ID, SOURCE_FILE])
        .groupBy(*FILE_KEY, "score")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(TX_IS_FRAUD) == 1).alias("fraud"),
            F.count_if(F.col(TX_IS_FRAUD) == 0).alias("legitimate"),
        )
        .checkpoint()
    )
    flagged = F.col("score") >= threshold

    def total(column: str, where):
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    tp, fp, fn = total("fraud", flagged), total("legitimate", flagged), total("fraud", ~flagged)
    per_file = points.groupBy(*FILE_KEY).agg(
        F.sum("n").alias("scored"),
        total("n", flagged).alias("flagged"),
        F.try_divide(2.0 * tp, (2 * tp + fp + fn).cast("double")).alias("f1"),
    )
    of_model = Window.partitionBy("model")
    sizes = per_file.select(
        *FILE_KEY,
        "scored",
        F.min(SOURCE_FILE).over(of_model).alias("first"),
        F.min_by("scored", SOURCE_FILE).over(of_model).alias("first_scored"),
    )
    # Every later file is laid over the points of the first.
    later = sizes.where(F.col(SOURCE_FILE) != F.col("first")).select(*FILE_KEY, "first")
    first = points.select("model", F.col(SOURCE_FILE).alias("first"), "score", F.col("n").alias("n_first"))
    laid = (
        points.join(later, FILE_KEY, "left_semi")
        .select(*FILE_KEY, "score", "n")
        .unionByName(later.join(first, ["model", "first"]).drop("first"), allowMissingColumns=True)
        .fillna(0, ["n", "n_first"])
    )
    summed = running_totals(
        percentile_buckets(laid, FILE_KEY, "score"), FILE_KEY, "score", {"up_to": "n", "first_up_to": "n_first"}
    )
    apart = F.abs(F.col("up_to") / F.col("scored") - F.col("first_up_to") / F.col("first_scored"))
    drift = summed.join(sizes, FILE_KEY).groupBy(*FILE_KEY).agg(F.max(apart).alias("drift"))
    return per_file.join(drift, FILE_KEY, "left").fillna(0.0, ["drift"]).select(*FILE_KEY, "scored", "flagged", "f1", "drift")


def false_block_churn(
    payments: DataFrame, scores: DataFrame, model: str = "fraud-v1", threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per scored batch file: customers gone by the next file, with and without a wrongly blocked payment.

    A legitimate payment that ``model`` scores at ``threshold`` or above is wrongly blocked. The
    last file has no next one and isn't judged.
    """
    shared_folder(payments.sparkSession)
    given = score_latest(scores.where(F.col("model") == model)).select(TX_ID, SOURCE_FILE, "score")
    wrong = F.coalesce((F.col("score") >= threshold) & (F.col(TX_IS_FRAUD) == 0), F.lit(False))
    customers = (
        clean_transactions(payments)
        .join(given, [TX_ID, SOURCE_FILE], "left")
        .groupBy(SOURCE_FILE, CUSTOMER_ID)
        .agg(F.bool_or(wrong).alias("wrongly_blocked"))
        .checkpoint()
    )
    # A few rows: one for each file.
    files = payments.select(SOURCE_FILE).distinct()
    following = files.withColumn("next_file", F.lead(SOURCE_FILE).over(Window.orderBy(SOURCE_FILE)))
    judged = following.where("next_file is not null").join(given, SOURCE_FILE, "left_semi")
    still = customers.select(F.col(SOURCE_FILE).alias("next_file"), CUSTOMER_ID, F.lit(True).alias("still"))
    return (
        customers.join(judged, SOURCE_FILE)
        .join(still, ["next_file", CUSTOMER_ID], "left")
        .groupBy(SOURCE_FILE, "wrongly_blocked")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("still").isNull()).alias("gone"))
        .withColumn("churn", F.col("gone") / F.col("customers"))
    )


def verdict_response_times(events: DataFrame) -> DataFrame:
    """Per UTC day: mean and longest time from a payment's arrival to its verdict, and from sending to confirmation.

    Only the earliest message of each kind counts for a payment, so repeats, retries and the order
    of delivery change nothing. Days are those of the starting message.
    """
    spans = {"verdict": ("received", "verdict"), "confirmation": ("sent", "confirmed")}
    kinds = [kind for span in spans.values() for kind in span]
    times = events.where(F.col("event").isin(kinds)).groupBy(TX_ID).agg(
        *[F.min(F.when(F.col("event") == kind, F.col("event_time"))).alias(kind) for kind in kinds]
    )
    measures = [
        F.struct(F.lit(name).alias("measure"), F.col(start).alias("start"), F.col(end).alias("end"))
        for name, (start, end) in spans.items()
    ]
    seconds = (F.unix_micros("end") - F.unix_micros("start")) / 1e6
    return (
        times.select(F.inline(F.array(*measures)))
        .where("start is not null")
        .groupBy("measure", utc_date("start").alias("day"))
        .agg(
            F.count("*").alias("payments"),
            F.count("end").alias("answered"),
            F.avg(seconds).alias("mean_seconds"),
            F.max(seconds).alias("peak_seconds"),
        )
    )


# Expected-result SQL (DuckDB) over ``payments``, ``scores`` and ``payment_events`` views.
_CLEANED = f"""
latest AS ({LATEST_SCORES_SQL}),
cleaned AS (
  SELECT DISTINCT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
         tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
  FROM payments WHERE customer_id >= 0 AND tx_amount > 0)
"""

MODEL_DRIFT_SQL = f"""
WITH {_CLEANED},
scored AS (SELECT model, source_file, score, tx_is_fraud AS y FROM cleaned JOIN latest USING (tx_id, source_file)),
files AS (
  SELECT model, source_file, count(*) AS scored, count(*) FILTER (WHERE score >= 0.5) AS flagged,
         count(*) FILTER (WHERE score >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND y = 1) AS fn
  FROM scored GROUP BY ALL),
firsts AS (SELECT model, min(source_file) AS first FROM files GROUP BY model),
marks AS (
  SELECT f.model, f.source_file, s.score, s.source_file = f.source_file AS own
  FROM files f JOIN firsts USING (model) JOIN scored s ON s.model = f.model AND s.source_file IN (f.source_file, first)
  WHERE f.source_file <> first),
shares AS (
  SELECT model, source_file,
         count(*) FILTER (WHERE own) OVER upto / count(*) FILTER (WHERE own) OVER whole
         - count(*) FILTER (WHERE NOT own) OVER upto / count(*) FILTER (WHERE NOT own) OVER whole AS apart
  FROM marks WINDOW upto AS (PARTITION BY model, source_file ORDER BY score), whole AS (PARTITION BY model, source_file))
SELECT model, source_file, scored, flagged,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       coalesce((SELECT max(abs(apart)) FROM shares s WHERE s.model = f.model AND s.source_file = f.source_file), 0.0) AS drift
FROM files f
"""

CHURN_AFTER_FALSE_BLOCKS_SQL = f"""
WITH {_CLEANED},
v1 AS (SELECT * FROM latest WHERE model = 'fraud-v1'),
files AS (SELECT source_file, lead(source_file) OVER (ORDER BY source_file) AS next FROM (SELECT DISTINCT source_file FROM payments)),
seen AS (
  SELECT c.source_file, customer_id, coalesce(bool_or(score >= 0.5 AND tx_is_fraud = 0), false) AS wrongly_blocked
  FROM cleaned c LEFT JOIN v1 USING (tx_id, source_file) GROUP BY ALL)
SELECT s.source_file, s.wrongly_blocked, count(*) AS customers, count(*) FILTER (WHERE n.customer_id IS NULL) AS gone,
       count(*) FILTER (WHERE n.customer_id IS NULL) / count(*) AS churn
FROM seen s JOIN files f USING (source_file) LEFT JOIN seen n ON n.source_file = f.next AND n.customer_id = s.customer_id
WHERE f.next IS NOT NULL AND s.source_file IN (SELECT source_file FROM v1)
GROUP BY ALL
"""

RESPONSE_TIMES_SQL = """
WITH t AS (SELECT tx_id, event, min(event_time) AS at FROM payment_events GROUP BY ALL),
m AS (
  SELECT CASE s.event WHEN 'received' THEN 'verdict' ELSE 'confirmation' END AS measure, epoch_us(s.at) AS a, epoch_us(e.at) AS b
  FROM t s LEFT JOIN t e ON e.tx_id = s.tx_id AND e.event = CASE s.event WHEN 'received' THEN 'verdict' ELSE 'confirmed' END
  WHERE s.event IN ('received', 'sent'))
SELECT measure, DATE '1970-01-01' + CAST(floor(a / 86400000000) AS INTEGER) AS day, count(*) AS payments, count(b) AS answered,
       avg((b - a) / 1e6) AS mean_seconds, max((b - a) / 1e6) AS peak_seconds
FROM m GROUP BY ALL
"""
