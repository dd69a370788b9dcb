"""Stage audits: how many rows each cleaning rule removed, per file and overall.

Counting after every stage separately costs one scan and one deduplication
per stage. Here the rows are grouped once by the full
deduplication key with a copy count; every stage count then follows from one
small second aggregate:

* rows entering stage 1 = sum of copies
* rows after stage 1    = number of groups
* rows after stage 2    = groups whose customer passes
* rows after stage 3    = groups whose customer and amount pass

so a row that breaks several rules is charged to the first one. That is one
scan and one wide shuffle for all counts, overall or per file.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paysift.functions.predicates import amount_bad, amount_ok, customer_bad, customer_ok, weighted_count
from paysift.functions.replicate import replicate_rows
from paysift.functions.shared import shared_folder
from paysift.schema import BATCH_COLUMNS, SOURCE_FILE, STAGES, TEXT_SCHEMA, TX_DATETIME
from paysift.operators.cleaning import (
    drop_exact_duplicates,
    drop_negative_customers,
    drop_nonpositive_amounts,
)

COPIES = "copies"


def copy_groups(df: DataFrame, columns: Sequence[str] = BATCH_COLUMNS) -> DataFrame:
    """One row per distinct value of ``columns`` with the number of ``copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def stage_totals(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows entering stage 1 and leaving stages 1-3, from copy groups, per ``by`` key."""
    ok_customer = customer_ok()
    return groups.groupBy(*by).agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("_in"),
        F.count(F.lit(1)).cast("bigint").alias("_s1"),
        F.count_if(ok_customer).cast("bigint").alias("_s2"),
        F.count_if(ok_customer & amount_ok()).cast("bigint").alias("_s3"),
    )


def stages_as_rows(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """One ``(stage_no, stage, rows_before, rows_after, rows_removed)`` row per stage and key."""
    stage_rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("stage_no"),
                F.lit(name).alias("stage"),
                F.col(before).alias("rows_before"),
                F.col(after).alias("rows_after"),
            )
            for i, (name, before, after) in enumerate(
                zip(STAGES, ["_in", "_s1", "_s2"], ["_s1", "_s2", "_s3"])
            )
        ]
    )
    return totals.select(*by, F.inline(stage_rows)).withColumn(
        "rows_removed", F.col("rows_before") - F.col("rows_after")
    )


def stage_audit(df: DataFrame) -> DataFrame:
    """Rows before, after and removed for each of the three stages, over all files."""
    totals = stage_totals(copy_groups(df), [])
    return stages_as_rows(totals, [])


def file_audit(df: DataFrame) -> DataFrame:
    """The three stage counts for each ``source_file``; they sum to :func:`stage_audit`."""
    totals = stage_totals(copy_groups(df), [SOURCE_FILE])
    return stages_as_rows(totals, [SOURCE_FILE])


def listed_file_stage_counts(files: DataFrame, groups: DataFrame) -> DataFrame:
    """Per-file stage rows from copy groups, with zero counts for listed files that have no rows.

    ``files`` holds one ``source_file`` column, for example the batch files a
    run was asked to clean; a header-only file still gets its stage records.
    """
    totals = stage_totals(groups, [SOURCE_FILE])
    filled = files.select(SOURCE_FILE).distinct().join(totals, SOURCE_FILE, "left").select(
        SOURCE_FILE, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ["_in", "_s1", "_s2", "_s3"]]
    )
    return stages_as_rows(filled, [SOURCE_FILE])


def timed_stage_audit(
    spark: SparkSession,
    df: DataFrame,
    rules: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]] | None = None,
) -> DataFrame:
    """Apply rules one at a time, counting and timing each stage.

    This is the opt-in, slower audit for arbitrary rules: one count action per
    stage. Each stage's output count is the next one's input count. Returns
    ``(stage_no, stage, rows_before, rows_after, rows_removed, seconds)``.
    """
    if rules is None:
        rules = [
            (STAGES[0], drop_exact_duplicates),
            (STAGES[1], drop_negative_customers),
            (STAGES[2], drop_nonpositive_amounts),
        ]
    records = []
    shared_folder(spark)
    current = df.checkpoint()
    before = current.count()
    for i, (name, rule) in enumerate(rules, start=1):
        started = time.perf_counter()
        current = current.transform(rule).checkpoint()
        after = current.count()
        records.append((i, name, before, after, before - after, time.perf_counter() - started))
        before = after
    schema = T.StructType(
        [
            T.StructField("stage_no", T.IntegerType()),
            T.StructField("stage", T.StringType()),
            T.StructField("rows_before", T.LongType()),
            T.StructField("rows_after", T.LongType()),
            T.StructField("rows_removed", T.LongType()),
            T.StructField("seconds", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(records, schema)


def rule_violation_counts(df: DataFrame) -> DataFrame:
    """Per file, rows breaking each rule on its own; a row counts under every rule it breaks."""
    groups = copy_groups(df)
    copies = F.col(COPIES)
    return groups.groupBy(SOURCE_FILE).agg(
        F.sum(copies).cast("bigint").alias("rows"),
        F.sum(copies - 1).cast("bigint").alias("duplicate_rows"),
        weighted_count(customer_bad(), copies).alias("bad_customer"),
        weighted_count(amount_bad(), copies).alias("bad_amount"),
        weighted_count(F.col(TX_DATETIME).isNull(), copies).alias("null_time"),
    )


def rejected_from_groups(groups: DataFrame) -> DataFrame:
    """Quarantine rows from copy groups (the nine values, ``source_file``, ``copies``).

    A group of m equal rows yields m-1 ``duplicate`` rows; its kept copy is
    charged to ``negative_customer`` or else ``nonpositive_amount`` when it
    fails that rule.
    """
    duplicates = replicate_rows(
        groups.where(F.col(COPIES) > 1).select(*BATCH_COLUMNS, (F.col(COPIES) - 1).alias(COPIES)),
        COPIES,
        spread_by=[SOURCE_FILE],
    ).withColumn("reason", F.lit("duplicate"))
    kept_reason = (
        F.when(customer_bad(), F.lit("negative_customer"))
        .when(amount_bad(), F.lit("nonpositive_amount"))
    )
    failed = groups.select(*BATCH_COLUMNS, kept_reason.alias("reason")).where(F.col("reason").isNotNull())
    return duplicates.unionByName(failed)


def rejected_rows(df: DataFrame) -> DataFrame:
    """Quarantine: every row the flagship clean removes, with the rule charged.

    Rejected plus kept rows equal the input rows per file.
    """
    return rejected_from_groups(copy_groups(df))


def write_quarantine(rejected: DataFrame, path: str, files: DataFrame) -> None:
    """Store quarantined rows partitioned by file, replacing those of all ``files`` of the run.

    Each file also gets a row without a reason, so that one with nothing removed replaces its
    earlier rows too. ``read_quarantine`` leaves these rows out.
    """
    cleaned = files.select(SOURCE_FILE).distinct()
    (
        rejected.unionByName(cleaned, allowMissingColumns=True).hint("rebalance", SOURCE_FILE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the latest clean of each file removed."""
    schema = T.StructType([*TEXT_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField(SOURCE_FILE, T.StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Published stage records (a log table written by earlier cleaning runs)
# ---------------------------------------------------------------------------


def _distinct_records(stage_log: DataFrame) -> DataFrame:
    # Records equal in run and stage are copies of one record.
    return stage_log.dropDuplicates(["run_id", "stage_no"])


def audit_chain_check(stage_log: DataFrame) -> DataFrame:
    """Validate each run's records: complete, chained, and removed = before - after."""
    records = _distinct_records(stage_log)
    by_stage = Window.partitionBy("run_id").orderBy("stage_no")
    linked = records.withColumn("_prev_after", F.lag("rows_after").over(by_stage)).withColumn(
        "_link_ok",
        (F.col("rows_removed") == F.col("rows_before") - F.col("rows_after"))
        & (F.col("_prev_after").isNull() | (F.col("rows_before") == F.col("_prev_after"))),
    )
    return linked.groupBy("run_id").agg(
        F.min(SOURCE_FILE).alias(SOURCE_FILE),
        F.count(F.lit(1)).cast("bigint").alias("stages"),
        (F.size(F.array_intersect(F.collect_set("stage_no"), F.array(F.lit(1), F.lit(2), F.lit(3)))) == 3).alias(
            "complete"
        ),
        F.bool_and("_link_ok").alias("chain_ok"),
        F.max(F.when(F.col("stage_no") == 1, F.col("rows_before"))).cast("bigint").alias("input_rows"),
        F.max_by("rows_after", "stage_no").cast("bigint").alias("output_rows"),
        F.sum("seconds").cast("double").alias("total_seconds"),
    )


def latest_complete_runs(stage_log: DataFrame) -> DataFrame:
    """Per file, the stage records of its latest complete run (all three stages present).

    Runs are ordered by the time of their last record, then by run id.
    """
    records = _distinct_records(stage_log)
    runs = records.groupBy("run_id", SOURCE_FILE).agg(
        F.max("logged_at").alias("_last"), F.count_if(F.col("stage_no").isin(1, 2, 3)).alias("_stages")
    )
    chosen = (
        runs.where(F.col("_stages") == 3)
        .groupBy(SOURCE_FILE)
        .agg(F.max_by("run_id", F.struct("_last", "run_id")).alias("run_id"))
    )
    return records.join(chosen, ["run_id", SOURCE_FILE], "left_semi")


def audit_reconciliation(stage_log: DataFrame, staged: DataFrame) -> DataFrame:
    """Published stage records beside a fresh audit of the staged rows, per file and stage.

    For every file in either source: the published counts of its latest
    complete run, the counts the staged rows give now, and both removal shares
    (removed / rows before), so batches whose staged copy and published log
    disagree stand out. Missing sides are NULL.
    """
    published = latest_complete_runs(stage_log).select(
        SOURCE_FILE,
        "stage_no",
        "stage",
        F.col("rows_before").alias("published_before"),
        F.col("rows_after").alias("published_after"),
        F.col("rows_removed").alias("published_removed"),
    )
    fresh = file_audit(staged).select(
        SOURCE_FILE,
        "stage_no",
        F.col("stage").alias("_stage"),
        F.col("rows_before").alias("staged_before"),
        F.col("rows_after").alias("staged_after"),
        F.col("rows_removed").alias("staged_removed"),
    )
    joined = published.join(fresh, [SOURCE_FILE, "stage_no"], "full")
    return joined.select(
        SOURCE_FILE,
        F.col("stage_no").cast("int").alias("stage_no"),
        F.coalesce("stage", "_stage").alias("stage"),
        "published_before",
        "published_after",
        "published_removed",
        "staged_before",
        "staged_after",
        "staged_removed",
        F.try_divide(F.col("published_removed").cast("double"), F.col("published_before").cast("double")).alias(
            "published_removed_share"
        ),
        F.try_divide(F.col("staged_removed").cast("double"), F.col("staged_before").cast("double")).alias(
            "staged_removed_share"
        ),
    )


def corpus_audit(stage_log: DataFrame) -> DataFrame:
    """Headline of a cleaning log: rows removed in total and by rule, and their share.

    Each file contributes one run: the latest complete run (all three stages
    present), by the time of its last record. The share divides by the input
    rows counted once per file, not once per stage.
    """
    records = _distinct_records(stage_log)
    runs = records.groupBy("run_id", SOURCE_FILE).agg(
        F.max("logged_at").alias("_last"),
        F.count_if(F.col("stage_no").isin(1, 2, 3)).alias("_stages"),
        F.max(F.when(F.col("stage_no") == 1, F.col("rows_before"))).alias("_input"),
        F.max(F.when(F.col("stage_no") == 1, F.col("rows_removed"))).alias("_dups"),
        F.max(F.when(F.col("stage_no") == 2, F.col("rows_removed"))).alias("_customers"),
        F.max(F.when(F.col("stage_no") == 3, F.col("rows_removed"))).alias("_amounts"),
    )
    chosen = (
        runs.where(F.col("_stages") == 3)
        .groupBy(SOURCE_FILE)
        .agg(F.max_by(F.struct("_input", "_dups", "_customers", "_amounts"), F.struct("_last", "run_id")).alias("r"))
        .select("r.*")
    )
    totals = chosen.agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.coalesce(F.sum("_input"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum("_dups"), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.coalesce(F.sum("_customers"), F.lit(0)).cast("bigint").alias("customers_removed"),
        F.coalesce(F.sum("_amounts"), F.lit(0)).cast("bigint").alias("amounts_removed"),
    )
    removed = F.col("duplicates_removed") + F.col("customers_removed") + F.col("amounts_removed")
    return totals.withColumn("rows_removed", removed).withColumn(
        "removed_pct",
        F.try_divide(F.lit(100.0) * F.col("rows_removed"), F.col("input_rows").cast("double")),
    )


# Expected-result SQL (DuckDB) for the audits, over ``payments`` and ``stage_log`` views.
STAGE_COUNTS_BY_FILE_SQL = """
WITH g AS (
  SELECT source_file, customer_id, tx_amount, count(*) AS copies
  FROM payments
  GROUP BY tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
           tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
), t AS (
  SELECT source_file,
         CAST(sum(copies) AS BIGINT) AS n0,
         CAST(count(*) AS BIGINT) AS n1,
         CAST(count(*) FILTER (WHERE customer_id >= 0) AS BIGINT) AS n2,
         CAST(count(*) FILTER (WHERE customer_id >= 0 AND tx_amount > 0) AS BIGINT) AS n3
  FROM g GROUP BY source_file
)
SELECT source_file, 1 AS stage_no, 'drop exact duplicates' AS stage, n0 AS rows_before, n1 AS rows_after, n0 - n1 AS rows_removed FROM t
UNION ALL
SELECT source_file, 2, 'drop negative customer ids', n1, n2, n1 - n2 FROM t
UNION ALL
SELECT source_file, 3, 'drop non-positive amounts', n2, n3, n2 - n3 FROM t
"""

STAGE_COUNTS_SQL = """
SELECT stage_no, stage, CAST(sum(rows_before) AS BIGINT) AS rows_before,
       CAST(sum(rows_after) AS BIGINT) AS rows_after, CAST(sum(rows_removed) AS BIGINT) AS rows_removed
FROM (""" + STAGE_COUNTS_BY_FILE_SQL + """)
GROUP BY stage_no, stage
"""

RULE_VIOLATIONS_BY_FILE_SQL = """
WITH g AS (
  SELECT source_file, customer_id, tx_amount, tx_datetime, count(*) AS copies
  FROM payments
  GROUP BY tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
           tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file
)
SELECT source_file,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT coalesce(customer_id >= 0, false)), 0) AS BIGINT) AS bad_customer,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT coalesce(tx_amount > 0, false)), 0) AS BIGINT) AS bad_amount,
       CAST(coalesce(sum(copies) FILTER (WHERE tx_datetime IS NULL), 0) AS BIGINT) AS null_time
FROM g GROUP BY source_file
"""

REJECTED_ROWS_SQL = """
WITH g AS (
  SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
         tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file, count(*) AS copies
  FROM payments GROUP BY ALL
)
SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
       tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file, 'duplicate' AS reason
FROM g, range(copies - 1)
UNION ALL
SELECT tx_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_in_seconds,
       tx_time_in_days, tx_is_fraud, tx_fraud_scenario, source_file,
       CASE WHEN NOT coalesce(customer_id >= 0, false) THEN 'negative_customer'
            ELSE 'nonpositive_amount' END
FROM g
WHERE NOT coalesce(customer_id >= 0, false) OR NOT coalesce(tx_amount > 0, false)
"""

RUN_CHAIN_CHECK_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, stage_no) * FROM stage_log),
l AS (
  SELECT *, lag(rows_after) OVER (PARTITION BY run_id ORDER BY stage_no) AS prev_after FROM r
)
SELECT run_id, min(source_file) AS source_file, CAST(count(*) AS BIGINT) AS stages,
       count(DISTINCT stage_no) FILTER (WHERE stage_no IN (1, 2, 3)) = 3 AS complete,
       bool_and(rows_removed = rows_before - rows_after
                AND (prev_after IS NULL OR rows_before = prev_after)) AS chain_ok,
       CAST(max(rows_before) FILTER (WHERE stage_no = 1) AS BIGINT) AS input_rows,
       CAST(arg_max(rows_after, stage_no) AS BIGINT) AS output_rows,
       CAST(sum(seconds) AS DOUBLE) AS total_seconds
FROM l GROUP BY run_id
"""

CORPUS_REMOVAL_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, stage_no) * FROM stage_log),
runs AS (
  SELECT run_id, source_file, max(logged_at) AS last_at,
         count(*) FILTER (WHERE stage_no IN (1, 2, 3)) AS n_stages,
         max(rows_before) FILTER (WHERE stage_no = 1) AS input_rows,
         max(rows_removed) FILTER (WHERE stage_no = 1) AS d,
         max(rows_removed) FILTER (WHERE stage_no = 2) AS c,
         max(rows_removed) FILTER (WHERE stage_no = 3) AS a
  FROM r GROUP BY run_id, source_file
), chosen AS (
  SELECT * FROM runs WHERE n_stages = 3
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY last_at DESC, run_id DESC) = 1
)
SELECT CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(input_rows), 0) AS BIGINT) AS input_rows,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS duplicates_removed,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS customers_removed,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS amounts_removed,
       CAST(coalesce(sum(d), 0) + coalesce(sum(c), 0) + coalesce(sum(a), 0) AS BIGINT) AS rows_removed,
       CASE WHEN coalesce(sum(input_rows), 0) = 0 THEN NULL
            ELSE 100.0 * (coalesce(sum(d), 0) + coalesce(sum(c), 0) + coalesce(sum(a), 0)) / sum(input_rows) END
         AS removed_pct
FROM chosen
"""

RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT ON (run_id, stage_no) * FROM stage_log),
runs AS (
  SELECT run_id, source_file, max(logged_at) AS last_at,
         count(*) FILTER (WHERE stage_no IN (1, 2, 3)) AS n_stages
  FROM r GROUP BY run_id, source_file
),
chosen AS (
  SELECT * FROM runs WHERE n_stages = 3
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY last_at DESC, run_id DESC) = 1
),
pub AS (SELECT r.* FROM r JOIN chosen USING (run_id, source_file)),
fresh AS ({STAGE_COUNTS_BY_FILE_SQL})
SELECT coalesce(pub.source_file, fresh.source_file) AS source_file,
       CAST(coalesce(pub.stage_no, fresh.stage_no) AS INTEGER) AS stage_no,
       coalesce(pub.stage, fresh.stage) AS stage,
       pub.rows_before AS published_before, pub.rows_after AS published_after,
       pub.rows_removed AS published_removed,
       fresh.rows_before AS staged_before, fresh.rows_after AS staged_after, fresh.rows_removed AS staged_removed,
       CASE WHEN pub.rows_before <> 0 THEN pub.rows_removed / pub.rows_before END AS published_removed_share,
       CASE WHEN fresh.rows_before <> 0 THEN fresh.rows_removed / fresh.rows_before END AS staged_removed_share
FROM pub FULL JOIN fresh ON pub.source_file = fresh.source_file AND pub.stage_no = fresh.stage_no
"""
