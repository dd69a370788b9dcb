"""Ready-made reports over a data folder of staged tables.

Each function takes a session and the folder that holds the staged tables
(``payments.parquet``, ``scores.parquet``, ...) and returns a lazy DataFrame.
They wire the tables to the operators; all the work lives in the operator
modules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.operators import activity, audit, calibration, cleaning, graph, history, intervals, monitoring, profile
from paysift.operators import risk, sampling, scoring, sequences, shifts, sketches
from paysift.plans import ledger as ledger_ops
from paysift.plans import anonymous_copy, batch_sketches, model_cycle, release
from paysift.plans import transaction_store as store
from paysift.sources import listing, text
from paysift.schema import SOURCE_FILE
from paysift.sources.tables import read_table

# Folders described by the stored listings: raw batch text and cleaned Parquet outputs.
RAW_FOLDER = "/data/raw/tx"
CLEAN_FOLDER = "/data/clean/tx"


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_payments(spark, data_dir))


# --- cleaning rules --------------------------------------------------------


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship clean of the staged batches."""
    return _cleaned(spark, data_dir)


def clean_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stricter clean for model training (adds label-conflict removal)."""
    return cleaning.clean_for_training(_payments(spark, data_dir))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of rows equal in every transaction value within a batch file."""
    return cleaning.drop_exact_duplicates(_payments(spark, data_dir))


def drop_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies merged, then every row of a conflicting-label group removed."""
    return cleaning.drop_label_conflicts(cleaning.drop_exact_duplicates(_payments(spark, data_dir)))


def drop_negative_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose customer id is zero or positive."""
    return cleaning.drop_negative_customers(_payments(spark, data_dir))


def drop_nonpositive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose amount is above zero (NaN included)."""
    return cleaning.drop_nonpositive_amounts(_payments(spark, data_dir))


# --- audits ----------------------------------------------------------------


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each cleaning stage over all staged batches."""
    return audit.stage_audit(_payments(spark, data_dir))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stage counts for each batch file."""
    return audit.file_audit(_payments(spark, data_dir))


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stages applied one after another, each counted and timed (the slower, opt-in audit)."""
    return audit.timed_stage_audit(spark, _payments(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, rows breaking each rule on its own."""
    return audit.rule_violation_counts(_payments(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row the flagship clean removes, with the rule charged."""
    return audit.rejected_rows(_payments(spark, data_dir))


def corpus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline of the published cleaning log."""
    return audit.corpus_audit(read_table(spark, data_dir, "stage_log"))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published stage records beside a fresh audit of the staged rows, per file and stage."""
    return audit.audit_reconciliation(read_table(spark, data_dir, "stage_log"), _payments(spark, data_dir))


def audit_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of the published stage records, per run."""
    return audit.audit_chain_check(read_table(spark, data_dir, "stage_log"))


# --- profiles --------------------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the staged table."""
    return profile.row_count(_payments(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric transaction column."""
    return profile.describe_columns(_payments(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the six profiled columns."""
    return profile.value_counts(_payments(spark, data_dir))


def most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values per profiled column."""
    return profile.most_frequent(_payments(spark, data_dir))


def least_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rarest values per profiled column."""
    return profile.least_frequent(_payments(spark, data_dir))


def column_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ends of the frequency ranking after the training clean."""
    return profile.column_frequency_report(_payments(spark, data_dir))


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest transaction time."""
    return profile.time_range(_payments(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every staged column."""
    return profile.column_completeness(_payments(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether transaction ids repeat, before and after cleaning."""
    return profile.key_uniqueness(_payments(spark, data_dir))


def before_after_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric column statistics before and after the flagship clean."""
    return profile.before_after_profile(_payments(spark, data_dir))


def profile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file column profile after the training clean."""
    return profile.profile_batch(_payments(spark, data_dir))


# --- activity reports ------------------------------------------------------


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned batch: rows, distinct keys, time span, fraud and amounts."""
    return activity.file_summary(_cleaned(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, fraud and amount per UTC day."""
    return activity.daily_volume(_cleaned(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and fraud rate per UTC hour of day."""
    return activity.hourly_pattern(_cleaned(spark, data_dir))


def fraud_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud and amounts per fraud scenario code."""
    return activity.fraud_by_scenario(_cleaned(spark, data_dir))


def fraud_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share per batch file."""
    return activity.fraud_rate_by_file(_cleaned(spark, data_dir))


def terminal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal activity over the cleaned batches."""
    return activity.terminal_activity(_cleaned(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer activity over the cleaned batches."""
    return activity.customer_activity(_cleaned(spark, data_dir))


def rare_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals with fewer than five cleaned transactions."""
    return activity.rare_terminals(_cleaned(spark, data_dir))


def new_customers_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen and first seen per batch file."""
    return activity.new_customers_per_file(_cleaned(spark, data_dir))


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one cleaned row."""
    return activity.repeated_ids(_cleaned(spark, data_dir))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions present with identical values in several batch files."""
    return activity.cross_file_duplicates(_payments(spark, data_dir))


def label_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups equal in all features but with different labels."""
    return activity.label_conflict_groups(_payments(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose event time lies outside their batch window."""
    return activity.late_rows(_payments(spark, data_dir))


def time_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose offsets disagree with their timestamp."""
    return activity.time_offset_check(_payments(spark, data_dir))


def transaction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak transactions per second against the load targets."""
    return activity.transaction_rate(_cleaned(spark, data_dir))


# --- listings and ledger ---------------------------------------------------


def list_source_files(spark: SparkSession, data_dir: str, raw_dir: str = RAW_FOLDER) -> DataFrame:
    """Batch inputs of the raw folder, from its stored listing."""
    return listing.batch_inputs(read_table(spark, data_dir, "source_files"), raw_dir)


def pending_files(spark: SparkSession, data_dir: str, raw_dir: str = RAW_FOLDER) -> DataFrame:
    """Batch inputs without a completion record."""
    return listing.pending_files(
        read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "done_ledger"), raw_dir
    )


def output_names(
    spark: SparkSession, data_dir: str, raw_dir: str = RAW_FOLDER, clean_dir: str = CLEAN_FOLDER
) -> DataFrame:
    """Output path of every raw ``.txt`` path, with collisions flagged."""
    return listing.output_names(read_table(spark, data_dir, "source_files"), raw_dir, clean_dir)


def storage_footprint(
    spark: SparkSession, data_dir: str, raw_dir: str = RAW_FOLDER, clean_dir: str = CLEAN_FOLDER
) -> DataFrame:
    """Text bytes against Parquet bytes per batch."""
    return listing.storage_footprint(
        read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "output_files"), raw_dir, clean_dir
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest completion record per batch file."""
    return ledger_ops.ledger_upsert(read_table(spark, data_dir, "done_ledger"))


def reconcile_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion records reconciled with the output folder listing."""
    return ledger_ops.reconcile_outputs(
        read_table(spark, data_dir, "done_ledger"), read_table(spark, data_dir, "output_files")
    )


# --- model scores ----------------------------------------------------------


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per transaction and model."""
    return scoring.score_latest(_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model at threshold 0.5."""
    return scoring.confusion_counts(_payments(spark, data_dir), _scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and MCC per model at threshold 0.5."""
    return scoring.classification_metrics(_payments(spark, data_dir), _scores(spark, data_dir))


def acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model against the acceptance limits."""
    return scoring.acceptance_check(_payments(spark, data_dir), _scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best admissible F1 threshold per model."""
    return scoring.best_threshold(_payments(spark, data_dir), _scores(spark, data_dir))


def monthly_missed_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud blocked and missed-fraud loss of the first model against the cap."""
    return scoring.monthly_missed_fraud_loss(_payments(spark, data_dir), _scores(spark, data_dir))


def model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged payments, F1 and score drift of each model, batch by batch."""
    return monitoring.model_monitor(_payments(spark, data_dir), _scores(spark, data_dir))


def false_block_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers gone by the next batch, with and without a wrongly blocked payment."""
    return monitoring.false_block_churn(_payments(spark, data_dir), _scores(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probabilities for each model's newest scores. The calibration goes to a new folder in the shared one."""
    folder = f"{shared_folder(spark)}/calibration-{uuid.uuid4().hex}"
    return calibration.calibrated_scores(_payments(spark, data_dir), _scores(spark, data_dir), folder)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-beta and missed loss of each model with their 95 % intervals."""
    return intervals.metric_intervals(_payments(spark, data_dir), _scores(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent spending of the customer and known fraud of the terminal at each cleaned payment."""
    return history.transaction_features(_cleaned(spark, data_dir))


def verdict_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest time to a verdict and to the client's confirmation, day by day."""
    return monitoring.verdict_response_times(read_table(spark, data_dir, "payment_events"))


# --- raw lines -------------------------------------------------------------


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_lines")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that are neither comments nor well-formed data lines, with the reason."""
    return text.malformed_lines(_raw_lines(spark, data_dir)).select(SOURCE_FILE, "line_no", "reason", "line")


def line_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file, counts of lines of each kind."""
    return text.line_quality_summary(_raw_lines(spark, data_dir))


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows and parsed raw lines appended by column name."""
    parsed = text.parse_transaction_lines(_raw_lines(spark, data_dir))
    return text.concat_batches(_payments(spark, data_dir), parsed)


# --- approximate summaries and graph ---------------------------------------


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per cleaned batch."""
    return sketches.approx_amount_quantiles(_cleaned(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ids, customers and terminals per staged batch."""
    return sketches.approx_distinct_counts(_payments(spark, data_dir))


def approx_top_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals carrying at least one percent of cleaned transactions."""
    return sketches.approx_top_terminals(_cleaned(spark, data_dir))


def stored_batch_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, customers, terminals and amounts of every period, from summaries stored in the shared folder."""
    folder = f"{shared_folder(spark)}/batch-sketches-{uuid.uuid4().hex}"
    batch_sketches.store_sketches(_cleaned(spark, data_dir), folder)
    return batch_sketches.period_summaries(spark, folder)


def terminal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals by how close they are to known fraud in the graph of payments."""
    return risk.terminal_risk(_cleaned(spark, data_dir))


def fraud_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a terminal's fraud rate changes level."""
    return shifts.fraud_rate_shifts(_cleaned(spark, data_dir))


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large payments right after several small ones of the same customer, as when a stolen card is tried."""
    return sequences.card_testing_runs(_cleaned(spark, data_dir))


def payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of a customer's payments, parted by an hour without one."""
    return sequences.payment_sessions(_cleaned(spark, data_dir))


def customer_terminal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by shared terminals: connected components."""
    return graph.customer_terminal_components(_cleaned(spark, data_dir))


def release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new fraud model tested on the newest batch. Models are kept in `fraud-models` in the shared folder."""
    return release.release_model(_payments(spark, data_dir), f"{shared_folder(spark)}/fraud-models")


def _arriving_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Parsed rows of each raw batch file, by name."""
    lines = _raw_lines(spark, data_dir)
    names = sorted(row[0] for row in lines.select(SOURCE_FILE).distinct().collect())
    return [text.parse_transaction_lines(lines.where(F.col(SOURCE_FILE) == name)) for name in names]


def monthly_model_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live model and its challenger say of each raw batch, the better one deciding the next. Kept in a new shared folder."""
    folder = f"{shared_folder(spark)}/model-cycle-{uuid.uuid4().hex}"
    model_cycle.start_cycle(_payments(spark, data_dir), folder)
    for batch in _arriving_batches(spark, data_dir):
        model_cycle.decide_batch(batch, folder)
    return model_cycle.read_predictions(spark, folder)


def transaction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged and raw batches in one store without copies, in a new shared folder."""
    folder = f"{shared_folder(spark)}/transactions-{uuid.uuid4().hex}"
    store.create_store(spark, folder)
    for batch in (_payments(spark, data_dir), *_arriving_batches(spark, data_dir)):
        store.add_batches(batch, folder)
    return store.read_store(spark, folder)


def k_anonymous_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A research copy whose ranges of time and amount at least ten customers share, in a new shared folder."""
    return anonymous_copy.write_anonymous_copy(_payments(spark, data_dir), f"{shared_folder(spark)}/anonymous-{uuid.uuid4().hex}")


# --- samples ---------------------------------------------------------------


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 15 rows of each staged batch file, in file order."""
    return sampling.preview_rows(_payments(spark, data_dir))


def boundary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10,000 rows of the first and the last batch file by name."""
    return sampling.boundary_sample(_payments(spark, data_dir))
