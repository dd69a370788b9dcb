"""Published stage records: chain validation and the corpus headline counted once per input row."""

from __future__ import annotations

from datetime import datetime

from paysift.operators import audit

SCHEMA = (
    "run_id string, source_file string, stage_no int, stage string, rows_before bigint, rows_after bigint, "
    "rows_removed bigint, seconds double, logged_at timestamp"
)


def _log(spark):
    t = datetime(2022, 10, 22, 1, 0, 0)
    later = datetime(2022, 10, 23, 1, 0, 0)
    # Made-up log records: one complete run, an interrupted run, and a later complete rerun of that file.
    rows = [
        ("r1", "a.txt", 1, "drop exact duplicates", 46988418, 46988237, 181, 249.72, t),
        ("r1", "a.txt", 2, "drop negative customer ids", 46988237, 46988173, 64, 247.24, t),
        ("r1", "a.txt", 3, "drop non-positive amounts", 46988173, 46987289, 884, 256.49, t),
        ("r2", "b.txt", 1, "drop exact duplicates", 100, 90, 10, None, t),
        ("r2", "b.txt", 2, "drop negative customer ids", 90, 80, 10, 1.0, t),
        ("r3", "b.txt", 1, "drop exact duplicates", 100, 91, 9, 1.0, later),
        ("r3", "b.txt", 2, "drop negative customer ids", 91, 85, 6, 1.0, later),
        ("r3", "b.txt", 3, "drop non-positive amounts", 80, 75, 5, 1.0, later),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_corpus_headline_counts_input_rows_once(spark):
    row = audit.corpus_audit(_log(spark)).first()
    assert row.files == 2
    assert row.input_rows == 46988418 + 100
    assert (row.duplicates_removed, row.customers_removed, row.amounts_removed) == (181 + 9, 64 + 6, 884 + 5)
    assert row.rows_removed == 1129 + 20
    assert abs(row.removed_pct - 100 * 1149 / 46988518) < 1e-12


def test_chain_check_flags_incomplete_and_broken_runs(spark):
    runs = {r.run_id: r for r in audit.audit_chain_check(_log(spark)).collect()}
    assert runs["r1"].complete and runs["r1"].chain_ok and runs["r1"].output_rows == 46987289
    assert not runs["r2"].complete and runs["r2"].chain_ok and runs["r2"].total_seconds == 1.0
    assert runs["r3"].complete and not runs["r3"].chain_ok
    assert runs["r3"].input_rows == 100
