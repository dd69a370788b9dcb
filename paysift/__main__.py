"""Command line: clean a folder of raw batches, or one batch file.

    python -m paysift clean-directory RAW_DIR OUT_DIR [--ledger L] [--stage-counts S] [--work W]
    python -m paysift clean-file RAW_FILE OUT_DIR [--ledger L] [--stage-counts S] [--work W]

Locations default to ``_ledger``, ``_stage_counts`` and ``_work`` inside OUT_DIR. The
session comes from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from paysift.plans import jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the clean and print the run's stage counts."""
    parser = argparse.ArgumentParser(prog="paysift", description="Clean raw payment batch files with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for command, source in (("clean-directory", "raw_dir"), ("clean-file", "raw_file")):
        p = sub.add_parser(command)
        p.add_argument(source)
        p.add_argument("out_dir")
        p.add_argument("--ledger")
        p.add_argument("--stage-counts")
        p.add_argument("--work")
    args = parser.parse_args(argv)
    out = args.out_dir.rstrip("/")
    ledger = args.ledger or f"{out}/_ledger"
    counts = args.stage_counts or f"{out}/_stage_counts"
    work = args.work or f"{out}/_work"
    spark = SparkSession.builder.appName("paysift").getOrCreate()
    if args.command == "clean-directory":
        run = jobs.clean_directory(spark, args.raw_dir, out, ledger, counts, work)
    else:
        run = jobs.clean_one_file(spark, args.raw_file, out, ledger, counts, work)
    if not run.outputs:
        print("nothing to clean: every batch is already recorded as done")
    run.stage_counts.orderBy("source_file", "stage_no").show(3 * max(1, len(run.outputs)), truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
