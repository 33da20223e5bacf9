"""Command line: run any ledger query or load job and write its result.

    python -m ledgerloom list
    python -m ledgerloom explain monthly_balance --data /data/ledger
    python -m ledgerloom run monthly_balance --data /data/ledger --output /out/monthly_balance
    python -m ledgerloom run position_upsert_load --data /data/ledger --output /out/state \\
        --store /shared/stores/positions
    python -m ledgerloom stream monthly_balance --landing "/landing/txn/*" --output /shared/streams/balances
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import history, ingest, ledger, loads, positions, statements, store
from ledgerloom.session import build_session
from ledgerloom.streaming import ledger_streams, position_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    # ledger analytics
    "monthly_balance": ledger.monthly_balance,
    "monthly_balance_any_case_credit": ledger.monthly_balance_any_case_credit,
    "month_of_year_balance": ledger.month_of_year_balance,
    "account_balance": ledger.account_balance,
    "monthly_txn_count": ledger.monthly_txn_count,
    "monthly_balance_dedup": ledger.monthly_balance_dedup,
    "account_month_summary": ledger.account_month_summary,
    "product_balance": ledger.product_balance,
    "txn_period_projection": ledger.txn_period_projection,
    "debit_credit_split": ledger.debit_credit_split,
    "balances_by_month_label": ledger.balances_by_month_label,
    "balance_period_order": ledger.balance_period_order,
    "txn_type_profile": ledger.txn_type_profile,
    "late_txn_report": ledger.late_txn_report,
    "repeated_txn_lines": ledger.repeated_txn_lines,
    "approx_accounts_per_month": ledger.approx_accounts_per_month,
    "approx_amount_quantiles": ledger.approx_amount_quantiles,
    "account_balance_history": ledger.account_balance_history,
    "late_restatements": ledger.late_restatements,
    "account_open_items": ledger.account_open_items,
    "account_average_daily_balance": history.account_average_daily_balance,
    "monthly_balance_versions": history.monthly_balance_versions,
    "txn_reversals": history.txn_reversals,
    "monthly_statement": statements.monthly_statement,
    "account_txn_groups": statements.account_txn_groups,
    "grouped_txn_text_export": statements.grouped_txn_text_export,
    # ingest
    "txn_csv_ingest": ingest.txn_csv_ingest,
    "txn_text_ingest": ingest.txn_text_ingest,
    "txn_header_read": ingest.txn_header_read,
    "position_csv_ingest": ingest.position_csv_ingest,
    "product_txn_ingest": ingest.product_txn_ingest,
    "catalog_validate": ingest.catalog_validate,
    # positions and cells
    "account_filter": positions.account_filter,
    "account_first_positions": positions.account_first_positions,
    "distinct_accounts": positions.distinct_accounts,
    "distinct_position_rows": positions.distinct_position_rows,
    "position_row_count": positions.position_row_count,
    "latest_positions": positions.latest_positions,
    "latest_position_per_account": positions.latest_position_per_account,
    "position_key_conflicts": positions.position_key_conflicts,
    "position_wide_cells": positions.position_wide_cells,
    "position_tall_cells": positions.position_tall_cells,
    "catalog_cells": positions.catalog_cells,
    "cell_value_bytes": positions.cell_value_bytes,
    "position_state_as_of": positions.position_state_as_of,
    "position_cell_changes": positions.position_cell_changes,
    "position_txn_reconciliation": positions.position_txn_reconciliation,
    "position_exposure_by_day": history.position_exposure_by_day,
    "position_load_markers": loads.position_load_markers,
    "generic_row_upsert": loads.generic_row_upsert,
    "generic_row_upsert_joined_key": loads.generic_row_upsert_joined_key,
    "monthly_balance_cells": loads.monthly_balance_cells,
    # existing store
    "position_store_view": store.position_store_view,
    "position_store_compaction": store.position_store_compaction,
    "orphan_cells": store.orphan_cells,
    "load_progress_report": store.load_progress_report,
    "position_store_merge": store.position_store_merge,
    "position_load_resume": store.position_load_resume,
    "position_merge_preview": store.position_merge_preview,
    "position_batch_withdrawal": store.position_batch_withdrawal,
    "position_store_export": store.position_store_export,
    "position_store_snapshot_diff": store.position_store_snapshot_diff,
    # loads
    "position_upsert_load": loads.position_upsert_load,
    "account_atomic_load": loads.account_atomic_load,
    "position_bulk_load": loads.position_bulk_load,
    "position_catalog_load": loads.position_catalog_load,
    "monthly_balance_load": loads.monthly_balance_load,
}


# Streaming jobs: each processes the files available in the landing folder (or glob), keeps its
# own checkpoint and result tables under the output folder, and returns its result table.
STREAMS: dict[str, Callable[..., DataFrame]] = {
    "monthly_balance": ledger_streams.run_monthly_balance,
    "monthly_txn_count": ledger_streams.run_monthly_txn_count,
    "txn_quarantine": ledger_streams.run_txn_quarantine,
    "txn_once": ledger_streams.run_txn_once,
    "txn_files": ingest.load_txn_files,
    "closed_month_balances": ledger_streams.run_closed_month_balances,
    "position_upsert": position_stream.run_position_upsert,
    "position_files": position_stream.run_position_files,
}


def describe(job: Callable[..., DataFrame]) -> str:
    """First sentence of a job's docstring, on one line."""
    text = " ".join((job.__doc__ or "").split())
    return text.split(". ")[0].rstrip(".")


def run_job(spark: SparkSession, name: str, data_dir: str | None, **options: str | None) -> DataFrame:
    """The result of job ``name`` over ``data_dir``, with those ``options`` that are set and that it takes."""
    job = JOBS[name]
    known = inspect.signature(job).parameters
    return job(spark, data_dir, **{k: v for k, v in options.items() if v and k in known})


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line and run it; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", help="folder holding <table>.parquet inputs")
    run.add_argument("--landing", help="CSV landing folder or glob, for ingest jobs that read files")
    run.add_argument("--table", help="folder for an ingest job's typed and quarantined rows")
    run.add_argument("--output", required=True, help="folder to write the result to")
    run.add_argument("--store", help="store folder for load jobs")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    explain = sub.add_parser("explain", help="print the physical plan of a query (loads run first)")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    explain.add_argument("--store", help="store folder for load jobs")
    explain.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    stream = sub.add_parser("stream", help="process the files that have arrived, from the last checkpoint")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="landing folder or glob")
    stream.add_argument("--format", choices=("parquet", "csv"), default="parquet",
                        help="format of the landing files (csv: transaction streams)")
    stream.add_argument("--output", required=True, help="folder for checkpoint and result tables")
    stream.add_argument("--files-per-trigger", type=int, default=1, help="files per micro-batch")
    stream.add_argument("--compact-every", type=int,
                        help="fold the result changelog into a snapshot every N epochs (balances, counts)")
    stream.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "run" and not args.data:
        if not args.landing or "landing" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(f"{args.job} needs --data")
    if args.command == "stream":
        spark = build_session(app_name=f"ledgerloom-stream-{args.job}", master=args.master)
        job = STREAMS[args.job]
        options = {"max_files_per_trigger": args.files_per_trigger}
        if args.compact_every:
            if "compact_every" not in inspect.signature(job).parameters:
                parser.error(f"{args.job} keeps no changelog to compact")
            options["compact_every"] = args.compact_every
        if args.format != "parquet":
            if "fmt" not in inspect.signature(job).parameters:
                parser.error(f"{args.job} reads Parquet files only")
            options["fmt"] = args.format
        rows = job(spark, args.landing, args.output, **options).count()
        print(f"{args.job}: {rows} rows in the result table")
        return 0
    if args.command == "list":
        width = max(len(name) for name in JOBS)
        for name in sorted(JOBS):
            print(f"{name:<{width}}  {describe(JOBS[name])}")
        return 0
    spark = build_session(app_name=f"ledgerloom-{args.job}", master=args.master)
    options = {"store_dir": args.store}
    if args.command == "run":
        options |= {"landing": args.landing, "out_dir": args.table}
    result = run_job(spark, args.job, args.data, **options)
    if args.command == "explain":
        result.explain(mode="formatted")
        return 0
    result.write.mode("errorifexists").parquet(args.output)
    return 0
