"""Command-line interface to list jobs, run a batch or streaming job, or list expired outputs."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from ledgerloom import catalog, schemas
from ledgerloom.plans.books import Books
from ledgerloom.session import build_session
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.files import Files
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming import bills, feeds
from ledgerloom.streaming.runner import read_file_stream

# Maps each stream name to its job factory, source table and schema.
_STREAMS = {
    "monthly_consumption": (bills.live_monthly_consumption, "bills", schemas.BILLS),
    "ledger": (bills.live_ledger, "bills", schemas.BILLS),
    "daily_spend": (bills.live_daily_spend, "bills", schemas.BILLS),
    "late_bills": (bills.live_late_bills, "bills", schemas.BILLS),
    "inactive_entity_alerts": (
        bills.live_inactive_entity_alerts,
        "bills",
        schemas.BILLS,
    ),
    "bill_versions": (feeds.live_bill_versions, "bill_export", schemas.EXPORT_LINES),
    "corrected_spend": (
        feeds.live_corrected_spend,
        "bill_export",
        schemas.EXPORT_LINES,
    ),
    "crm_accounts": (feeds.live_crm_accounts, "crm_pages", schemas.CRM_PAGES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in catalog.discover_jobs().items():
            print(f"{name:32} {catalog.summary(function)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "expired":
        for folder in Warehouse(spark, args.out).expired(args.keep_days):
            print(folder)
        return 0

    settings = DEFAULTS
    if args.settings:
        settings = Settings.from_record(
            Files(spark, args.settings).read_json(args.settings)
        )
    return (
        _run(spark, args, settings)
        if args.command == "run"
        else _run_stream(spark, args, settings)
    )


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    job = catalog.discover_jobs()[args.job]
    options = dict(args.option)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, args.out, settings, **options)
    else:
        result = job(spark, args.data, settings, **options)
        if args.out:
            result = Warehouse(spark, args.out).save(f"results/{args.job}", result)
    result.show(truncate=40)
    # A scheduled run reports failed steps as result rows, but the scheduler needs a non-zero exit code.
    has_step_status = {"step", "status"} <= set(result.columns)
    return int(has_step_status and not result.filter("status = 'failed'").isEmpty())


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> int:
    make_job, table, schema = _STREAMS[args.stream]
    books = Books(spark, args.data, settings)
    warehouse = Warehouse(spark, args.out)
    source_dir = args.inbox or warehouse.path(f"inbox/{table}")
    job = make_job(read_file_stream(spark, source_dir, schema), books, warehouse)
    if args.interval:
        job.keep_running(args.interval)
    else:
        job.catch_up().show(truncate=40)
    return 0


def _parse_option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return name, date.fromisoformat(value)
    return name, int(value) if value.isdigit() else value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--settings", help="JSON file of the settings that differ from the defaults"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Billing and account analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job and show its first rows"
    )
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run_parser.add_argument("--out", help="output folder; without it nothing is kept")
    run_parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job parameter",
    )

    watch_parser = subparsers.add_parser(
        "watch", parents=[common_parser], help="run a streaming job over arriving files"
    )
    watch_parser.add_argument("stream", choices=_STREAMS)
    watch_parser.add_argument(
        "--out",
        required=True,
        help="output folder, which also holds the job's progress",
    )
    watch_parser.add_argument(
        "--inbox",
        help="folder where Parquet files arrive; by default inbox/<table> in the output",
    )
    watch_parser.add_argument(
        "--interval",
        help="keep running and look this often, like '1 minute'; else catch up and stop",
    )

    expired_parser = subparsers.add_parser(
        "expired", help="list the replaced outputs that are past their retention"
    )
    expired_parser.add_argument("--out", required=True, help="output folder")
    expired_parser.add_argument(
        "--keep-days",
        type=int,
        default=30,
        help="how long a replaced output is kept; 30 by default",
    )
    expired_parser.set_defaults(master=None)
    return parser
