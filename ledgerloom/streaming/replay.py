"""Replay stored tables through the streaming jobs.

A replay copies a table's rows, unchanged and hash-partitioned into a few batches, to a job's inbox. This
backfills a new job before live files start to arrive in the same inbox, and lets its output be reconciled
with the batch reports.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming import bills, feeds
from ledgerloom.streaming.runner import StreamJob, read_file_stream

JobFactory = Callable[[DataFrame, Books, Warehouse], StreamJob]


def replay(
    table_name: str,
    job_factory: JobFactory,
    books: Books,
    warehouse: Warehouse,
    num_deliveries: int = 3,
    stop_after: int = 0,
) -> DataFrame:
    """Deliver an input table to `inbox/<table_name>`, run the job on all available data, and return its result.

    With `stop_after`, the job stops after that many deliveries and is resumed for the rest. Each row is delivered
    only once per output folder: a later replay, even for another job, delivers only new rows. The stream is
    append-only, so the replay fails if a previously delivered row has changed.
    """
    source_df = getattr(books, table_name)
    files = warehouse.files
    staging = f"waiting/{table_name}"
    inbox = f"inbox/{table_name}"
    num_delivered = len(files.names(warehouse.path(inbox)))
    new_rows = (
        _undelivered(source_df, warehouse.path(inbox)) if num_delivered else source_df
    )
    delivery_id = (
        pmod(xxhash64(source_df.columns[0]), lit(num_deliveries))
        + num_delivered * num_deliveries
    )
    warehouse.replace(
        staging,
        new_rows.withColumn("delivery", delivery_id)
        .write.partitionBy("delivery")
        .parquet,
    )

    def move_to_inbox(batches: list[str]) -> None:
        for batch in batches:
            files.move(
                warehouse.path(f"{staging}/{batch}"), warehouse.path(f"{inbox}/{batch}")
            )

    files.make_folder(warehouse.path(inbox))
    file_count = sum(
        files.count_files(warehouse.path(folder)) for folder in (staging, inbox)
    )
    stream = read_file_stream(
        books.spark,
        warehouse.path(inbox),
        source_df.schema,
        math.ceil(max(file_count, 1) / num_deliveries),
    )
    job = job_factory(stream, books, warehouse)
    pending = files.names(warehouse.path(staging))
    if stop_after:
        move_to_inbox(pending[:stop_after])
        job.catch_up()
    move_to_inbox(pending[stop_after:])
    return job.catch_up()


def _undelivered(df: DataFrame, inbox: str) -> DataFrame:
    """Return the rows whose key (the first column) is not yet in the inbox."""
    key = df.columns[0]
    row_hash = xxhash64(*df.columns)
    delivered = (
        df.sparkSession.read.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )
    error_message = format_string(
        "row %s has changed since it was delivered; replay into a new output folder",
        key,
    )
    is_new = when(isnull("_content"), True).when(row_hash == col("_content"), False)
    joined = lookup_join(
        df, delivered.select(key, row_hash.alias("_content")), [key], "left"
    )
    return joined.filter(is_new.otherwise(raise_error(error_message))).drop("_content")


def stream_monthly_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update monthly entity spend incrementally as bills arrive, instead of recomputing it from the cutoff."""
    return replay(
        "bills",
        bills.live_monthly_consumption,
        Books(spark, data_dir, settings),
        Warehouse(spark, out_dir),
    )


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert into the stored ledger as bills arrive, restarting the job after the first delivery."""
    return replay(
        "bills",
        bills.live_ledger,
        Books(spark, data_dir, settings),
        Warehouse(spark, out_dir),
        stop_after=1,
    )


def stream_daily_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor daily and trailing seven-day billing volume by bill type as bills arrive."""
    return replay(
        "bills",
        bills.live_daily_spend,
        Books(spark, data_dir, settings),
        Warehouse(spark, out_dir),
    )


def stream_late_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track how much late-arriving bills change each month's spend after month end."""
    return replay(
        "bills",
        bills.live_late_bills,
        Books(spark, data_dir, settings),
        Warehouse(spark, out_dir),
    )


def stream_inactive_entity_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit an alert whenever a bill arrives for an inactive entity."""
    books = Books(spark, data_dir, settings)
    return replay(
        "bills", bills.live_inactive_entity_alerts, books, Warehouse(spark, out_dir)
    )


def stream_bill_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate the feed to each bill's latest version, handling out-of-order deliveries."""
    return replay(
        "bill_export",
        feeds.live_bill_versions,
        Books(spark, data_dir, settings),
        Warehouse(spark, out_dir),
    )


def stream_corrected_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain monthly totals from the feed as corrections reassign, update or cancel bills."""
    books = Books(spark, data_dir, settings)
    return replay(
        "bill_export", feeds.live_corrected_spend, books, Warehouse(spark, out_dir)
    )


def stream_crm_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain one current CRM account per company as response pages arrive."""
    return replay(
        "crm_pages",
        feeds.live_crm_accounts,
        Books(spark, data_dir, settings),
        Warehouse(spark, out_dir),
    )
