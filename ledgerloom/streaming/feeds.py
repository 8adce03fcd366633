"""Streaming jobs over feeds with duplicate and out-of-order deliveries.

State holds each document's latest version and its position in the delivery order, so an older version
that is processed later never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerloom import schemas
from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import utc_month
from ledgerloom.functions.ids import object_id_month
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import current_bills
from ledgerloom.plans.portfolio import current_accounts
from ledgerloom.settings import Settings
from ledgerloom.sources import crm, exports
from ledgerloom.storage.keyed_table import REMOVED, KeyedTable
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runner import (
    StreamJob,
    append_writer,
    with_materialized_batch,
    upsert_writer,
)

_MONTH_KEY = ["billingId", "year_month"]


def live_bill_versions(
    lines: DataFrame, books: Books, warehouse: Warehouse
) -> StreamJob:
    """Upsert each bill's latest version and delivery count. Lines that fail to load are quarantined."""
    latest_bills = _latest_bills(lines)
    table = KeyedTable(warehouse, "live/bill_versions", ["_id"], latest_bills.schema)
    rejected_lines = exports.rejected(
        exports.parse_lines(lines, schemas.text_struct("_id"))
    )
    quarantine_writer = append_writer(
        rejected_lines, warehouse, "quarantine/live_bill_versions"
    )
    return StreamJob(
        [upsert_writer(latest_bills, table), quarantine_writer], table.read
    )


def live_corrected_spend(
    lines: DataFrame, books: Books, warehouse: Warehouse
) -> StreamJob:
    """Maintain monthly totals per entity, counting only the latest version of each bill in the feed.

    Each micro-batch retracts its bills' previous contributions and adds the new ones. It reads only the affected
    bills and months, as of the version before the batch, so a retry is idempotent wherever the batch stopped.
    """
    latest_bills = _latest_bills(lines)
    settings = books.settings
    totals_schema = _sum_deltas(_signed_deltas(latest_bills, 1, settings)).schema
    bills_table = KeyedTable(
        warehouse,
        "live/corrected_spend_bills",
        ["_id"],
        latest_bills.schema,
        month=object_id_month(),
    )
    totals_table = KeyedTable(
        warehouse,
        "live/corrected_spend",
        _MONTH_KEY,
        totals_schema,
        month=col("year_month"),
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        # A bill delivered only once has no previous contribution to retract.
        superseded = bills_table.rows_for(
            batch_df.filter("deliveries > 1"), before=version
        )
        deltas = _sum_deltas(
            _signed_deltas(superseded, -1, settings).union(
                _signed_deltas(batch_df, 1, settings)
            )
        ).persist()
        try:
            previous_totals = totals_table.rows_for(deltas, before=version)
            # Without rebalancing, every task writes a small file for every month, which each later batch must open.
            updated_totals = _sum_deltas(previous_totals.union(deltas)).hint(
                "rebalance", "year_month"
            )
            totals_table.upsert(
                updated_totals.withColumn(REMOVED, expr("bill_count = 0")), version
            )
        finally:
            deltas.unpersist()
        bills_table.upsert(batch_df, version)

    return StreamJob(
        [
            upsert_writer(
                latest_bills,
                totals_table,
                with_materialized_batch(books.spark, write_batch),
            )
        ],
        totals_table.read,
    )


def live_crm_accounts(
    pages: DataFrame, books: Books, warehouse: Warehouse
) -> StreamJob:
    """Upsert each company's current CRM account. Pages without readable organizations are quarantined."""
    accounts = current_accounts(pages, books.settings)
    table = KeyedTable(warehouse, "live/crm_accounts", ["societyId"], accounts.schema)
    quarantine_writer = append_writer(
        crm.rejected_pages(crm.validate_pages(pages)),
        warehouse,
        "quarantine/live_crm_accounts",
    )
    return StreamJob([upsert_writer(accounts, table), quarantine_writer], table.read)


def _latest_bills(lines: DataFrame) -> DataFrame:
    latest = exports.latest_versions(
        exports.loaded(exports.parse_lines(lines, schemas.BILLS))
    )
    return latest.select(
        "_id",
        "billingId",
        "type",
        "createdAt",
        "price.amount",
        "landed_at",
        "deliveries",
    )


def _signed_deltas(bills: DataFrame, sign: int, settings: Settings) -> DataFrame:
    return current_bills(bills, settings).select(
        "billingId",
        utc_month("createdAt").alias("year_month"),
        lit(sign).alias("bill_count"),
        expr(f"amount * {sign} AS total_amount"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(_MONTH_KEY).agg(
        sum_counts("bill_count").alias("bill_count"),
        total("total_amount").alias("total_amount"),
    )
