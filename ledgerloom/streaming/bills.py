"""Streaming jobs over the bill stream. State holds only aggregates, never individual bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, greatest, lit, unix_date

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import months_apart, utc_date, utc_month
from ledgerloom.functions.ids import stored_at
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import (
    billable,
    conformed_months,
    current_bills,
    entity_months,
    label_months,
    reportable_bills,
)
from ledgerloom.plans.ledger import consumption_ledger
from ledgerloom.schemas import INACTIVE_ENTITY, MONEY_TOTAL
from ledgerloom.session import empty_dataframe
from ledgerloom.storage.keyed_table import KeyedTable
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runner import (
    StreamJob,
    append_writer,
    with_materialized_batch,
    upsert_writer,
    require_unchanged,
)


def live_monthly_consumption(
    bills: DataFrame, books: Books, warehouse: Warehouse
) -> StreamJob:
    """Aggregate monthly spend per entity. Each micro-batch upserts only the totals that changed.

    Entities and companies are joined at read time, so a name change applies to every month immediately.
    """
    monthly_totals = entity_months(current_bills(bills, books.settings))
    table = KeyedTable(
        warehouse,
        "live/entity_months",
        ["billingId", "year_month"],
        monthly_totals.schema,
    )
    return StreamJob(
        [upsert_writer(monthly_totals, table)],
        lambda: label_months(table.read(), books.entity_owners, books.settings),
    )


def live_ledger(bills: DataFrame, books: Books, warehouse: Warehouse) -> StreamJob:
    """Initialize the ledger from history, then upsert each month's running total over its stored amount.

    Names are denormalized into the rows, so the job fails on resume if entities, companies or history have changed.
    """
    books.compute_once("entity_displays")
    require_unchanged(
        warehouse, "live/ledger", books.entity_displays, books.consumption_history
    )
    monthly_totals = entity_months(reportable_bills(bills, books.settings))

    def conform_totals(totals: DataFrame) -> DataFrame:
        return conformed_months(totals, books.entity_displays)

    key = books.settings.ledger_key
    schema = conform_totals(monthly_totals).schema
    table = KeyedTable(warehouse, "live/ledger", key, schema)
    table.create(
        consumption_ledger(
            books.consumption_history, empty_dataframe(books.spark, schema), key
        )
    )
    write_batch = with_materialized_batch(
        books.spark,
        lambda batch_df, version: table.upsert(conform_totals(batch_df), version),
    )
    return StreamJob([upsert_writer(monthly_totals, table, write_batch)], table.read)


def live_daily_spend(bills: DataFrame, books: Books, warehouse: Warehouse) -> StreamJob:
    """Aggregate bill count and amount by UTC day and bill type, with trailing seven-day totals."""
    daily_totals = (
        current_bills(bills, books.settings)
        .groupBy(utc_date("createdAt").alias("bill_date"), "type")
        .agg(
            count("*").alias("bill_count"), total("price.amount").alias("total_amount")
        )
    )
    # There is only one row per type and calendar day, so recomputing all of them in each micro-batch is cheap.
    week_window = (
        Window.partitionBy("type")
        .orderBy(unix_date("bill_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    weekly_columns = {
        "week_count": F.sum("bill_count").over(week_window),
        "week_amount": F.sum("total_amount").over(week_window).cast(MONEY_TOTAL),
    }
    table = KeyedTable(
        warehouse,
        "live/daily_spend",
        ["bill_date", "type"],
        daily_totals.withColumns(weekly_columns).schema,
    )
    writer = upsert_writer(
        daily_totals,
        table,
        lambda df, version: table.replace(df.withColumns(weekly_columns), version),
        "complete",
    )
    return StreamJob([writer], table.read)


def live_late_bills(bills: DataFrame, books: Books, warehouse: Warehouse) -> StreamJob:
    """Aggregate each month's bills by the delay, in calendar months, between creation and storage."""
    delay_months = months_apart(utc_date("createdAt"), utc_date(stored_at("_id")))
    totals_by_delay = (
        billable(bills, books.settings)
        .filter("createdAt IS NOT NULL")
        .groupBy(
            utc_month("createdAt").alias("year_month"),
            greatest(delay_months, lit(0)).alias("months_late"),
        )
        .agg(
            count("*").alias("bill_count"), total("price.amount").alias("total_amount")
        )
    )
    table = KeyedTable(
        warehouse,
        "live/late_bills",
        ["year_month", "months_late"],
        totals_by_delay.schema,
    )
    return StreamJob(
        [upsert_writer(totals_by_delay, table, table.replace, "complete")], table.read
    )


def live_inactive_entity_alerts(
    bills: DataFrame, books: Books, warehouse: Warehouse
) -> StreamJob:
    """Emit an alert for each current bill whose entity id matches only inactive entities."""
    table_name = "live/inactive_entity_alerts"
    inactive_ids = materialize(
        books.billings.groupBy(expr("id AS billingId"))
        .agg(every(col("status").eqNullSafe(INACTIVE_ENTITY)).alias("closed"))
        .filter("closed")
        .select("billingId")
    )
    alerts = lookup_join(
        current_bills(bills, books.settings), inactive_ids, ["billingId"]
    ).select("_id", "billingId", "type", "createdAt", "price.amount")
    return StreamJob(
        [append_writer(alerts, warehouse, table_name)],
        lambda: warehouse.load(table_name, alerts.schema),
    )
