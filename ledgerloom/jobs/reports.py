"""Build and store the core reports: typed tables in `tables/` for downstream jobs, and CSV in `csv/` for users."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.folders import open_folders
from ledgerloom.jobs.id_checks import raise_on_malformed_ids
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans import companies, consumption, entities
from ledgerloom.plans.books import Books
from ledgerloom.plans.statements import build_statements
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse

# Field separators for the reports that are also exported as CSV.
_CSV_SEPARATORS = {
    "consumption_ledger": ";",
    "company_base": ",",
    "crm_portfolio": ",",
    "tariff_report": ",",
    "billing_entities": ",",
    "account_overview": ",",
}


def table_name(report: str) -> str:
    """Return the path of a report's typed table, relative to the output directory."""
    return f"tables/{report}"


def store_report(
    report: str,
    books: Books,
    warehouse: Warehouse,
    count_rows: Callable[[DataFrame], int] = DataFrame.count,
) -> DataFrame:
    """Materialize a report and register the stored table for reuse by downstream reports.

    Callers that already aggregate the stored table can pass `count_rows` to count its rows in the same pass.
    """
    report_df = (
        books.clustered_ledger
        if report == "consumption_ledger"
        else getattr(books, report)
    )
    stored_df = warehouse.save(table_name(report), report_df)
    books.use_stored(report, stored_df)
    if report in _CSV_SEPARATORS:
        export_df = (
            companies.sort_newest_first(stored_df)
            if report == "company_base"
            else stored_df
        )
        max_uncompressed_rows = books.settings.plain_csv_rows
        compress = (
            max_uncompressed_rows is not None
            and count_rows(stored_df) > max_uncompressed_rows
        )
        warehouse.save_csv(
            f"csv/{report}", export_df, _CSV_SEPARATORS[report], compress
        )
    return stored_df


def store_monthly_consumption(books: Books, warehouse: Warehouse) -> DataFrame:
    """Store monthly spend. With `strict_ids`, raise if an entity with current bills has a malformed company id."""
    malformed_df = entities.with_malformed_company_id(books.billings)
    if books.settings.strict_ids:
        billed_ids_df = (
            consumption.current_bills(books.bills, books.settings)
            .selectExpr("billingId AS id")
            .distinct()
        )
        raise_on_malformed_ids(lookup_join(malformed_df, billed_ids_df, ["id"]))
    return _store_with_quarantine("monthly_consumption", malformed_df, books, warehouse)


def store_inactive_entities(books: Books, warehouse: Warehouse) -> DataFrame:
    """Store the deactivated entities. With `strict_ids`, raise if any has a malformed company id."""
    malformed_df = entities.with_malformed_company_id(
        entities.deactivated_entities(books.billings)
    )
    if books.settings.strict_ids:
        raise_on_malformed_ids(malformed_df)
    return _store_with_quarantine("inactive_entities", malformed_df, books, warehouse)


def _store_with_quarantine(
    report: str, malformed_df: DataFrame, books: Books, warehouse: Warehouse
) -> DataFrame:
    stored_df, _ = run_concurrently(
        books.spark,
        lambda: store_report(report, books, warehouse),
        lambda: warehouse.quarantine(report, malformed_df),
    )
    return stored_df


def monthly_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate bills into spend and bill count per company, billing entity and month."""
    return store_monthly_consumption(*open_folders(spark, data_dir, out_dir, settings))


def conformed_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the current period: one row per entity and month, ready to be merged into the history."""
    return store_report(
        "conformed_consumption", *open_folders(spark, data_dir, out_dir, settings)
    )


def consumption_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the current period into the frozen history to build the ledger used by downstream reports."""
    return store_report(
        "consumption_ledger", *open_folders(spark, data_dir, out_dir, settings)
    )


def company_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract the live companies with their first subscription and main settings, newest first."""
    return store_report(
        "company_base", *open_folders(spark, data_dir, out_dir, settings)
    )


def crm_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flatten the raw CRM pages into accounts with status, contract dates and account manager."""
    return store_report(
        "crm_portfolio", *open_folders(spark, data_dir, out_dir, settings)
    )


def tariff_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each company's negotiated rates with its monthly spend and CRM data."""
    return store_report(
        "tariff_report", *open_folders(spark, data_dir, out_dir, settings)
    )


def billing_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the entities embedded in companies with address, mandate and payment method."""
    return store_report(
        "billing_entities", *open_folders(spark, data_dir, out_dir, settings)
    )


def inactive_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the deactivated billing entities with their company's name."""
    return store_inactive_entities(*open_folders(spark, data_dir, out_dir, settings))


def account_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the main report: every ledger row enriched with company and CRM account attributes."""
    return store_report(
        "account_overview", *open_folders(spark, data_dir, out_dir, settings)
    )


def entity_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a statement per entity that itemizes the bills in its reported spend, with running totals."""
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    statements_df = build_statements(
        consumption.reportable_bills(books.bills, books.settings), books.entity_displays
    )
    return warehouse.save(table_name("entity_statements"), statements_df)


def export_entities_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the entity list as CSV for downstream tools, and return the exported data."""
    entities_df = Books(spark, data_dir, settings).billing_entities
    return Warehouse(spark, out_dir).save_csv(
        "exports/entities", entities_df, settings.export_separator
    )


def export_rates_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the negotiated rates as CSV for booking tools, and return the exported data."""
    rates_df = Books(spark, data_dir, settings).negotiated_rates
    return Warehouse(spark, out_dir).save_csv(
        "exports/rates", rates_df, settings.export_separator
    )
