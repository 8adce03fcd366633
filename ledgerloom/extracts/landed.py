"""Extracts of raw and parsed values from CRM organizations and supplied CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerloom.functions.amounts import to_amount
from ledgerloom.functions.dates import date_prefix
from ledgerloom.functions.text import fill_null, strip_wrappers
from ledgerloom.plans.books import Books
from ledgerloom.plans.portfolio import decode_status
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.crm import organizations
from ledgerloom.sources.supplied import accepted_records


def crm_organizations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each organization with its page and position. Custom fields are named but not yet decoded."""
    return organizations(
        Books(spark, data_dir, settings).crm_pages, settings.crm_field_keys
    )


def crm_account_assignments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's distinct account manager assignments across all CRM pages, to expose conflicts."""
    return (
        crm_organizations(spark, data_dir, settings)
        .select("societyId", "societyName", "account")
        .distinct()
    )


def crm_status_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each organization's status code and label. Unknown codes pass through as the label."""
    organizations_df = crm_organizations(spark, data_dir, settings)
    code = col("company_status")
    return _select_organization_columns(
        organizations_df, code=code, label=decode_status(code, settings)
    )


def crm_golive_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each organization's raw go-live value and the date part shown in reports."""
    raw_golive = col("company_golive")
    return _select_organization_columns(
        crm_organizations(spark, data_dir, settings),
        typed=raw_golive,
        shown=date_prefix(raw_golive),
    )


def crm_manager_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format each organization's name and account manager for display, using a dash for a null manager."""
    display_columns = {
        "societyName": fill_null("societyName"),
        "account": fill_null("account", "-"),
    }
    return _select_organization_columns(
        crm_organizations(spark, data_dir, settings), **display_columns
    )


def warning_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the supplied warning report's raw subscription prices and the parsed amounts that are published."""
    records_df = accepted_records(
        Books(spark, data_dir, settings).supplied_report("warning")
    )
    return records_df.select(
        "line_id",
        col("sub_price").alias("typed"),
        to_amount("sub_price").alias("sub_price"),
    )


def legacy_flight_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the airline lists from the legacy rate files in serialized and flattened form."""
    records_df = accepted_records(
        Books(spark, data_dir, settings).supplied_report("rates")
    )
    return records_df.select(
        "line_id",
        expr("flights AS dumped"),
        strip_wrappers("flights", "[", "]").alias("flat"),
    )


def _select_organization_columns(
    organizations_df: DataFrame, **columns: Column
) -> DataFrame:
    return organizations_df.select(
        "page_id", "position", *(column.alias(name) for name, column in columns.items())
    )
