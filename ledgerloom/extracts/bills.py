"""Extracts showing how bills are filtered and assigned to periods and entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, month, year

from ledgerloom.functions.dates import (
    fiscal_month_label,
    fiscal_range,
    utc_date,
    utc_month,
)
from ledgerloom.functions.ids import stored_at
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import (
    billable,
    current_bills,
    entity_months,
    since_cutoff,
)
from ledgerloom.settings import DEFAULTS, Settings

_FLAT_BILL_COLUMNS = ["_id", "billingId", "type", "createdAt", "price.amount"]


def billable_bills(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bills whose type counts as spend, regardless of date."""
    return billable(Books(spark, data_dir, settings).bills, settings).select(
        _FLAT_BILL_COLUMNS
    )


def bills_since_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bills created on or after the cutoff, regardless of type."""
    return since_cutoff(Books(spark, data_dir, settings).bills, settings).select(
        _FLAT_BILL_COLUMNS
    )


def bill_storage_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bill with its storage timestamp and the delay in days from its billing date."""
    storage_time = stored_at("_id")
    delay_columns = {
        "stored_at": storage_time,
        "days_late": datediff(utc_date(storage_time), utc_date("createdAt")),
    }
    return (
        Books(spark, data_dir, settings)
        .bills.select(_FLAT_BILL_COLUMNS)
        .withColumns(delay_columns)
    )


def bill_calendar_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bill's calendar year and month in UTC."""
    day = utc_date("createdAt")
    return Books(spark, data_dir, settings).bills.select(
        "_id", year(day).alias("year"), month(day).alias("month")
    )


def bill_fiscal_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bill's fiscal year; bills outside the configured years get null and are excluded from the ledger."""
    label = fiscal_range(utc_date("createdAt"), settings.fiscal_years)
    return Books(spark, data_dir, settings).bills.select("_id", label.alias("range"))


def bill_fiscal_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bill's fiscal month label."""
    label = fiscal_month_label(month(utc_month("createdAt")))
    return Books(spark, data_dir, settings).bills.select(
        "_id", label.alias("month_labels")
    )


def bills_with_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join bills to billings on entity id, returning one row per match. Unmatched bills are dropped."""
    books = Books(spark, data_dir, settings)
    entities = books.billings.selectExpr(
        "id AS billingId", "_id AS entity_id", "raison", "companyId"
    )
    return lookup_join(books.bills.select(_FLAT_BILL_COLUMNS), entities, ["billingId"])


def entity_sums_by_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate current spend by entity id, month and bill type, before joins drop unknown and null ids."""
    return entity_months(
        current_bills(Books(spark, data_dir, settings).bills, settings), "type"
    )
