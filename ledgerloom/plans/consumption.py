"""Aggregate bills into spend per billing entity and month.

Bills are by far the largest table and can be heavily skewed towards one entity. They are therefore
pre-aggregated by entity id and month before any join, so only the aggregates are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import (
    fiscal_month_label,
    fiscal_range,
    fiscal_year_start,
    utc_midnight,
    utc_month,
    within_days,
)
from ledgerloom.functions.text import empty_to_null
from ledgerloom.operators.clustering import aggregate_colocated, in_crowded_group
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.merging import first_non_null
from ledgerloom.plans.companies import display_name
from ledgerloom.plans.entities import with_company
from ledgerloom.schemas import MONEY_TOTAL
from ledgerloom.settings import DEFAULTS, Settings

MONTHLY_KEY = ("societyName", "companyId", "raison", "billingId", "year_month")


def billable(bills: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to bills whose type counts as spend."""
    return bills.filter(col("type").isin(*settings.bill_types))


def since_cutoff(bills: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to dated bills on or after the cutoff, pruning earlier partitions if partitioned by `year_month`."""
    if settings.cutoff is None:
        return bills.filter("createdAt IS NOT NULL")
    if "year_month" in bills.columns:
        bills = bills.filter(col("year_month") >= settings.cutoff.replace(day=1))
    return bills.filter(col("createdAt") >= utc_midnight(settings.cutoff))


def current_bills(bills: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the billable rows since the cutoff, which every run reprocesses."""
    return since_cutoff(billable(bills, settings), settings)


def reportable_bills(bills: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to current bills in the configured fiscal years. Only these are eligible for the ledger."""
    bills = current_bills(bills, settings)
    if settings.fiscal_years is None:
        return bills
    first_year, last_year = settings.fiscal_years
    return bills.filter(
        within_days(
            "createdAt", fiscal_year_start(first_year), fiscal_year_start(last_year + 1)
        )
    )


def entity_months(bills: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate `totalAmount` and `count` by `billingId` and UTC `year_month`. Credits keep their stored sign."""
    return bills.groupBy(
        "billingId", utc_month("createdAt").alias("year_month"), *extra_keys
    ).agg(total("price.amount").alias("totalAmount"), count("*").alias("count"))


def entity_owners(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Return the distinct legal names and companies per `billingId`, with their source row count as `copies`."""
    deduplicated = billings.groupBy(expr("id AS billingId"), "raison", "companyId").agg(
        expr("count(*) AS copies")
    )
    return with_company(deduplicated, societies)


def entity_displays(
    billings: DataFrame, societies: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the display company and row count (`copies`) per ledger-eligible `billingId` and legal name."""
    return (
        with_company(billings, societies)
        .filter("id <> '' AND raison <> '' AND name IS NOT NULL")
        .groupBy(expr("id AS billingId"), "raison")
        .agg(*_display_company_aggs(display_name(settings)), expr("count(*) AS copies"))
    )


def label_months(
    totals: DataFrame, owners: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich monthly totals with company and fiscal year, dropping rows with a null legal or company name."""
    return _join_entities(
        totals, owners.filter("raison IS NOT NULL AND name IS NOT NULL")
    ).select(
        display_name(settings).alias("societyName"),
        *(
            "companyId",
            "raison",
            "year_month",
            "month",
            "year",
            "billingId",
            "totalAmount",
            "count",
        ),
        fiscal_range("year_month", settings.fiscal_years).alias("range"),
    )


def monthly_consumption(
    bills: DataFrame,
    billings: DataFrame,
    societies: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute spend and bill count per company, billing entity and month since the cutoff."""
    return label_months(
        entity_months(current_bills(bills, settings)),
        entity_owners(billings, societies),
        settings,
    )


def build_consumption_by_type(
    bills: DataFrame,
    billings: DataFrame,
    societies: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute monthly spend per bill type, using raw company names and keeping rows with null names."""
    totals = entity_months(current_bills(bills, settings), "type")
    return _join_entities(totals, entity_owners(billings, societies)).selectExpr(
        "raison",
        "companyId",
        "billingId",
        "type",
        "year",
        "month",
        "name AS societyName",
        "totalAmount",
        "count",
    )


def conformed_consumption(monthly: DataFrame) -> DataFrame:
    """Aggregate to one row per entity and month, with a single display company and the fiscal month label.

    Empty strings are treated as null. Rows missing a legal name, entity id or fiscal year are dropped. The output
    is clustered by entity. `monthly` is scanned more than once.
    """
    entity_key = ("raison", "billingId")

    def aggregate_months(df: DataFrame) -> DataFrame:
        return df.groupBy(*entity_key, "year_month", "month", "year", "range").agg(
            *_display_company_aggs("societyName"),
            total("totalAmount").alias("totalAmount"),
            sum_counts("count").alias("count"),
        )

    valid_rows = monthly.filter(
        "raison <> '' AND billingId <> '' AND range IS NOT NULL"
    )
    return aggregate_colocated(
        valid_rows,
        entity_key,
        aggregate_months,
        in_crowded_group(valid_rows, entity_key),
    ).select(
        *("raison", "year_month", "month", "year", "billingId", "range"),
        *("societyName", "companyId", "totalAmount", "count"),
        fiscal_month_label(col("month")).alias("month_labels"),
    )


def conformed_months(totals: DataFrame, display_companies: DataFrame) -> DataFrame:
    """Build the rows of `conformed_consumption` directly from the monthly totals of the configured fiscal years.

    An entity's display company does not depend on the month. Resolving it once per entity avoids
    re-aggregating the much larger monthly table.
    """
    return _join_entities(totals, display_companies).select(
        *("raison", "year_month", "month", "year", "billingId"),
        fiscal_range("year_month").alias("range"),
        *("societyName", "companyId", "totalAmount", "count"),
        fiscal_month_label(col("month")).alias("month_labels"),
    )


def _join_entities(totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Join monthly totals to entities on `billingId`, scaling by `copies` so each duplicate billings row counts."""
    return lookup_join(entities, totals, ["billingId"]).selectExpr(
        "* EXCEPT (totalAmount, count)",
        f"CAST(totalAmount * copies AS {MONEY_TOTAL.simpleString()}) AS totalAmount",
        "count * copies AS count",
        "month(year_month) AS month",
        "year(year_month) AS year",
    )


def _display_company_aggs(name: ColumnOrName) -> list[Column]:
    """Return aggregates for a group's first non-empty name and first non-empty company id, ordered by both."""
    name = empty_to_null(name)
    company_id = empty_to_null("companyId")
    return [
        F.min(name).alias("societyName"),
        first_non_null(company_id, [name, company_id]).alias("companyId"),
    ]
