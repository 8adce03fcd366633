"""Negotiated hotel and airline rates, and the tariff report that joins them to spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnull, upper
from pyspark.sql.types import BooleanType

from ledgerloom.functions.arrays import filter_by_field
from ledgerloom.functions.text import (
    fill_null,
    list_to_text,
    map_to_text,
    recode,
    to_text,
)
from ledgerloom.operators.joins import salted_left_join, lookup_join
from ledgerloom.plans.companies import display_name, live_companies
from ledgerloom.settings import DEFAULTS, Settings

FARE_CODE = "FareCode"
# Display labels for the full-credit flag in the tariff report; `False` passes through unchanged.
FULL_CREDIT_LABELS = {"True": "Plein Credit", "": "-"}

_CRM_COLUMNS = (
    "societyName_y",
    "company_status",
    "company_golive",
    "signature",
    "fin_contrat",
    "awarde",
    "account",
    "churn",
)


def rated_companies(societies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to active companies whose name is null or does not match the exclusion pattern."""
    return live_companies(societies).filter(
        isnull("name") | ~F.col("name").rlike(settings.excluded_names)
    )


def fare_codes() -> Column:
    """Extract a company's fare code values in stored order, preserving nulls."""
    return filter_by_field("settings.flight.sabre", "type", FARE_CODE)["value"]


def negotiated_rates(societies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flatten each rated company's hotel, airline and corporate codes and first fare code to non-null strings."""
    columns = {
        "societyId": "_id",
        "societyName": upper(display_name(settings)),
        "hotel": "settings.hotel.SAB",
        "flights": list_to_text("settings.flight.sabre.vendor"),
        "corporateCodes": map_to_text("corporateCodes"),
        "full": to_text(F.col("fullVoucher"), BooleanType()),
        "fareCodeValue": get(fare_codes(), 0),
    }
    return rated_companies(societies, settings).select(
        [fill_null(col).alias(name) for name, col in columns.items()]
    )


def with_rate_key(ledger: DataFrame) -> DataFrame:
    """Align the ledger with the rates join key: `societyId` and the upper-cased `societyName`."""
    return ledger.withColumnRenamed("companyId", "societyId").withColumn(
        "societyName", upper("societyName")
    )


def rated_accounts(rates: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Left join rates to all CRM rows with the same `societyId` and apply the tariff report's display labels."""
    accounts = portfolio.withColumn("societyName_y", upper("societyName")).select(
        "societyId", *_CRM_COLUMNS
    )
    # Spark cannot split a skewed key on the right of a left join, so union an inner join and an anti join instead.
    unmatched = lookup_join(
        rates, accounts.select("societyId").distinct(), ["societyId"], "left_anti"
    )
    labels = {
        "full": recode(F.col("full"), FULL_CREDIT_LABELS),
        "company_status": fill_null("company_status", "-"),
    }
    return (
        lookup_join(rates, accounts, ["societyId"])
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumns(labels)
    )


def tariff_report(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join `rated_accounts` to the ledger on company id and current company name.

    Unmatched accounts are kept with null ledger columns. Both inputs are scanned twice.
    """
    report = salted_left_join(
        accounts, with_rate_key(ledger), ["societyId", "societyName"]
    )
    return report.select(
        *(name for name in report.columns if name not in _CRM_COLUMNS), *_CRM_COLUMNS
    )
