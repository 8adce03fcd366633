"""The main report: spend enriched with company and CRM attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.operators.joins import salted_left_join, lookup_join
from ledgerloom.settings import DEFAULTS, Settings


def company_attributes(company_base: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the full outer join of active companies and CRM rows on `societyId`.

    The company name becomes `societyName_y` and the CRM name `societyName_crm`. Joining these two
    dimension tables first means that the much larger ledger is joined only once.
    """
    companies = company_base.withColumnRenamed("societyName", "societyName_y")
    accounts = portfolio.withColumnRenamed("societyName", "societyName_crm")
    # Spark cannot split a skewed key in a full outer join, so union an anti join and a left join instead.
    unmatched = lookup_join(
        companies, accounts.select("societyId").distinct(), ["societyId"], "left_anti"
    )
    return unmatched.unionByName(
        lookup_join(accounts, companies, ["societyId"], "left"),
        allowMissingColumns=True,
    )


def account_overview(
    ledger: DataFrame, attributes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join the ledger to `company_attributes` on company id and apply the configured status filter.

    Duplicate CRM rows fan out spend, so compute totals from the ledger. Both inputs are scanned twice.
    """
    spend = ledger.withColumnRenamed("companyId", "societyId")
    overview = salted_left_join(
        spend, attributes, ["societyId"], settings.match_null_ids
    )
    return filter_by_status(overview, settings.overview_status)


def filter_by_status(overview: DataFrame, status: str | None) -> DataFrame:
    """Filter to accounts with the given CRM status, or return all rows if `status` is None."""
    return (
        overview if status is None else overview.filter(col("company_status") == status)
    )
