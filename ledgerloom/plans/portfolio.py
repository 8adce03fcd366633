"""CRM accounts: all ingested versions, and the latest version per company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.dates import date_prefix, parse_iso_date
from ledgerloom.functions.text import recode
from ledgerloom.operators.merging import keep_last
from ledgerloom.settings import CRM_FIELD_KEYS, DEFAULTS, Settings
from ledgerloom.sources.crm import organizations

ACTIVE = "ACTIF"
INACTIVE = "INACTIF"

_DATE_COLUMNS = ("company_golive", "signature", "fin_contrat", "awarde", "churn")


def decode_status(code: Column, settings: Settings = DEFAULTS) -> Column:
    """Map a CRM status code to its label. Unknown codes pass through."""
    return recode(
        code,
        {
            code: label
            for label, codes in settings.crm_status_codes.items()
            for code in codes
        },
    )


def crm_portfolio(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per organization on each page, including duplicates. Dates are left unparsed."""
    return _account_versions(pages, settings).select(*CRM_FIELD_KEYS)


def current_accounts(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest account per `societyId`, with parsed dates. The key is unique, so joins never fan out."""
    accounts_with_id = _account_versions(pages, settings).filter("societyId <> ''")
    latest = keep_last(
        accounts_with_id,
        ["societyId"],
        ["fetched_at", "page_id", "position"],
        count_as="crm_rows",
    )
    dates = (parse_iso_date(date_prefix(name)).alias(name) for name in _DATE_COLUMNS)
    return latest.select(
        "societyId", "societyName", "company_status", "account", *dates, "crm_rows"
    )


def _account_versions(pages: DataFrame, settings: Settings) -> DataFrame:
    return organizations(pages, settings.crm_field_keys).withColumns(
        {
            "company_status": decode_status(col("company_status"), settings),
            "company_golive": date_prefix("company_golive"),
        }
    )
