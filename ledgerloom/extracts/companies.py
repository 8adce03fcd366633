"""Extracts of company documents and the report values derived from their nested fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    expr,
    get,
    to_json,
    upper,
)

from ledgerloom.functions.arrays import first_non_null, filter_by_field
from ledgerloom.functions.text import list_to_text, map_to_text, recode, to_text
from ledgerloom.plans.books import Books
from ledgerloom.plans.companies import display_name, sort_newest_first, with_items
from ledgerloom.plans.publication import prepare_for_publication
from ledgerloom.plans.rates import (
    FARE_CODE,
    FULL_CREDIT_LABELS,
    fare_codes,
    rated_companies,
)
from ledgerloom.settings import DEFAULTS, Settings


def rated_company_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the live companies that are not excluded by name from the rate reports."""
    return rated_companies(
        Books(spark, data_dir, settings).societies, settings
    ).selectExpr("_id AS societyId", "name")


def company_display_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's stored name and the display name used in reports."""
    return _select_company_columns(
        Books(spark, data_dir, settings),
        name=col("name"),
        societyName=display_name(settings),
    )


def company_matching_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's upper-cased name, which the tariff report uses as a join key for spend."""
    return _select_company_columns(
        Books(spark, data_dir, settings), societyName=upper(display_name(settings))
    )


def company_settings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten each company's scalar settings into columns; a missing section yields null."""
    return Books(spark, data_dir, settings).societies.selectExpr(
        "_id AS societyId",
        "settings.flight.bluebizz",
        "settings.config.ssoConnect",
        "settings.hotel.SAB AS hotel",
        "settings.amex.cardHolderName AS amex",
    )


def company_pack_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's subscription pack names as a JSON array, skipping null names."""
    names = array_compact("settings.subscriptions.name")
    return _select_company_columns(
        Books(spark, data_dir, settings), packs=to_json(names)
    )


def company_first_packs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the name of each company's first pack and its first non-null pack name, which reports use."""
    names = "settings.subscriptions.name"
    return _select_company_columns(
        Books(spark, data_dir, settings),
        first_pack=get(names, 0),
        pack_name=first_non_null(names),
    )


def company_fare_code_airlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the fare codes among each company's airline codes and list their airlines."""
    vendors = filter_by_field("settings.flight.sabre", "type", FARE_CODE)["vendor"]
    return _select_company_columns(
        Books(spark, data_dir, settings),
        codes=array_size(vendors),
        airlines=list_to_text(vendors),
    )


def company_fare_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's fare code values as a JSON array, with null for missing values."""
    return _select_company_columns(
        Books(spark, data_dir, settings), fare_codes=to_json(fare_codes())
    )


def company_airlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the airlines each company has codes for, as a single string."""
    return _select_company_columns(
        Books(spark, data_dir, settings),
        flights=list_to_text("settings.flight.sabre.vendor"),
    )


def company_corporate_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's contract codes by airline, as a single string."""
    return _select_company_columns(
        Books(spark, data_dir, settings), corporateCodes=map_to_text("corporateCodes")
    )


def company_credit_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each rated company's full-credit flag and its label in the tariff report."""
    label = recode(col("full"), FULL_CREDIT_LABELS).alias("label")
    return Books(spark, data_dir, settings).negotiated_rates.select(
        "societyId", "full", label
    )


def companies_with_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every company, regardless of status, with its item ids as a JSON array (empty if it has none)."""
    books = Books(spark, data_dir, settings)
    return with_items(books.societies, books.company_items).selectExpr(
        "_id AS societyId", "to_json(items) AS items"
    )


def newest_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the live companies sorted by creation date descending, nulls last."""
    return sort_newest_first(
        Books(spark, data_dir, settings).company_base.select(
            "societyId", "societyName", "createdAt"
        )
    )


def company_base_as_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the company base with every column converted to a string, preserving nulls."""
    base = Books(spark, data_dir, settings).company_base
    return base.withColumns(
        {field.name: to_text(col(field.name), field.dataType) for field in base.schema}
    )


def company_base_for_publication(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format the company base for publication: empty strings for null text, and a numeric subscription price."""
    return prepare_for_publication(
        Books(spark, data_dir, settings).company_base, settings.numeric_columns
    )


def _select_company_columns(books: Books, **columns: Column) -> DataFrame:
    return books.societies.select(
        expr("_id AS societyId"),
        *(column.alias(name) for name, column in columns.items())
    )
