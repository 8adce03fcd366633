"""Flatten nested company documents into attribute columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc_nulls_last, expr

from ledgerloom.functions.arrays import first_non_null
from ledgerloom.functions.text import replace_literals
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.nesting import collect_id_pages, pages_as_lists
from ledgerloom.schemas import LIVE_COMPANY
from ledgerloom.settings import DEFAULTS, Settings


def live_companies(societies: DataFrame) -> DataFrame:
    """Filter to companies that are active clients."""
    return societies.filter(f"status = {LIVE_COMPANY}")


def display_name(settings: Settings = DEFAULTS) -> Column:
    """Return the company `name` with the configured display replacements applied."""
    return replace_literals(col("name"), settings.name_replacements)


def profile_columns(settings: Settings = DEFAULTS) -> list[Column | str]:
    """Return the main company columns. Subscription name and price each take their first non-null value."""
    return [
        expr("_id AS societyId"),
        "id",
        display_name(settings).alias("societyName"),
        "status",
        "sub_price",
        "fceCode",
        "createdAt",
        "salesName",
        "fullVoucher",
        first_non_null("settings.subscriptions.name").alias("pack_name"),
        first_non_null("settings.subscriptions.price.amount").alias("pack_price"),
        "settings.flight.bluebizz",
        "settings.config.ssoConnect",
    ]


def company_base(societies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return active companies with their first subscription and main settings."""
    return live_companies(societies).select(profile_columns(settings))


def sort_newest_first(companies: DataFrame) -> DataFrame:
    """Sort the company base for output: `createdAt` descending with nulls last, then `societyId`."""
    return companies.orderBy(desc_nulls_last("createdAt"), "societyId")


def item_pages(companies: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the companies' item ids into pages of bounded size. The join key is the company's `id`, not `_id`."""
    pages = collect_id_pages(
        items.selectExpr("society._id AS id", "item_id"), "id", "item_id"
    )
    return lookup_join(pages, companies.select("id").distinct(), ["id"], "left_semi")


def with_items(companies: DataFrame, items: DataFrame) -> DataFrame:
    """Add `items`, an array of each company's item ids in ascending order, empty if it has none."""
    joined = lookup_join(
        companies, pages_as_lists(item_pages(companies, items), "id"), ["id"], "left"
    )
    return joined.withColumn("items", coalesce("ids", array())).drop("ids")
