"""Reports on company subscriptions, items and negotiated rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    count_if,
    explode,
    expr,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.arrays import filter_by_field
from ledgerloom.functions.dates import last_finished_fiscal_year
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.nesting import pages_as_texts
from ledgerloom.plans.books import Books
from ledgerloom.plans.companies import item_pages, live_companies
from ledgerloom.plans.ledger import with_yearly_spend
from ledgerloom.plans.rates import FARE_CODE, rated_companies
from ledgerloom.settings import DEFAULTS, Settings


def subscription_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate live company counts, subscription prices and option usage by salesperson and pack."""
    companies_df = Books(spark, data_dir, settings).company_base
    return companies_df.groupBy("salesName", "pack_name").agg(
        count("*").alias("company_count"),
        total("sub_price").alias("sub_price_total"),
        total("pack_price").alias("pack_price_total"),
        count_if("ssoConnect").alias("sso_companies"),
        count_if("fullVoucher").alias("full_credit_companies"),
    )


def company_items_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each live company's item count and its item ids in ascending order."""
    books = Books(spark, data_dir, settings)
    companies_df = live_companies(books.societies)
    item_lists_df = pages_as_texts(item_pages(companies_df, books.company_items), "id")
    return lookup_join(companies_df, item_lists_df, ["id"], "left").selectExpr(
        "_id AS societyId",
        "id",
        "coalesce(count, 0) AS item_count",
        "coalesce(text, '') AS item_ids",
    )


def company_item_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paginate each live company's item ids, to support lists too large for a single cell.

    Page n covers the id range starting at n * 65,536. Concatenating the pages in order gives the list from
    `company_items_lookup`. Companies without items have no pages.
    """
    books = Books(spark, data_dir, settings)
    companies_df = live_companies(books.societies)
    return lookup_join(
        item_pages(companies_df, books.company_items),
        companies_df.select("_id", "id"),
        ["id"],
    ).selectExpr(
        "_id AS societyId",
        "id",
        "page",
        "bigint(size(ids)) AS item_count",
        "array_join(CAST(ids AS array<string>), ',') AS item_ids",
    )


def negotiated_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each live company's hotel, airline, corporate and fare codes as flattened strings."""
    return Books(spark, data_dir, settings).negotiated_rates


def negotiated_code_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per raw negotiated code, including codes omitted from the flattened report."""
    # Normalize each kind to an array of (vendor, code type, code), so one scan can explode and index them all.
    unpivot_expr = """
        stack(
            3,
            'flight', transform(settings.flight.sabre, code -> array(code.vendor, code.type, code.value)),
            'corporate', transform(map_entries(corporateCodes), code -> array(code.key, NULL, code.value)),
            'hotel', if(settings.hotel.SAB IS NULL, NULL, array(array(NULL, NULL, settings.hotel.SAB)))
        ) AS (kind, codes)
    """
    return (
        rated_companies(Books(spark, data_dir, settings).societies, settings)
        .selectExpr("_id AS societyId", unpivot_expr)
        .selectExpr("societyId", "kind", "posexplode(codes) AS (index, c)")
        .selectExpr(
            "societyId",
            "kind",
            "index + 1 AS place",
            "c[0] AS vendor",
            "c[1] AS code_type",
            "c[2] AS code",
        )
    )


def airline_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each airline, count the companies with negotiated codes and sum their overall fiscal year spend."""
    books = Books(spark, data_dir, settings)
    non_null_fares = F.filter(
        filter_by_field("settings.flight.sabre", "type", FARE_CODE),
        lambda c: c["value"].isNotNull(),
    )
    company_vendors_df = rated_companies(books.societies, settings).select(
        expr("_id AS societyId"),
        array_distinct(array_compact("settings.flight.sabre.vendor")).alias("vendors"),
        non_null_fares["vendor"].alias("fare_vendors"),
    )
    return (
        with_yearly_spend(
            company_vendors_df,
            books.consumption_ledger,
            {"spend": last_finished_fiscal_year(settings.report_date)},
        )
        .withColumn("vendor", explode("vendors"))
        .groupBy("vendor")
        .agg(
            count("*").alias("company_count"),
            expr(
                "count_if(array_contains(fare_vendors, vendor)) AS fare_code_companies"
            ),
            total("spend").alias("total_amount"),
        )
    )
