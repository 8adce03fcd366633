"""Validate raw CRM pages and document exports in the landing zone before downstream processing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, expr, posexplode_outer, sha2

from ledgerloom.functions.documents import has_field, value_kind, with_parsed_document
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.crm import validate_pages, rejected_pages
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse


def crm_page_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate each CRM page, count its total and incomplete organizations, and flag duplicate pages.

    Pages that are not `ok` are quarantined. The account manager is the only optional field.
    """
    required_keys = [
        key for name, key in settings.crm_field_keys.items() if name != "account"
    ]

    def is_missing_required_field(organization: Column) -> Column:
        return ~reduce(and_, (has_field(organization, key) for key in required_keys))

    # Compare pages by hash to avoid shuffling their bodies.
    pages = materialize(
        validate_pages(Books(spark, data_dir, settings).crm_pages).select(
            "page_id",
            "fetched_at",
            "verdict",
            array_size("organizations").alias("organizations"),
            array_size(F.filter("organizations", is_missing_required_field)).alias(
                "incomplete"
            ),
            sha2("body", 256).alias("digest"),
            expr("if(verdict = 'ok', NULL, body) AS body"),
        )
    )
    Warehouse(spark, out_dir).quarantine("crm_pages", rejected_pages(pages))
    first_pages = pages.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    return lookup_join(pages, first_pages, ["digest"], "left").selectExpr(
        "page_id",
        "verdict",
        "coalesce(organizations, 0L) AS organizations",
        "coalesce(incomplete, 0L) AS incomplete",
        "coalesce(page_id > first_page, false) AS repeated",
    )


def export_field_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the top-level fields and value types in the bill and society exports to detect schema drift."""
    books = Books(spark, data_dir, settings)
    bills = books.bill_export.selectExpr("'bill_export' AS source", "line")
    return profile_fields(
        bills.union(books.society_export.selectExpr("'society_export'", "line"))
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the count and share of parseable lines per `source`, field and value type."""
    # A parsed object lists its fields sorted by name. The JVM's charset may corrupt non-ASCII names
    # during parsing, so those are recovered from the raw JSON.
    raw_keys_expr = "sort_array(array_distinct(json_object_keys(line)))"
    field_name_expr = f"if(length(name) = octet_length(name) OR array_contains({raw_keys_expr}, name), name, {raw_keys_expr}[place])"
    # Also count each line once, at its first field, to get the totals without parsing twice.
    counts = materialize(
        with_parsed_document(lines, "line", "map<string, variant>")
        .filter("document IS NOT NULL")
        .select(
            "source",
            "line",
            posexplode_outer("document").alias("place", "name", "value"),
        )
        .withColumn("field", expr(field_name_expr))
        .groupBy("source", "field", value_kind("value").alias("kind"))
        .agg(
            count("*").alias("line_count"),
            expr("count_if(coalesce(place, 0) = 0) AS lines_begun"),
        )
    )
    totals = counts.groupBy("source").agg(F.sum("lines_begun").alias("lines"))
    return lookup_join(
        counts.filter("field IS NOT NULL"), totals, ["source"]
    ).selectExpr("source", "field", "kind", "line_count", "line_count / lines AS share")
