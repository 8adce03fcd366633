"""Groups of companies linked, directly or transitively, by shared billing entities or direct-debit mandates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import fiscal_year, fiscal_year_label, utc_date
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import billable
from ledgerloom.plans.entities import with_company
from ledgerloom.settings import DEFAULTS, Settings


def company_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each company to a group, identified by the smallest company id in that group."""
    books = Books(spark, data_dir, settings)
    return find_groups(books.billings, books.societies)


def find_groups(
    billings: DataFrame, societies: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each company's `societyId`, `group_id` and `group_size`. An unlinked company forms its own group."""
    link_keys = (
        with_company(billings, societies)
        .selectExpr("societyId AS a", "'entity' AS kind", "id AS held")
        .union(societies.selectExpr("_id", "'mandate'", "explode(billings.mandatId)"))
        .filter("held <> ''")
    )
    # Link companies that share a key to the smallest id among them: one edge per company instead of one per pair.
    hubs = (
        link_keys.groupBy("kind", "held")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b <> last")
    )
    components = connected_components(
        lookup_join(link_keys, hubs, ["kind", "held"]), edges_per_task
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_companies = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "_id"
    )
    return societies.join(linked_companies, "_id", "left").selectExpr(
        "_id AS societyId",
        "coalesce(group_id, _id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def group_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate spend by group and fiscal year, counting the bills of a shared entity only once."""
    books = Books(spark, data_dir, settings)
    owners = with_company(
        books.billings.filter("id <> ''"), books.societies
    ).selectExpr("id AS billingId", "societyId")
    entity_groups = lookup_join(
        owners, find_groups(books.billings, books.societies), ["societyId"]
    ).drop("societyId")
    entity_yearly_totals = (
        billable(books.bills, settings)
        .filter("createdAt IS NOT NULL")
        .groupBy("billingId", fiscal_year(utc_date("createdAt")).alias("year"))
        .agg(count("*").alias("bills"), total("price.amount").alias("amount"))
    )
    return (
        lookup_join(entity_yearly_totals, entity_groups.distinct(), ["billingId"])
        .groupBy(
            "group_id", fiscal_year_label(col("year")).alias("range"), "group_size"
        )
        .agg(
            sum_counts("bills").alias("bill_count"),
            total("amount").alias("total_amount"),
        )
    )
