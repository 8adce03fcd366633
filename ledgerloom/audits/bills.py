"""Bill audits: ledger reconciliation, unattributed spend, duplicates and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from ledgerloom.functions.amounts import from_cents, sum_counts, to_cents, total
from ledgerloom.functions.dates import fiscal_range, utc_midnight, utc_month
from ledgerloom.functions.ids import object_id
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.medians import compute_median_bounds, compute_exact_medians
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import billable, current_bills
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize

# Bill types that charge a client, as opposed to credits.
CHARGE_TYPES = ("receipt", "unitary")


def spend_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile bills with the ledger by month and outcome: reported, or the first reason for exclusion.

    `total_amount` counts each bill once. `reported_amount` is the ledger amount for those bills, and
    is larger where duplicate entities cause join fan-out.
    """
    books = Books(spark, data_dir, settings)
    is_before_cutoff = (
        col("createdAt") < utc_midnight(settings.cutoff)
        if settings.cutoff
        else lit(False)
    )
    exclusion_reason = (
        when(isnull("type") | ~col("type").isin(*settings.bill_types), "other_type")
        .when(isnull("createdAt"), "undated")
        .when(is_before_cutoff, "before_cutoff")
    )
    # Excluded bills need no entity lookup, so nulling their join key reduces them to a few rows before the shuffle.
    bill_totals = (
        books.bills.withColumn("excluded", exclusion_reason)
        .groupBy(
            expr("if(excluded IS NULL, billingId, NULL) AS billingId"),
            utc_month("createdAt").alias("year_month"),
            "excluded",
        )
        .agg(count("*").alias("bills"), total("price.amount").alias("amount"))
    )
    fiscal_year_reason = when(
        fiscal_range("year_month", settings.fiscal_years).isNull(), "no_fiscal_year"
    )
    return (
        _with_entity_match_status(bill_totals, books.billings, books.societies)
        .withColumn(
            "outcome", coalesce("excluded", "gap", fiscal_year_reason, lit("reported"))
        )
        .groupBy("year_month", "outcome")
        .agg(
            sum_counts("bills").alias("bill_count"),
            total("amount").alias("total_amount"),
            total(expr("if(outcome = 'reported', amount * usable, NULL)")).alias(
                "reported_amount"
            ),
        )
    )


def unattributed_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the entity ids whose current bills are missing from all reports, so that master data can be repaired."""
    books = Books(spark, data_dir, settings)
    bill_totals = (
        current_bills(books.bills, settings)
        .groupBy("billingId")
        .agg(
            count("*").alias("bill_count"),
            total("price.amount").alias("total_amount"),
            F.min("createdAt").alias("first_at"),
            F.max("createdAt").alias("last_at"),
        )
    )
    unmatched = _with_entity_match_status(
        bill_totals, books.billings, books.societies
    ).filter("gap IS NOT NULL")
    return unmatched.selectExpr("billingId", "gap AS outcome", *bill_totals.columns[1:])


def _with_entity_match_status(
    bill_totals: DataFrame, billings: DataFrame, societies: DataFrame
) -> DataFrame:
    """Add `usable`, the count of valid billings rows per `billingId`, and `gap`, the reason if there are none."""
    companies = societies.selectExpr("_id AS societyId", "name", "true AS known")
    entities = (
        lookup_join(
            billings.withColumn("societyId", object_id("companyId")),
            companies,
            ["societyId"],
            "left",
        )
        .groupBy(col("id").alias("billingId"))
        .agg(
            count("known").alias("owned"),
            expr("count_if(name IS NOT NULL AND raison <> '' AND id <> '') AS usable"),
        )
    )
    reason = "CASE WHEN owned IS NULL THEN 'no_entity' WHEN owned = 0 THEN 'no_company' WHEN usable = 0 THEN 'no_name' END"
    return lookup_join(bill_totals, entities, ["billingId"], "left").withColumn(
        "gap", expr(reason)
    )


def duplicate_bills(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find bills resubmitted under a different id, each with the id of its original."""
    return find_copies(billable(Books(spark, data_dir, settings).bills, settings))


def find_copies(bills: DataFrame) -> DataFrame:
    """Return bills with the same entity, type, timestamp and amount as a bill with a smaller id.

    Counting 8-byte hashes first narrows the full comparison to a few candidates. Each duplicate is then joined
    only to its group's smallest id, so the cost is linear in the number of duplicates.
    """
    dedup_keys = ["billingId", "type", "createdAt", "amount"]
    complete_bills = bills.select(
        "_id", "billingId", "type", "createdAt", "price.amount"
    ).dropna()
    hashed_bills = complete_bills.withColumn("digest", xxhash64(*dedup_keys))
    duplicate_hashes = materialize(
        hashed_bills.groupBy("digest").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        lookup_join(hashed_bills, duplicate_hashes, ["digest"]).drop("digest")
    )
    originals = candidates.groupBy(dedup_keys).agg(F.min("_id").alias("original_id"))
    return lookup_join(candidates, originals, dedup_keys).filter("_id <> original_id")


def unusual_bills(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag charges far above their entity's median amount, before they distort the monthly figures."""
    return find_outliers(Books(spark, data_dir, settings).bills)


def find_outliers(bills: DataFrame, factor: int = 10, min_bills: int = 20) -> DataFrame:
    """Return charges above `factor` times the entity's exact median, for entities with at least `min_bills` charges."""
    charges = (
        bills.filter(col("type").isin(*CHARGE_TYPES))
        .filter("billingId IS NOT NULL AND price.amount > 0")
        .select(
            "_id",
            "billingId",
            "createdAt",
            "price.amount",
            to_cents(col("price.amount")).alias("value"),
        )
    )
    # Approximate median bounds prune most entities and bills, so the exact median is computed on few rows.
    min_threshold = col("low").cast("decimal(20,0)") * factor
    median_bounds = materialize(
        compute_median_bounds(charges, "billingId").filter(
            (col("size") >= min_bills) & (col("largest") > min_threshold)
        )
    )
    is_candidate = expr("value BETWEEN low AND high") | (col("value") > min_threshold)
    candidates = materialize(
        lookup_join(charges, median_bounds, ["billingId"])
        .filter(is_candidate)
        .select(charges.columns)
    )
    return (
        lookup_join(
            candidates,
            compute_exact_medians(candidates, median_bounds, "billingId"),
            ["billingId"],
        )
        .select(
            "_id",
            "billingId",
            "createdAt",
            "amount",
            from_cents(col("median")).alias("median_amount"),
        )
        .filter(col("amount") > col("median_amount") * factor)
    )
