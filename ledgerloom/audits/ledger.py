"""Audit the ledger merge for dropped or double-counted rows, and downstream reports for inflated or missing spend."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    expr,
    isnotnull,
    struct,
    year,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.arrays import matching_labels
from ledgerloom.functions.dates import fiscal_month_label, fiscal_range
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.merging import keep_last
from ledgerloom.plans.books import Books
from ledgerloom.plans.ledger import (
    PRECEDENCE,
    union_ledger_lines,
    deduplicate_ledger_lines,
)
from ledgerloom.schemas import MONEY_TOTAL
from ledgerloom.settings import DEFAULTS, ENTITY_MONTH_KEY, Settings
from ledgerloom.storage.scratch import materialize


def history_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each history line's validation errors: missing keys or measures, and labels inconsistent with its date."""
    month = F.month("year_month")
    date_checks = {
        "not_month_start": expr("day(year_month) = 1"),
        "wrong_month": equal_null("month", month)
        & equal_null("year", year("year_month")),
        "wrong_range": equal_null("range", fiscal_range("year_month")),
        "wrong_label": equal_null("month_labels", fiscal_month_label(month)),
    }
    has_keys = "raison <> '' AND billingId <> '' AND societyName <> '' AND companyId <> '' AND year_month IS NOT NULL"
    problems = {
        "missing_key": expr(f"({has_keys}) IS NOT TRUE"),
        "missing_measure": expr("totalAmount IS NULL OR count IS NULL"),
        **{
            problem: isnotnull("year_month") & ~is_valid
            for problem, is_valid in date_checks.items()
        },
    }
    history = Books(spark, data_dir, settings).consumption_history
    return history.select(
        "row_ord", explode(matching_labels(problems)).alias("problem")
    )


def ledger_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the history lines that the merge discards, with the amounts that replace them."""
    books = Books(spark, data_dir, settings)
    merge_key = settings.ledger_key
    lines = union_ledger_lines(books.consumption_history, books.conformed_consumption)
    replacements = materialize(
        keep_last(
            lines.select(*merge_key, *PRECEDENCE, "totalAmount"),
            merge_key,
            PRECEDENCE,
            count_as="lines",
        )
        .filter("lines > 1")
        .selectExpr(
            *merge_key,
            "is_current",
            "row_ord AS winning_ord",
            "totalAmount AS new_amount",
        )
    )
    old_amount = col("totalAmount").cast(MONEY_TOTAL)
    return (
        lookup_join(
            books.consumption_history, replacements, merge_key, match_nulls=True
        )
        .filter("is_current OR row_ord <> winning_ord")
        .select(
            "row_ord",
            "billingId",
            "companyId",
            "year_month",
            expr("if(is_current, 'current', 'history') AS replaced_by"),
            old_amount.alias("old_amount"),
            "new_amount",
            (col("new_amount") - old_amount).cast(MONEY_TOTAL).alias("difference"),
        )
    )


def ledger_by_entity_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the ledger on entity and month only, so that renamed or moved companies are counted once."""
    return Books(
        spark, data_dir, replace(settings, ledger_key=ENTITY_MONTH_KEY)
    ).recomputed_ledger


def ledger_double_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate entity-month keys in the ledger and the overcounted amount for each."""
    books = Books(spark, data_dir, settings)
    lines = deduplicate_ledger_lines(
        books.consumption_history, books.conformed_consumption, settings.ledger_key
    )
    retained_amount = expr(
        "coalesce(max(if(is_current, totalAmount, NULL)), max_by(totalAmount, row_ord), 0)"
    )
    return (
        lines.dropna(subset=list(ENTITY_MONTH_KEY))
        .groupBy(*ENTITY_MONTH_KEY)
        .agg(
            count("*").alias("row_count"),
            # Wrap in a struct so that null counts as a distinct value.
            count_distinct(struct("societyName")).alias("name_count"),
            count_distinct(struct("companyId")).alias("company_count"),
            total("totalAmount").alias("total_amount"),
            (total("totalAmount") - retained_amount)
            .cast(MONEY_TOTAL)
            .alias("excess_amount"),
        )
        .filter("row_count > 1")
    )


def overview_fanout_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure join fan-out from duplicate CRM rows using row counts, without building the overview.

    The row with a null id shows what a null-safe join would add.
    """
    books = Books(spark, data_dir, settings)
    spend = books.consumption_ledger.groupBy(col("companyId").alias("societyId")).agg(
        count("*").alias("ledger_rows"), total("totalAmount").alias("ledger_amount")
    )
    crm_duplicates = (
        books.crm_portfolio.groupBy("societyId")
        .agg(count("*").alias("crm_rows"))
        .filter("crm_rows > 1")
    )
    return lookup_join(spend, crm_duplicates, ["societyId"], match_nulls=True).select(
        "societyId",
        "ledger_rows",
        "crm_rows",
        expr("ledger_rows * crm_rows AS joined_rows"),
        "ledger_amount",
        expr("ledger_amount * (crm_rows - 1)").cast(MONEY_TOTAL).alias("excess_amount"),
    )


def tariff_missed_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the spend that the tariff report omits because it was booked under another spelling or name."""
    books = Books(spark, data_dir, settings)
    ledger = books.consumption_ledger.withColumnsRenamed(
        {"companyId": "societyId", "societyName": "ledger_name"}
    )
    spend_by_name = ledger.groupBy("societyId", "ledger_name").agg(
        count("*").alias("row_count"),
        total("totalAmount").alias("total_amount"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
    )
    rate_names = books.negotiated_rates.selectExpr(
        "societyId", "societyName AS rate_name"
    )
    return (
        lookup_join(spend_by_name, rate_names, ["societyId"])
        .filter("upper(ledger_name) IS DISTINCT FROM rate_name")
        .select("societyId", "ledger_name", "rate_name", *spend_by_name.columns[2:])
    )
