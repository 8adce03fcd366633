"""Extracts of the frozen consumption history at each stage of the ledger and report pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import month_start
from ledgerloom.operators.columns import drop_matching, suffix_collisions
from ledgerloom.operators.joins import salted_left_join, lookup_join
from ledgerloom.operators.merging import keep_last
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import MONTHLY_KEY, conformed_consumption
from ledgerloom.plans.ledger import union_ledger_lines
from ledgerloom.plans.publication import MERGE_SUFFIX_PATTERN
from ledgerloom.plans.rates import with_rate_key
from ledgerloom.settings import DEFAULTS, Settings


def history_by_society(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the history with `companyId` renamed to `societyId` to match the company and CRM tables."""
    return Books(spark, data_dir, settings).consumption_history.withColumnsRenamed(
        {"companyId": "societyId"}
    )


def history_in_calendar_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sort the history by year and month, preserving file order within each month."""
    return Books(spark, data_dir, settings).consumption_history.orderBy(
        "year", "month", "row_ord"
    )


def history_stated_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each history row's `year_month` and the month derived from its `year` and `month` columns."""
    stated_month = month_start(col("year"), col("month")).alias("stated_month")
    return Books(spark, data_dir, settings).consumption_history.select(
        "row_ord", "year_month", stated_month
    )


def history_sums(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum history amounts and counts by monthly key, dropping rows with a null in any key column."""
    valid_df = Books(spark, data_dir, settings).consumption_history.dropna(
        subset=list(MONTHLY_KEY)
    )
    return valid_df.groupBy(*MONTHLY_KEY).agg(
        total("totalAmount").alias("totalAmount"), sum_counts("count").alias("count")
    )


def history_totals_by_entity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the history like current spend: by entity and month, attributed to the first company by name."""
    history_df = Books(spark, data_dir, settings).consumption_history
    return conformed_consumption(
        history_df.dropna(subset=["year_month", "month", "year"])
    )


def deduplicated_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the history by ledger key, keeping the last row in file order."""
    return keep_last(
        Books(spark, data_dir, settings).consumption_history,
        settings.ledger_key,
        ["row_ord"],
    )


def history_and_current_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the historical and current ledger rows without deduplicating."""
    books = Books(spark, data_dir, settings)
    return union_ledger_lines(books.consumption_history, books.conformed_consumption)


def history_with_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join the history to live companies. `societyName_x` is the historical name, `societyName_y` the current."""
    companies_df = Books(spark, data_dir, settings).company_base
    history_df, companies_df = suffix_collisions(
        history_by_society(spark, data_dir, settings), companies_df, ["societyId"]
    )
    return lookup_join(history_df, companies_df, ["societyId"], "left")


def history_with_company_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join the history to live companies, dropping non-key columns present on both sides."""
    return drop_matching(
        history_with_companies(spark, data_dir, settings), MERGE_SUFFIX_PATTERN
    )


def rates_with_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join rated companies to the history on company id and current name (case-insensitive)."""
    books = Books(spark, data_dir, settings)
    join_keys = ["societyId", "societyName"]
    history_df = with_rate_key(books.consumption_history).select(
        *join_keys, "row_ord", "year_month", "totalAmount"
    )
    return salted_left_join(
        books.negotiated_rates.select(join_keys), history_df, join_keys
    )
