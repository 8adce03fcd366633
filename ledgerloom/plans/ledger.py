"""Build the ledger by merging the immutable history with the spend recomputed since the cutoff."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trunc, when

from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import fiscal_year_name
from ledgerloom.operators.clustering import aggregate_colocated, in_crowded_group
from ledgerloom.operators.merging import keep_last
from ledgerloom.settings import LEDGER_KEY

# Current rows take precedence over history rows; among history rows, the last in file order is kept.
PRECEDENCE = ("is_current", "row_ord")

_ENTITY_COLUMNS = ("companyId", "societyName", "raison", "billingId")


def union_ledger_lines(history: DataFrame, current: DataFrame) -> DataFrame:
    """Union history and current rows by column name, including the `PRECEDENCE` columns."""
    recomputed = current.selectExpr(
        "*", "true AS is_current", "bigint(NULL) AS row_ord"
    )
    return history.selectExpr("*", "false AS is_current").unionByName(
        recomputed, allowMissingColumns=True
    )


def deduplicate_ledger_lines(
    history: DataFrame, current: DataFrame, key: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    """Deduplicate history and current rows by `key`, keeping the `PRECEDENCE` columns for lineage."""
    return keep_last(union_ledger_lines(history, current), key, PRECEDENCE)


def consumption_ledger(
    history: DataFrame, current: DataFrame, key: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    """Upsert `current` into `history`, one row per key. Amounts are replaced, not summed, so this is idempotent."""
    return deduplicate_ledger_lines(history, current, key).drop(*PRECEDENCE)


def crowded_entities(history: DataFrame, key: Sequence[str] = LEDGER_KEY) -> Column:
    """Scan the history and return a predicate that matches its skewed entity keys."""
    return in_crowded_group(history, _entity_key_columns(key))


def clustered_ledger(
    history: DataFrame,
    current: DataFrame,
    key: Sequence[str] = LEDGER_KEY,
    is_skewed: Column | None = None,
) -> DataFrame:
    """The rows of `consumption_ledger` with each entity's months side by side.

    The history is read more than once; `crowded` saves one scan where its `crowded_entities` are known.
    """
    entity_key = _entity_key_columns(key)
    dedup_key = [*entity_key, *(name for name in key if name not in entity_key)]
    lines = union_ledger_lines(history, current)
    is_skewed = crowded_entities(history, key) if is_skewed is None else is_skewed
    deduplicated = aggregate_colocated(
        lines, entity_key, lambda df: keep_last(df, dedup_key, PRECEDENCE), is_skewed
    )
    return deduplicated.drop(*PRECEDENCE)


def _entity_key_columns(key: Sequence[str]) -> list[str]:
    return [name for name in _ENTITY_COLUMNS if name in key]


def company_yearly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate `total_amount` by fiscal `range` and `companyId`, excluding null keys."""
    return (
        ledger.filter("range IS NOT NULL AND companyId IS NOT NULL")
        .groupBy("range", "companyId")
        .agg(total("totalAmount").alias("total_amount"))
    )


def company_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate `amount` and `bill_count` by `companyId` and calendar `year_month`, excluding null keys."""
    return (
        ledger.filter("year_month IS NOT NULL AND companyId IS NOT NULL")
        .groupBy("companyId", trunc("year_month", "month").alias("year_month"))
        .agg(
            total("totalAmount").alias("amount"),
            sum_counts("count").alias("bill_count"),
        )
    )


def with_yearly_spend(
    companies: DataFrame, ledger: DataFrame, years: Mapping[str, int]
) -> DataFrame:
    """Add one fiscal-year spend column per entry in `years`, joined on `societyId` and defaulting to 0."""
    labels = {name: fiscal_year_name(year) for name, year in years.items()}
    amount_col = col("totalAmount")
    range_col = col("range")
    spend = (
        ledger.filter(range_col.isin(*labels.values()))
        .groupBy(col("companyId").alias("societyId"))
        .agg(
            *(
                total(when(range_col == label, amount_col)).alias(name)
                for name, label in labels.items()
            )
        )
    )
    return companies.join(spend, "societyId", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in years}
    )
