"""Compute how new and corrected bills change monthly spend. Stored bills are scanned but never fully shuffled."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import shift_months, utc_month, within_days
from ledgerloom.operators.screening import semi_join_keys
from ledgerloom.plans.consumption import reportable_bills
from ledgerloom.settings import DEFAULTS, Settings

_FIELDS = ("billingId", "type", "createdAt", "price")


def replaced_bills(bills: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the bills that have a correction. Ids increase over time, so the range filter can skip older files."""
    min_id, max_id = corrections.selectExpr("min(_id)", "max(_id)").first()
    return semi_join_keys(
        bills.filter(col("_id").between(min_id, max_id)), corrections, ["_id"]
    )


def affected_months(*versions: DataFrame, settings: Settings = DEFAULTS) -> set[date]:
    """Collect the distinct UTC months of the reportable bills in any of the inputs."""
    bills = reduce(DataFrame.union, (df.select(*_FIELDS) for df in versions))
    return {
        month
        for (month,) in reportable_bills(bills, settings)
        .select(utc_month("createdAt"))
        .distinct()
        .collect()
    }


def filter_by_months(bills: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter bills to the given UTC months, adding a range filter for predicate pushdown."""
    in_range = within_days("createdAt", min(months), shift_months(max(months), 1))
    return bills.filter(in_range & utc_month("createdAt").isin(*months))


def sums_before_and_after(
    bills: DataFrame,
    replaced: DataFrame,
    corrections: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute reportable `old_amount`, `old_count`, `new_amount` and `new_count` per `billingId` and `year_month`.

    The new totals are the old totals minus the `replaced` bills plus the `corrections`.
    """
    weighted_bills = (
        bills.selectExpr(*_FIELDS, "1 AS old", "1 AS new")
        .union(replaced.selectExpr(*_FIELDS, "0", "-1"))
        .union(corrections.selectExpr(*_FIELDS, "0", "1"))
    )
    measures = []
    for side in ("old", "new"):
        signed_amount = expr(
            f"CASE {side} WHEN 1 THEN price.amount WHEN -1 THEN -price.amount END"
        )
        measures += [
            total(signed_amount).alias(f"{side}_amount"),
            sum_counts(side).alias(f"{side}_count"),
        ]
    grouped = reportable_bills(weighted_bills, settings).groupBy(
        "billingId", utc_month("createdAt").alias("year_month")
    )
    return grouped.agg(*measures)


def select_side_sums(side: str, totals: DataFrame) -> DataFrame:
    """Select the `old` or `new` side of `sums_before_and_after` as monthly totals, dropping rows with no bills."""
    return totals.filter(f"{side}_count > 0").selectExpr(
        "billingId",
        "year_month",
        f"{side}_amount AS totalAmount",
        f"{side}_count AS count",
    )
