"""Itemized statements of the bills that make up each entity's reported spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerloom.functions.dates import fiscal_year, utc_month
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import running_sums
from ledgerloom.plans.consumption import entity_months
from ledgerloom.schemas import MONEY_TOTAL

_MONTH_KEY = ["billingId", "year_month"]


def build_statements(bills: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each reportable bill of `entities` with its `line_no` and month-to-date and year-to-date totals.

    Lines are ordered by timestamp, then id, and numbering restarts each fiscal year. Null amounts count as 0. An
    entity's bills can be summed across many tasks; only its twelve monthly totals share a window partition.
    """
    year_window = Window.partitionBy("billingId", fiscal_year("year_month")).orderBy(
        "year_month"
    )
    totals = lookup_join(
        entity_months(bills),
        entities.select("billingId").distinct(),
        ["billingId"],
        "left_semi",
    )
    opening_balances = totals.select(
        *_MONTH_KEY,
        (F.sum("count").over(year_window) - col("count")).alias("earlier_lines"),
        (F.sum("totalAmount").over(year_window) - col("totalAmount")).alias(
            "earlier_amount"
        ),
    )
    lines = bills.select("_id", "billingId", "type", "createdAt", "price.amount")
    running_totals = running_sums(
        lines.withColumn("year_month", utc_month("createdAt")),
        _MONTH_KEY,
        ["createdAt", "_id"],
        {"place": lit(1), "so_far": col("amount")},
    )
    return lookup_join(running_totals, opening_balances, _MONTH_KEY).select(
        *(
            "_id",
            "billingId",
            expr("earlier_lines + place AS line_no"),
            "type",
            "createdAt",
            "year_month",
            "amount",
        ),
        col("so_far").cast(MONEY_TOTAL).alias("month_to_date"),
        expr("earlier_amount + so_far").cast(MONEY_TOTAL).alias("year_to_date"),
    )
