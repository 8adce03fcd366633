"""Spend by period, company, bill type and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    month,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
)

from ledgerloom.functions.amounts import sum_counts, total
from ledgerloom.functions.dates import (
    fiscal_month_label,
    fiscal_year,
    fiscal_year_start,
    last_finished_fiscal_year,
)
from ledgerloom.functions.text import fill_null
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import running_sums
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import build_consumption_by_type
from ledgerloom.plans.entities import PAYMENT_METHODS
from ledgerloom.plans.ledger import company_monthly_totals, company_yearly_totals
from ledgerloom.schemas import MONEY_TOTAL
from ledgerloom.settings import DEFAULTS, Settings


def consumption_by_bill_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly entity spend by bill type in chronological order, including rows with missing names."""
    books = Books(spark, data_dir, settings)
    by_type = build_consumption_by_type(
        books.bills, books.billings, books.societies, settings
    )
    # The extra sort keys let a single month span multiple partitions.
    return by_type.orderBy("year", "month", "billingId", "companyId", "raison", "type")


def fiscal_month_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each company's monthly and year-to-date spend with the previous fiscal year."""
    ledger = Books(spark, data_dir, settings).consumption_ledger
    return compare_with_prior_year(
        ledger, last_finished_fiscal_year(settings.report_date)
    )


def compare_with_prior_year(ledger: DataFrame, year: int) -> DataFrame:
    """Compare monthly spend in the fiscal year starting in `year` with the prior year.

    Returns twelve rows for each company that has ledger rows in either year.
    """
    # Group sizes are bounded: at most 24 months per company here, and 12 rows per window partition below.
    monthly_spend = (
        company_monthly_totals(
            ledger.filter(fiscal_year("year_month").between(year - 1, year))
        )
        .groupBy("companyId")
        .agg(
            map_from_entries(collect_list(struct("year_month", "amount"))).alias(
                "spend"
            )
        )
    )
    months = transform(
        sequence(lit(0), lit(11)), lambda n: add_months(lit(fiscal_year_start(year)), n)
    )
    ytd_window = Window.partitionBy("companyId").orderBy("year_month")
    growth = "if(prior_ytd_amount > 0, double(ytd_amount - prior_ytd_amount) / double(prior_ytd_amount), NULL)"
    return (
        monthly_spend.withColumn("year_month", explode(months))
        .select(
            "companyId",
            "year_month",
            fiscal_month_label(month("year_month")).alias("month_labels"),
            expr("coalesce(try_element_at(spend, year_month), 0) AS amount"),
            expr(
                "coalesce(try_element_at(spend, add_months(year_month, -12)), 0) AS prior_amount"
            ),
        )
        .withColumns(
            {
                "ytd_amount": F.sum("amount").over(ytd_window).cast(MONEY_TOTAL),
                "prior_ytd_amount": F.sum("prior_amount")
                .over(ytd_window)
                .cast(MONEY_TOTAL),
            }
        )
        .withColumn("ytd_growth", expr(growth))
    )


def spend_subtotals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the ledger into a grand total and subtotals per fiscal year, company and entity."""
    ledger = Books(spark, data_dir, settings).consumption_ledger
    keys = ["range", "companyId", "billingId"]
    entity_totals = ledger.groupBy(keys).agg(
        total("totalAmount").alias("amount"), sum_counts("count").alias("bills")
    )
    # A rollup of empty input has no grand total. A placeholder row forces one and is filtered out at other levels.
    placeholder = spark.range(1, numPartitions=1).select(
        lit(None).cast("bigint").alias("bills")
    )
    level = "CASE grouping_id() WHEN 0 THEN 'entity' WHEN 1 THEN 'company' WHEN 3 THEN 'range' ELSE 'total' END"
    return (
        entity_totals.withColumn("entity", col("billingId"))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            expr(level).alias("level"),
            total("amount").alias("total_amount"),
            F.sum("bills").alias("bill_count"),
            count_distinct("entity").alias("entity_count"),
        )
        .filter("bill_count IS NOT NULL OR level = 'total'")
        .selectExpr(
            "level",
            *keys,
            "total_amount",
            "coalesce(bill_count, 0) AS bill_count",
            "entity_count",
        )
    )


def top_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the top companies by spend per account manager and fiscal year. Unassigned companies form one group."""
    books = Books(spark, data_dir, settings)
    managers = books.current_accounts.selectExpr("societyId AS companyId", "account")
    # Spark applies the limit in each task before the shuffle, so no task has to hold a manager's full list.
    rank_window = Window.partitionBy("range", "account").orderBy(
        desc("total_amount"), "companyId"
    )
    return (
        lookup_join(
            company_yearly_totals(books.consumption_ledger),
            managers,
            ["companyId"],
            "left",
        )
        .select(
            "range",
            "account",
            row_number().over(rank_window).alias("place"),
            "companyId",
            "total_amount",
        )
        .filter(col("place") <= top_n)
    )


def spend_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank companies by fiscal-year spend, with cumulative shares to measure client concentration."""
    spend = company_yearly_totals(
        Books(spark, data_dir, settings).consumption_ledger
    ).filter("total_amount > 0")
    amount = col("total_amount")
    ranked = running_sums(
        spend,
        ["range"],
        [amount.desc(), "companyId"],
        {"place": lit(1), "so_far": amount},
        {"whole": amount},
    )
    return ranked.selectExpr(
        *spend.columns,
        "place",
        "double(total_amount) / double(whole) AS share",
        "double(so_far) / double(whole) AS cumulative_share",
    )


def spend_by_payment_method(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split monthly spend by lodged card, direct debit and bank transfer, counting each ledger row once."""
    books = Books(spark, data_dir, settings)
    methods = lit(list(PAYMENT_METHODS))
    preferred_methods = books.billing_entities.groupBy(
        expr("societyId AS companyId"), "raison"
    ).agg(
        try_element_at(
            methods, F.min(array_position(methods, col("payment"))).cast("int")
        ).alias("payment")
    )
    return (
        lookup_join(
            books.consumption_ledger, preferred_methods, ["companyId", "raison"], "left"
        )
        .groupBy("year_month", fill_null("payment", "unknown").alias("payment"))
        .agg(
            total("totalAmount").alias("total_amount"),
            sum_counts("count").alias("bill_count"),
            count_distinct("billingId").alias("entity_count"),
        )
    )
