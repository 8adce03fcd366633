"""Account management reports: portfolios, renewals, dormancy, onboarding and warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.arrays import matching_labels
from ledgerloom.functions.dates import (
    fiscal_year_name,
    last_finished_fiscal_year,
    months_apart,
    shift_months,
    utc_date,
    utc_midnight,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import billable
from ledgerloom.plans.entities import entity_companies
from ledgerloom.plans.ledger import company_monthly_totals, with_yearly_spend
from ledgerloom.plans.portfolio import ACTIVE
from ledgerloom.settings import DEFAULTS, Settings


def crm_current_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate CRM records to one current account per company, with parsed dates."""
    return Books(spark, data_dir, settings).current_accounts


def account_manager_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate spend by manager and status, splitting the year-over-year change into won, lost, grown and shrunk."""
    books = Books(spark, data_dir, settings)
    year = last_finished_fiscal_year(settings.report_date)
    accounts_df = with_yearly_spend(
        books.current_accounts,
        books.consumption_ledger,
        {"before": year - 1, "now": year},
    )
    change_category = expr(
        "CASE WHEN before = 0 THEN 'won' WHEN now = 0 THEN 'lost' WHEN now > before THEN 'grown' ELSE 'shrunk' END"
    )
    change_totals = (
        total(when(change_category == category, expr("now - before"))).alias(
            f"{category}_amount"
        )
        for category in ("won", "lost", "grown", "shrunk")
    )
    return accounts_df.groupBy("account", "company_status").agg(
        count("*").alias("company_count"),
        total("before").alias("prior_amount"),
        total("now").alias("current_amount"),
        *change_totals,
    )


def contract_renewals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    months_ahead: int = 6,
) -> DataFrame:
    """List active accounts whose contracts have ended or end within `months_ahead`, with their fiscal year spend."""
    books = Books(spark, data_dir, settings)
    report_date = settings.report_date
    renewals_df = (
        _filter_active(books.current_accounts)
        .filter(col("fin_contrat") < shift_months(report_date, months_ahead))
        .select("societyId", "societyName", "account", "fin_contrat")
        .withColumn("days_left", datediff("fin_contrat", lit(report_date)))
    )
    return with_yearly_spend(
        renewals_df,
        books.consumption_ledger,
        {"total_amount": last_finished_fiscal_year(report_date)},
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    idle_months: int = 3,
) -> DataFrame:
    """Find companies that are active in the CRM but have no bills in the last `idle_months`, or none at all."""
    books = Books(spark, data_dir, settings)
    report_date = settings.report_date
    entity_last_bill_df = (
        billable(books.bills, settings)
        .filter(col("createdAt") < utc_midnight(report_date))
        .groupBy("billingId")
        .agg(F.max("createdAt").alias("last_bill_at"))
    )
    company_last_bill_df = (
        lookup_join(
            entity_last_bill_df, entity_companies(books.billings), ["billingId"]
        )
        .groupBy("societyId")
        .agg(F.max("last_bill_at").alias("last_bill_at"))
    )
    last_bill_at = col("last_bill_at")
    return (
        _filter_active(books.current_accounts)
        .select("societyId", "societyName", "account")
        .join(books.societies.selectExpr("_id AS societyId"), "societyId", "left_semi")
        .join(company_last_bill_df, "societyId", "left")
        .filter(
            last_bill_at.isNull()
            | (last_bill_at < utc_midnight(shift_months(report_date, -idle_months)))
        )
        .withColumn("idle_days", datediff(lit(report_date), utc_date(last_bill_at)))
    )


def golive_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly spend and retention for cohorts of companies grouped by go-live month."""
    books = Books(spark, data_dir, settings)
    cohort_members_df = books.current_accounts.filter(
        "company_golive IS NOT NULL"
    ).selectExpr(
        "societyId AS companyId", "trunc(company_golive, 'month') AS cohort_month"
    )
    cohort_sizes_df = cohort_members_df.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    cohort_spend_df = (
        lookup_join(
            company_monthly_totals(books.consumption_ledger),
            cohort_members_df,
            ["companyId"],
        )
        .filter("year_month >= cohort_month")
        .groupBy(
            "cohort_month",
            months_apart("cohort_month", "year_month").alias("months_since"),
        )
        .agg(
            count("*").alias("billed_companies"), total("amount").alias("total_amount")
        )
    )
    return cohort_spend_df.join(cohort_sizes_df, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "billed_companies",
        "total_amount",
        "billed_companies / cohort_size AS retention",
    )


def onboarding_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the days from award to signature and from signature to go-live for each account manager."""
    unpivot_expr = """
        stack(2, 'to_signature', datediff(signature, awarde), 'to_golive', datediff(company_golive, signature))
        AS (stage, days)
    """
    # Pre-aggregate so the exact median reads one row per distinct delay, however many companies a manager has.
    histogram_df = (
        Books(spark, data_dir, settings)
        .current_accounts.selectExpr("account", unpivot_expr)
        .filter("days IS NOT NULL")
        .groupBy("account", "stage", "days")
        .agg(count("*").alias("companies"))
    )
    return histogram_df.groupBy("account", "stage").agg(
        F.sum("companies").alias("company_count"),
        expr("sum(days * companies) / sum(companies) AS mean_days"),
        expr("percentile(days, 0.5, companies) AS median_days"),
        F.max("days").alias("max_days"),
    )


def derive_warning_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    drop_percent: int = 50,
) -> DataFrame:
    """List live companies that trigger a warning, with their spend in the last three fiscal years.

    The report has the columns of the externally supplied warning file, followed by the CRM status, the
    contract end date and `warnings`, which lists all that apply:

    - `spend_stopped`: spend in the prior year, none in the fiscal year.
    - `spend_dropped`: spend is still positive, but down by `drop_percent` or more.
    - `unused_subscription`: an active account that pays a subscription and has no spend.
    - `contract_ended`: an active account whose contract ended before the report date.
    - `no_account_manager`: a company with spend but no assigned account manager.
    """
    return flagged_accounts(Books(spark, data_dir, settings), drop_percent)


def flagged_accounts(books: Books, drop_percent: int = 50) -> DataFrame:
    """Build the `derive_warning_report` output from an existing `Books` instance."""
    settings = books.settings
    year = last_finished_fiscal_year(settings.report_date)
    years_by_label = {
        fiscal_year_name(start_year): start_year
        for start_year in range(year - 2, year + 1)
    }
    companies_df = books.company_base.join(
        books.current_accounts.drop("societyName"), "societyId", "left"
    )
    prior_spend = col(fiscal_year_name(year - 1))
    current_spend = col(fiscal_year_name(year))
    is_active = col("company_status") == ACTIVE
    warnings = matching_labels(
        {
            "spend_stopped": (prior_spend > 0) & (current_spend <= 0),
            "spend_dropped": (current_spend > 0)
            & (current_spend * 100 <= prior_spend * (100 - drop_percent)),
            "unused_subscription": is_active
            & (col("sub_price") > 0)
            & (current_spend <= 0),
            "contract_ended": is_active & (col("fin_contrat") < settings.report_date),
            "no_account_manager": isnull("account") & (current_spend > 0),
        }
    )
    return (
        with_yearly_spend(companies_df, books.consumption_ledger, years_by_label)
        .select(
            "societyName",
            "societyId",
            "account",
            "sub_price",
            *years_by_label,
            "company_status",
            "fin_contrat",
        )
        .withColumn("warnings", array_join(warnings, ", "))
        .filter("warnings <> ''")
    )


def _filter_active(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.filter(col("company_status") == ACTIVE)
