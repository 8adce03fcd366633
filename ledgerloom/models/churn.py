"""Predict the probability that a billed company churns within six months.

Features are a snapshot of each company at a cutoff date, and the label is churn in the following six months.
The features are relative to that date, so a saved model can score companies on any later date.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, isnull, lit, substring, when

from ledgerloom.functions.dates import (
    fiscal_year_start,
    last_finished_fiscal_year,
    months_apart,
    shift_months,
    within_days,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.books import Books
from ledgerloom.plans.entities import entity_companies
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_PATH = "models/churn/model"
METRICS_PATH = "models/churn/metrics.json"

_HORIZON_MONTHS = 6
# Companies whose id ends in one of these digits form the holdout set (about 25%).
_HELD_OUT_DIGITS = "0123"
_FEATURES = (
    "log1p(last_half_year)",
    "log1p(last_quarter) - log1p(last_half_year - last_quarter)",
    "log1p(last_quarter) - log1p(same_quarter_a_year_ago)",
    "months_idle",
    # Refunds signal dissatisfaction. A prior of one credit in ten bills smooths the rate for small clients.
    "(coalesce(credits, 0) + 1) / (coalesce(bills, 0) + 10)",
    "settings.config.ssoConnect <=> true",
    "coalesce(array_size(settings.subscriptions), 0) > 0",
)


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on churn in the second half of the fiscal year and return each company's `risk` as of mid-year.

    Saves the model and its holdout ROC AUC. If the training set has only one class, no model is fitted and
    the risk is constant.
    """
    books = Books(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    year_end = fiscal_year_start(last_finished_fiscal_year(settings.report_date) + 1)
    examples = materialize(
        build_company_features(books, shift_months(year_end, -_HORIZON_MONTHS)).select(
            "societyId",
            when(col("churn") < year_end, 1).otherwise(0).alias("label"),
            substring("societyId", -1, 1).isin(*_HELD_OUT_DIGITS).alias("held_out"),
            "inputs",
        )
    )
    counts = {
        (row.held_out, row.label): row["count"]
        for row in examples.groupBy("held_out", "label").count().collect()
    }
    retained = counts.get((False, 0), 0)
    churned = counts.get((False, 1), 0)
    metrics = {
        "trained_on": retained + churned,
        "departures": churned,
        "held_out_auc": None,
    }

    if retained and churned:
        model = LogisticRegression(regParam=0.01, tol=1e-3).fit(
            _with_feature_vector(examples.filter("NOT held_out"))
        )
        scored = score(model, examples)
        can_evaluate = (True, 0) in counts and (True, 1) in counts
        _, metrics["held_out_auc"] = run_concurrently(
            spark,
            lambda: warehouse.replace(MODEL_PATH, model.save),
            lambda: (
                _area_under_curve(scored.filter("held_out")) if can_evaluate else None
            ),
        )
    else:
        scored = examples.withColumn(
            "risk", lit((churned + 1) / (retained + churned + 2))
        )
    log.info("quality of the churn model: %s", metrics)
    warehouse.save_record(METRICS_PATH, metrics)
    return scored.select("societyId", "label", "held_out", "risk")


def churn_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score current clients with the saved model, training one if needed. `risk` is null if none can be trained.

    A stored ledger ends with the last labelled fiscal year, so spend is recomputed up to the report date.
    """
    scoring_settings = replace(settings, fiscal_years=None, ledger_path=None)
    books = Books(spark, data_dir, scoring_settings)
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.has(MODEL_PATH):
        churn_risk(spark, data_dir, warehouse.root, settings)
    clients = build_company_features(books, settings.report_date.replace(day=1))
    if warehouse.has(MODEL_PATH):
        scored = score(
            LogisticRegressionModel.load(warehouse.path(MODEL_PATH)), clients
        )
    else:
        scored = clients.withColumn("risk", lit(None).cast("double"))
    return scored.select("societyId", "societyName", "account", "risk")


def build_company_features(books: Books, as_of: date) -> DataFrame:
    """Build the model's `inputs` for CRM accounts billed in the six months before `as_of` and not churned by then."""
    months_ago = months_apart("year_month", lit(as_of))
    activity = (
        books.consumption_ledger.select(
            expr("companyId AS societyId"), months_ago.alias("ago"), "count"
        )
        .filter("ago BETWEEN 1 AND 15")
        .withColumn("count", expr("greatest(count, 0)"))
        .groupBy("societyId")
        .agg(
            expr("min(ago) - 1 AS months_idle"),
            expr("sum(if(ago <= 3, count, 0)) AS last_quarter"),
            expr("sum(if(ago <= 6, count, 0)) AS last_half_year"),
            expr("sum(if(ago > 12, count, 0)) AS same_quarter_a_year_ago"),
        )
        .filter(f"months_idle < {_HORIZON_MONTHS}")
    )
    entity_credits = (
        books.bills.filter(within_days("createdAt", shift_months(as_of, -12), as_of))
        .groupBy("billingId")
        .agg(count("*").alias("bills"), expr("count_if(type = 'credit') AS credits"))
    )
    company_credits = (
        lookup_join(entity_credits, entity_companies(books.billings), ["billingId"])
        .groupBy("societyId")
        .agg(F.sum("bills").alias("bills"), F.sum("credits").alias("credits"))
    )
    return (
        books.current_accounts.filter(isnull("churn") | (col("churn") >= as_of))
        .join(books.societies.selectExpr("_id AS societyId", "settings"), "societyId")
        .join(activity, "societyId")
        .join(company_credits, "societyId", "left")
        .withColumn(
            "inputs", array(*(expr(f"double({feature})") for feature in _FEATURES))
        )
    )


def score(model: LogisticRegressionModel, companies: DataFrame) -> DataFrame:
    """Add the churn probability `risk`, predicted from the `inputs` column."""
    return model.transform(_with_feature_vector(companies)).withColumn(
        "risk", vector_to_array(col("probability"))[1]
    )


def _with_feature_vector(companies: DataFrame) -> DataFrame:
    return companies.withColumn("features", array_to_vector(col("inputs")))


def _area_under_curve(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        scored
    )
