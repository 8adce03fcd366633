"""Forecast each company's spend for three months, starting at a given month.

A single regression covers all companies. Its features are a company's last twelve monthly lags, plus its monthly
mean and seasonality over its full history. It is trained on the same three months one year earlier. Spend is
square-root transformed and the fit is iteratively reweighted towards least absolute error, so it forecasts a
median: most companies are billed intermittently, and outlier months contribute without dominating the fit.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import (
    fiscal_year_start,
    last_finished_fiscal_year,
    months_apart,
    shift_months,
)
from ledgerloom.plans.books import Books
from ledgerloom.plans.ledger import company_monthly_totals
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_PATH = "models/forecast/model"
METRICS = "models/forecast/metrics.json"

_HORIZON_MONTHS = 3
_REWEIGHT_ITERATIONS = 3
# Weight of a company's long-run spend when smoothing the ratio of its last quarter to that quarter's history.
_SMOOTHING_WEIGHT = 0.1
# The prediction expression that each error metric compares with the billed amount.
_PREDICTIONS_BY_METRIC = {
    "model_error": "forecast",
    "repeat_last_month_error": "last_month",
    "zero_error": "0",
}


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest on the last quarter of the fiscal year, returning forecast and actual spend.

    Saves the forecast, the model, and the absolute errors of the model and of two baselines: repeating the last
    month and predicting zero.
    """
    warehouse = Warehouse(spark, out_dir)
    year_end = fiscal_year_start(last_finished_fiscal_year(settings.report_date) + 1)
    ledger = Books(spark, data_dir, settings).consumption_ledger
    model, forecast = forecast_months(ledger, shift_months(year_end, -_HORIZON_MONTHS))
    saved_forecast = warehouse.save("tables/spend_forecast", forecast)
    if model:
        warehouse.replace(MODEL_PATH, model.save)

    errors = (
        f"sum(abs(double(actual_amount) - {pred})) AS {name}"
        for name, pred in _PREDICTIONS_BY_METRIC.items()
    )
    metrics = saved_forecast.selectExpr(*errors).first().asDict()
    log.info("absolute errors of the spend forecast: %s", metrics)
    warehouse.save_record(METRICS, metrics)
    return saved_forecast.drop("last_month")


def forecast_months(
    ledger: DataFrame, start: date
) -> tuple[GeneralizedLinearRegressionModel | None, DataFrame]:
    """Return the model and its forecast from the month of `start`, for companies billed in the preceding year.

    Spend from `start` onwards is returned as `actual_amount` and does not affect the forecast. If the training
    labels from a year earlier have no variance, the model is None and the seasonal estimate is used instead.
    """
    monthly = materialize(
        company_monthly_totals(ledger).withColumn(
            "month", months_apart(lit(start), "year_month")
        )
    )
    model = _fit(_build_examples(monthly, origin=-12))
    examples = _build_examples(monthly, origin=0)
    predictions = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", col("seasonal"))
    )
    return model, predictions.select(
        "companyId",
        add_months(lit(start.replace(day=1)), col("ahead")).alias("year_month"),
        "actual_amount",
        expr("bround(pow(greatest(prediction, 0), 2), 2) AS forecast"),
        "last_month",
    )


def _build_examples(monthly: DataFrame, origin: int) -> DataFrame:
    """Build one row per forecast step (`ahead`) for each company billed in the year before month `origin`.

    `past[n]` is the square root of spend n + 1 months before `origin`, and `seasons[n]` sums these for that calendar
    month across all years. `usual` is their mean over months with spend. Negative months are clamped to 0.
    """
    lag = lit(origin - 1) - col("month")
    sqrt_spend = _clamped_sqrt("amount")

    def sum_if(value: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    profiles = monthly.groupBy("companyId").agg(
        bool_or(lag.between(0, 11)).alias("billed"),
        array(*(sum_if(sqrt_spend, lag == n) for n in range(12))).alias("past"),
        array(
            *(sum_if(sqrt_spend, (lag >= 0) & (lag % 12 == n)) for n in range(12))
        ).alias("seasons"),
        coalesce(avg(when((lag >= 0) & (sqrt_spend > 0), sqrt_spend)), lit(0)).alias(
            "usual"
        ),
        sum_if(col("amount"), lag == 0).alias("last_month"),
        array(
            *(
                total(when(lag == -1 - step, col("amount")))
                for step in range(_HORIZON_MONTHS)
            )
        ).alias("actual"),
    )
    # Scale the seasonal totals to the current level, using the last quarter's share of that quarter across all years.
    scale = coalesce(
        try_divide(_smoothed_quarter("past"), _smoothed_quarter("seasons")), lit(0)
    )
    return (
        profiles.filter("billed")
        .selectExpr("*", "posexplode(actual) AS (ahead, actual_amount)")
        .withColumn("seasonal", expr("seasons[ahead]") * scale)
        .withColumn("features", _build_features())
    )


def _clamped_sqrt(amount_col: str) -> Column:
    return sqrt(greatest(amount_col, lit(0)))


def _sum_months(array_col: str, num_months: int) -> Column:
    return expr(" + ".join(f"{array_col}[{i}]" for i in range(num_months)))


def _smoothed_quarter(array_col: str) -> Column:
    return _sum_months(array_col, 3) + _SMOOTHING_WEIGHT * _sum_months(array_col, 12)


def _build_features() -> Column:
    """Build the feature vector, scaled by recent activity. Each forecast step has its own block and coefficients."""
    activity_rate = expr("(sign(past[0]) + sign(past[1]) + sign(past[2])) / 3")
    features = transform(
        concat(array("seasonal", "usual"), "past"), lambda x: x * activity_rate
    )
    zeros = array_repeat(lit(0.0), 2 + 12)
    blocks = (
        when(col("ahead") == step, features).otherwise(zeros)
        for step in range(_HORIZON_MONTHS)
    )
    return array_to_vector(concat(*blocks))


def _fit(examples: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit iteratively reweighted least squares, weighting first by inverse spend level, then by inverse residual."""
    level = _sum_months("past", 12) / 12
    train_df = examples.select(
        "features", _clamped_sqrt("actual_amount").alias("label"), level.alias("level")
    ).persist()
    try:
        if not train_df.selectExpr("min(label) < max(label)").first()[0]:
            return None
        regression = GeneralizedLinearRegression(
            weightCol="weight", fitIntercept=False, regParam=1e-3
        )
        model = regression.fit(train_df.withColumn("weight", expr("1 / (level + 7)")))
        residual_weight = expr(
            "1 / greatest(abs(label - prediction), 0.05 * level + 0.01)"
        )
        for _ in range(_REWEIGHT_ITERATIONS):
            model = regression.fit(
                model.transform(train_df)
                .withColumn("weight", residual_weight)
                .drop("prediction")
            )
        return model
    finally:
        train_df.unpersist()
