"""Approximate aggregates over all bills, using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    substring_index,
    xxhash64,
)

from ledgerloom.functions.amounts import from_cents, to_cents
from ledgerloom.functions.dates import fiscal_range, utc_month
from ledgerloom.plans.books import Books
from ledgerloom.plans.consumption import billable
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse

# 2^14 registers: a standard error of 0.8% using 16 KB per month.
_HLL_PRECISION = 14
# A rank error of about 0.04% at 99% confidence.
_KLL_SIZE = 8192
_PERCENTILES = (50, 90, 99)


def approx_billed_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one sketch per month and use the sketches to estimate the distinct entities billed per period."""
    sketches = monthly_entity_sketches(
        billable(Books(spark, data_dir, settings).bills, settings)
    )
    return entities_per_period(
        Warehouse(spark, out_dir).save("tables/monthly_entity_sketches", sketches)
    )


def monthly_entity_sketches(bills: DataFrame) -> DataFrame:
    """Return the exact `bill_count` and a HyperLogLog `sketch` of the entity ids for each month."""
    # Hash first so that the empty id is counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("billingId"), _HLL_PRECISION)
    return (
        bills.filter("createdAt IS NOT NULL AND billingId IS NOT NULL")
        .groupBy(utc_month("createdAt").alias("year_month"))
        .agg(count("*").alias("bill_count"), sketch.alias("sketch"))
    )


def entities_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts per month, per fiscal year and overall."""
    month = substring_index(col("year_month").cast("string"), "-", 2)
    period_labels = array(month, fiscal_range("year_month"), lit("all"))
    periods = map_from_arrays(lit(["month", "range", "total"]), period_labels)
    approx_entity_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select(
            explode(periods).alias("level", "period"), "bill_count", "sketch"
        )
        .groupBy("level", "period")
        .agg(
            F.sum("bill_count").alias("bill_count"),
            approx_entity_count.alias("entities"),
        )
    )


def approx_bill_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of bill amounts per month and bill type."""
    return estimate_amount_percentiles(
        billable(Books(spark, data_dir, settings).bills, settings)
    )


def estimate_amount_percentiles(bills: DataFrame) -> DataFrame:
    """Estimate `p50`, `p90` and `p99` per month and type. Sketching integer cents makes each an actual bill amount."""
    sketch = kll_sketch_agg_bigint(to_cents(col("price.amount")), _KLL_SIZE)
    percentiles = (
        from_cents(kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))).alias(
            f"p{percent}"
        )
        for percent in _PERCENTILES
    )
    return (
        bills.filter("createdAt IS NOT NULL AND price.amount IS NOT NULL")
        .groupBy(utc_month("createdAt").alias("year_month"), "type")
        .agg(count("*").alias("bill_count"), sketch.alias("sketch"))
        .select("year_month", "type", "bill_count", *percentiles)
    )
