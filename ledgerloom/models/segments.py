"""Segment companies by their billing seasonality over the fiscal year."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
)

from ledgerloom.functions.dates import fiscal_month_index
from ledgerloom.plans.books import Books
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

SEGMENTS_PATH = "models/segments/profiles"

_MONTHS = range(12)
_KMEANS_RUNS = 3


def seasonal_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    segments: int = 4,
    min_bills: int = 24,
) -> DataFrame:
    """Cluster regularly billed companies by their monthly distribution of bills, to plan work around their peaks.

    `distance` is the Euclidean distance from a company's profile to its segment's centroid. The centroids,
    ordered October to September, are saved with each segment's size.
    """
    profiles = materialize(
        build_billing_profiles(
            Books(spark, data_dir, settings).conformed_consumption, min_bills
        )
    )
    assigned = assign_segments(profiles, segments)
    mean_profile = array(*(expr(f"avg(profile[{month}])") for month in _MONTHS))
    centroids = assigned.groupBy("segment").agg(
        count("*").alias("size"), mean_profile.alias("mean_profile")
    )
    sq_diffs = "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    # Safe to broadcast: the saved table has one row per segment.
    return assigned.join(
        broadcast(Warehouse(spark, out_dir).save(SEGMENTS_PATH, centroids)), "segment"
    ).selectExpr(
        "companyId",
        "bill_count",
        "segment",
        f"sqrt(aggregate({sq_diffs}, 0D, (sum, part) -> sum + part)) AS distance",
    )


def build_billing_profiles(consumption: DataFrame, min_bills: int) -> DataFrame:
    """Return `bill_count` and each fiscal month's share of it, for companies with at least `min_bills` bills."""
    shares = array(
        *(expr(f"sum(if(place = {month}, count, 0)) / sum(count)") for month in _MONTHS)
    )
    return (
        consumption.withColumn("place", fiscal_month_index(col("month")))
        .groupBy("companyId")
        .agg(F.sum("count").alias("bill_count"), shares.alias("profile"))
        .filter(col("bill_count") >= min_bills)
    )


def assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Assign each `profile` a k-means `segment`. With at most `segments` distinct profiles, each gets its own."""
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(segments + 1)
    )
    if len(distinct_profiles) <= segments:
        centroids = lit(distinct_profiles).cast("array<array<double>>")
        return profiles.withColumn(
            "segment", (array_position(centroids, col("profile")) - 1).cast("int")
        )
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    # k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
    estimators = (
        KMeans(k=segments, seed=seed, tol=1e-3, predictionCol="segment")
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
