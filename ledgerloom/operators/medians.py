"""Exact medians for groups of any size.

Rows have a key and a positive integer `value`. For an even number of values, the lower median is used.
Groups are never sorted or collected: a histogram locates the median's bin, and only the values in that bin
are recounted in finer bins. Window functions process one row per bin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, log2

from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize

_BINS_PER_DOUBLING = 2


def compute_median_bounds(df: DataFrame, key: str) -> DataFrame:
    """Compute each key's `size`, `largest` value, and median bounds `low` and `high` in a single pass.

    `rank` is the median's 1-based position among the values within those bounds.
    """
    window = Window.partitionBy(key)
    size = F.sum("rows").over(window)
    histogram = _histogram(df, [key], floor(log2("value") * _BINS_PER_DOUBLING))
    with_stats = histogram.withColumns(
        {"size": size, "largest": F.max("high").over(window), "rank": ceil(size / 2)}
    )
    return _find_bin_at_rank(with_stats, key)


def compute_exact_medians(
    df: DataFrame, bounds: DataFrame, key: str, bins: int = 65_536
) -> DataFrame:
    """Compute the `median` for each non-null key in `bounds`. `df` only needs the values within the bounds.

    Each pass narrows the bounds by a factor of `bins`. One pass is typical, and four suffice for any 64-bit values.
    """
    medians = []
    while not medians or not bounds.isEmpty():
        candidates = lookup_join(df.select(key, "value"), bounds, [key]).filter(
            "value BETWEEN low AND high"
        )
        histogram = _histogram(
            candidates,
            [key, "rank"],
            expr(f"(value - low) DIV ((high - low) DIV {bins} + 1)"),
        )
        narrowed = materialize(_find_bin_at_rank(histogram, key))
        medians.append(
            narrowed.filter("low = high").select(key, col("low").alias("median"))
        )
        bounds = narrowed.filter("low < high")
    return reduce(DataFrame.unionByName, medians)


def _histogram(df: DataFrame, group_cols: list[str], bin_expr: Column) -> DataFrame:
    return df.groupBy(*group_cols, bin_expr.alias("bin")).agg(
        count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_bin_at_rank(histogram: DataFrame, key: str) -> DataFrame:
    """Return the bin containing the value at `rank` for each key, with `rank` made relative to that bin."""
    rows_before = F.sum("rows").over(Window.partitionBy(key).orderBy("bin")) - col(
        "rows"
    )
    return (
        histogram.withColumn("rank", col("rank") - rows_before)
        .filter("rank BETWEEN 1 AND rows")
        .drop("bin", "rows")
    )
