"""Aggregation that colocates rows sharing the same long strings.

Spark partitions an aggregate by its full grouping key, which spreads one entity's months across all tasks. When
colocated, their repeated names and ids compress very well, both in the stored table and in downstream shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Rows are counted in a fixed number of hash buckets, so the result stays small regardless of group cardinality.
_SLOTS = 1024
_SKEW_FACTOR = 4


def in_crowded_group(
    df: DataFrame, group_cols: Sequence[str], min_rows: int = 20_000
) -> Column:
    """Return a predicate matching the skewed groups in `df`, and any groups that share their hash buckets.

    Scans the group columns eagerly. A bucket with `min_rows` rows or fewer is never considered skewed.
    """
    bucket = pmod(xxhash64(*group_cols), lit(_SLOTS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(_SKEW_FACTOR * sum(bucket_sizes.values()) / _SLOTS, min_rows)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else lit(False)


def aggregate_colocated(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    is_skewed: Column,
) -> DataFrame:
    """Compute `aggregate(df)` with one shuffle on `group_cols`, which must be part of the aggregation key.

    Groups matching `is_skewed` use a regular aggregation, which reduces them map-side and spreads them across tasks.
    """
    return aggregate(df.filter(~is_skewed).repartition(*group_cols)).union(
        aggregate(df.filter(is_skewed))
    )
