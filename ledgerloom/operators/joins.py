"""Skew-tolerant equi-joins that distribute hot keys across tasks.

Tables that grow with the data never get a broadcast hint. Spark broadcasts a side only if it is below the
session's threshold, and otherwise shuffles both.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions import quoted
from ledgerloom.storage.scratch import materialize

# Using several small salt buckets per task evens out the random imbalance from hash partitioning.
_SALTS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on columns of the same name and type, keeping only the join keys from `df`.

    Keys may be skewed in `df` and, for an inner join, in `lookup_df` too.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffle and nothing
    downstream reuses that shuffle. An adjacent aggregate or join on the same key would share it, so a
    hash of the key is added to the join condition to force a separate partitioning. The hash also sorts faster
    than long ids.
    """
    aliases = {name: f"_key_{i}" for i, name in enumerate(on)}
    left_keys = [quoted(name) for name in aliases]
    right_keys = list(aliases.values())
    # Vary the seed between consecutive lookups on the same key, which would otherwise still share a shuffle.
    seed = zlib.crc32(" ".join([how, *lookup_df.columns]).encode())
    eq_op = "<=>" if match_nulls else "="
    conditions = [
        f"xxhash64({seed}, {', '.join(left_keys)}) = xxhash64({seed}, {', '.join(right_keys)})"
    ]
    conditions += [
        f"{left_key} {eq_op} {right_key}"
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    return df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*right_keys)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    match_nulls: bool = False,
    min_lane_rows: int = 20_000,
) -> DataFrame:
    """Left join with salting, for keys that may be duplicated and skewed on both sides.

    Spark cannot split the right side of a left join, and does not detect skew that arises only in the output,
    so rows are first counted per key. Each unmatched left key gets a null-padded row on the right, which turns
    the join into an inner join. A key whose output exceeds both the target bucket size and `min_lane_rows`
    is salted into as many buckets as it needs.

    Both inputs are scanned several times, once for their keys alone; pass stored tables rather than expensive plans.
    """
    if not match_nulls:
        right = right.dropna(subset=list(on))
    key_counts = materialize(_count_rows_per_key(left, right, on))
    padded = right.unionByName(
        key_counts.filter("_right = 0").select(*on), allowMissingColumns=True
    )

    total_rows, max_key_rows = key_counts.selectExpr(
        "coalesce(sum(_result), 0)", "coalesce(max(_result), 0)"
    ).first()
    num_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(total_rows / (_SALTS_PER_TASK * num_tasks), min_lane_rows)
    if max_key_rows <= rows_per_salt:
        return lookup_join(left, padded, on, match_nulls=True)

    # Each hot key exceeds one salt bucket, so there are fewer than `_SALTS_PER_TASK * num_tasks` keys to broadcast.
    num_salts = least(
        ceil(col("_result") / rows_per_salt), greatest("_left", "_right")
    ).alias("_lanes")
    hot_keys = broadcast(
        key_counts.filter(col("_result") > rows_per_salt).select(
            *on, num_salts, expr("_left >= _right AS _deal_left")
        )
    )
    unsalted_sides = (
        lookup_join(side, hot_keys, on, "left_anti", match_nulls=True)
        for side in (left, padded)
    )
    salted_left = _salt_hot_keys(left, hot_keys, on, "_deal_left", num_tasks)
    salted_right = _salt_hot_keys(padded, hot_keys, on, "NOT _deal_left", num_tasks)
    salted = salted_left.join(
        salted_right.drop(*on).hint("merge"), ["_task", "_lane"]
    ).drop("_task", "_lane")
    return lookup_join(*unsalted_sides, on, match_nulls=True).unionByName(salted)


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count the left, right and output rows for each join key in `left`."""
    return (
        left.select(*on, lit(True).alias("_is_left"))
        .union(right.select(*on, lit(False)))
        .groupBy(*on)
        .agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        )
        .filter("_left > 0")
        .withColumn("_result", expr("double(_left) * greatest(_right, 1)"))
    )


def _salt_hot_keys(
    df: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    split_when: str,
    num_tasks: int,
) -> DataFrame:
    """Return the rows of hot keys, with a salted key (`_lane`) and repartitioned by its partition id (`_task`).

    A key's larger side is split across its salts, and the other side is replicated to each. Salts derive from row
    ids so that duplicate rows are spread too; sorting first keeps those ids deterministic across task retries.
    """
    columns = [quoted(name) for name in df.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns))
    sorted_df = lookup_join(df, hot_keys, on, match_nulls=True).sortWithinPartitions(
        row_hash
    )
    row_salt = expr("array(pmod(xxhash64(_number), _lanes))")
    salts = when(expr(split_when), row_salt).otherwise(expr("sequence(0, _lanes - 1)"))
    partition_id = pmod(F.hash(*on) + col("_lane"), lit(num_tasks)).cast("int")
    return (
        sorted_df.withColumn("_number", monotonically_increasing_id())
        .withColumn("_lane", explode(salts))
        .withColumns({"_task": partition_id, "_lane": struct(*on, "_lane")})
        .drop("_number", "_lanes", "_deal_left")
        # A fixed partition count stops AQE from coalescing partitions with small input but large join output.
        .repartitionById(num_tasks, "_task")
    )
