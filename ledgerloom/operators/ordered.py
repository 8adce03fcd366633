"""Running totals and lag/lead operations for groups too large for one task.

A window sends each group to a single task. Here the rows are first range-partitioned by their sort order
into evenly sized slices, so a skewed group spans many slices. Windows then run within each slice, and values
needed from other slices are propagated through one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerloom.functions import ColumnOrName
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize

_SLICE = "_slice"


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add an inclusive running sum per group for each of `sums`, and a group total for each of `totals`.

    `order_by` should have no ties. Summing the literal 1 produces row numbers.
    """
    totals = totals or {}
    sliced = _slice(df, group_cols, order_by)
    unbounded = Window.unboundedPreceding, Window.unboundedFollowing
    across_slices = _across_slices_window(group_cols)
    within_slice = _within_slice_window(group_cols, order_by)
    prior_slices = across_slices.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = across_slices.rowsBetween(*unbounded)
    summaries = sliced.groupBy(*group_cols, _SLICE).agg(
        *(
            F.sum(F.sum(value)).over(prior_slices).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.sum(F.sum(value)).over(all_slices).alias(name)
            for name, value in totals.items()
        ),
        count("*").over(all_slices).alias("_slices"),
    )
    # Only a slice's first and last groups can span slices, so this broadcasts at most two rows per shuffle partition.
    offsets = broadcast(summaries.filter("_slices > 1").drop("_slices"))

    running = within_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = lit(0)
    exprs = {
        name: coalesce(name, zero) + coalesce(F.sum(value).over(running), zero)
        for name, value in sums.items()
    }
    full_slice = within_slice.rowsBetween(*unbounded)
    exprs |= {
        name: coalesce(name, F.sum(value).over(full_slice))
        for name, value in totals.items()
    }
    return (
        lookup_join(sliced, offsets, [*group_cols, _SLICE], "left", match_nulls=True)
        .withColumns(exprs)
        .drop(_SLICE)
    )


def validity_periods(
    observations: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    timestamp_col: str,
    tiebreaker_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history from observations: numbered versions with `valid_from` and `valid_to`.

    A version starts at a group's first observation and whenever the value changes, using null-safe
    comparison. Null timestamps sort first. `is_current` marks the latest version.
    """
    order_by = [timestamp_col, tiebreaker_col]
    across_slices = _across_slices_window(group_cols)
    within_slice = _within_slice_window(group_cols, order_by)
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    value_struct = struct(value_col)

    prev_slice_exprs = {
        "_inherited": lag(max_by(value_struct, struct(*order_by))).over(across_slices)
    }
    version_starts = (
        _join_slice_aggregates(
            _slice(observations, group_cols, order_by), group_cols, prev_slice_exprs
        )
        .withColumn(
            "_previous", coalesce(lag(value_struct).over(within_slice), "_inherited")
        )
        .filter(~equal_null(value_struct, "_previous"))
    )
    cross_slice_exprs = {
        "_earlier": F.sum(count("*")).over(
            across_slices.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "_next": lead(F.min(struct(timestamp_col))).over(across_slices),
    }
    next_version = coalesce(lead(struct(timestamp_col)).over(within_slice), "_next")
    return _join_slice_aggregates(version_starts, group_cols, cross_slice_exprs).select(
        *group_cols,
        (coalesce("_earlier", lit(0)) + row_number().over(within_slice))
        .cast("int")
        .alias("version"),
        value_col,
        col(timestamp_col).alias("valid_from"),
        next_version[timestamp_col].alias("valid_to"),
        next_version.isNull().alias("is_current"),
    )


def _slice(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are resampled on every execution, so materialize to keep slice assignments stable.
    return materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )


def _within_slice_window(
    group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return Window.partitionBy(*group_cols, _SLICE).orderBy(*order_by)


def _across_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over a group's summary rows (at most one per shuffle partition)."""
    return Window.partitionBy(*group_cols).orderBy(_SLICE)


def _join_slice_aggregates(
    sliced: DataFrame, group_cols: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate the window expressions `exprs` over each group's per-slice aggregates and join them to every row."""
    summaries = sliced.groupBy(*group_cols, _SLICE).agg(
        *(column.alias(name) for name, column in exprs.items())
    )
    return lookup_join(sliced, summaries, [*group_cols, _SLICE], match_nulls=True)
