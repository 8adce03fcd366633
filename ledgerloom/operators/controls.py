"""Control totals: per-field counts and sums for detecting data loss in a copy of a nested table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    count,
    inline,
    length,
    lit,
    map_values,
    struct,
    transform,
    unix_millis,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

_TOTAL_TYPE = "decimal(38,2)"

_Path = tuple[str, ...]
_Measure = Callable[[Column, DataType], Column]


def control_totals(df: DataFrame) -> DataFrame:
    """Return the table's `row_count` with the non-null `value_count` and `total` of each scalar `field` (dotted path).

    Array elements and map values count under their container's path. Strings contribute their length to the total,
    timestamps their Unix milliseconds, and booleans 1 or 0. Computed in a single pass, without exploding input rows.
    """

    def sum_measure(path: _Path, measure: _Measure) -> Column:
        return coalesce(
            F.sum(_sum_at_path(struct("*"), df.schema, path, measure)), lit(0)
        )

    field_stats = (
        struct(
            lit(".".join(path)).alias("field"),
            count("*").alias("row_count"),
            sum_measure(path, lambda value, _: value.isNotNull())
            .cast("bigint")
            .alias("value_count"),
            sum_measure(path, _numeric_value).alias("total"),
        )
        for path in _scalar_paths(df.schema)
    )
    return df.agg(array(*field_stats).alias("figures")).select(inline("figures"))


def _scalar_paths(kind: DataType) -> Iterator[_Path]:
    if isinstance(kind, StructType):
        yield from (
            (field.name, *subpath)
            for field in kind
            for subpath in _scalar_paths(field.dataType)
        )
    elif isinstance(kind, ArrayType | MapType):
        yield from _scalar_paths(
            kind.elementType if isinstance(kind, ArrayType) else kind.valueType
        )
    else:
        yield ()


def _sum_at_path(
    value: Column, kind: DataType, path: _Path, measure: _Measure
) -> Column:
    """Sum `measure` over the scalars at `path` within a single nested value."""
    if isinstance(kind, StructType):
        return _sum_at_path(value[path[0]], kind[path[0]].dataType, path[1:], measure)
    if isinstance(kind, MapType):
        return _sum_at_path(map_values(value), ArrayType(kind.valueType), path, measure)
    if isinstance(kind, ArrayType):
        subtotals = array_compact(
            transform(value, lambda x: _sum_at_path(x, kind.elementType, path, measure))
        )
        return aggregate(subtotals, lit(0).cast(_TOTAL_TYPE), lambda acc, x: acc + x)
    return measure(value, kind).cast(_TOTAL_TYPE)


def _numeric_value(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return length(value)
    return unix_millis(value) if isinstance(kind, TimestampType) else value
