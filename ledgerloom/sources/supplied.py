"""Parse externally supplied CSV records, allowing for reordered, missing and extra columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.delimited import MISSING_MARKERS, parse_cell, split_record

_RAW_TEXT_COLUMNS = ("header_line", "record_line")


def parse_records(
    records: DataFrame,
    schema: StructType,
    separator: str,
    null_values: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse records into `line_id`, an `accepted` flag and the columns of `schema`, matched by header name.

    A record is rejected if it is null, is incorrectly quoted or has a different cell count from its header.
    Rejected records retain their raw text and have null values. For duplicate column names, the first is used.
    """
    tokens = struct(
        split_record("header_line", separator).alias("names"),
        split_record("record_line", separator).alias("cells"),
    )
    # Use a generator so that records are not split again in each downstream filter.
    tokenized = records.select("line_id", *_RAW_TEXT_COLUMNS, inline(array(tokens)))
    is_valid = expr("coalesce(array_size(names) = array_size(cells), false)")
    positions = transform(
        lit(schema.names), lambda name: array_position("names", name)
    ).cast("array<int>")
    selected_cells = transform(
        positions, lambda pos: when(pos != 0, try_element_at("cells", pos))
    )
    values = transform(
        selected_cells, lambda cell: when(~cell.isin(*null_values), cell)
    )
    validated = tokenized.select(
        "line_id",
        is_valid.alias("accepted"),
        *(when(~is_valid, col(name)).alias(name) for name in _RAW_TEXT_COLUMNS),
        when(is_valid, values).alias("values"),
    )
    typed_columns = {
        field.name: parse_cell(get("values", i), field.dataType)
        for i, field in enumerate(schema)
    }
    return validated.withColumns(typed_columns).drop("values")


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the `line_id` and values of the accepted records."""
    return parsed.filter("accepted").drop("accepted", *_RAW_TEXT_COLUMNS)


def records_or_fail(parsed: DataFrame) -> DataFrame:
    """Like `accepted_records`, but fail on a rejected record instead of silently omitting it from totals."""
    parse_error = raise_error(
        format_string("record %d is damaged: %.200s", "line_id", "record_line")
    )
    return parsed.filter(when(col("accepted"), True).otherwise(parse_error)).drop(
        "accepted", *_RAW_TEXT_COLUMNS
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the `line_id` and raw text of the rejected records."""
    return parsed.filter("NOT accepted").select("line_id", *_RAW_TEXT_COLUMNS)
