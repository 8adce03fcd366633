"""Clean strings and format typed values for reports."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    create_map,
    lit,
    lower,
    map_entries,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType, TimestampType

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.dates import utc_text


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every literal occurrence of each key in `replacements` with its value."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def recode(
    text: Column, replacements: Mapping[str, str], otherwise: Column | None = None
) -> Column:
    """Map values by exact match. Unmapped values become `otherwise` if given, or pass through unchanged."""
    lookup_map = create_map(
        *(lit(part) for pair in replacements.items() for part in pair)
    ).cast("map<string, string>")
    return coalesce(
        try_element_at(lookup_map, text), text if otherwise is None else otherwise
    )


def fill_null(text: ColumnOrName, placeholder: str = "") -> Column:
    """Replace null with a placeholder."""
    return coalesce(text, lit(placeholder))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, with booleans as `True` or `False` and timestamps in UTC. Nulls are preserved."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, TimestampType):
        return utc_text(value)
    return value.cast("string")


def list_to_text(values: ColumnOrName) -> Column:
    """Format an array's non-null elements as `AF, LH`, removing apostrophes."""
    return replace(array_join(values, ", "), lit("'"))


def map_to_text(entries: ColumnOrName) -> Column:
    """Format a map as `AF: 12, LH: None`, preserving entry order and removing apostrophes."""
    return list_to_text(
        transform(
            map_entries(entries),
            lambda e: concat_ws(": ", e["key"], fill_null(e["value"], "None")),
        )
    )


def strip_wrappers(text: ColumnOrName, opening: str, closing: str) -> Column:
    """Remove the outer brackets and all apostrophes from a serialized list or dictionary."""
    return regexp_replace(text, rf"\A{re.escape(opening)}|{re.escape(closing)}\z|'", "")


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name, collapse non-alphanumeric runs to single spaces and trim it. Accents are preserved."""
    return trim(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", " "))


def trigrams(text: ColumnOrName) -> Column:
    """Return a string's distinct trigrams (three consecutive code points)."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))
