"""Strict parsing of CSV records stored in a string column.

`from_csv` maps cells by position and silently repairs stray quotes. Supplied files differ in layout
and must be rejected when malformed, so their records are split with a regex instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.amounts import to_amount
from ledgerloom.functions.dates import parse_iso_date

# Cell values that mean "missing": the default NA markers of pandas, which wrote the supplied files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def split_record(line: ColumnOrName, separator: str) -> Column:
    """Split a record into unquoted cells, returning null if it has a stray or unclosed quote.

    Quoted cells may contain separators, line breaks and doubled quotes. Backslashes are treated literally.
    """
    separator_pattern = re.escape(separator)
    cell = _cell_pattern(separator)
    terminated_line = concat(line, lit(separator))
    cells = regexp_extract_all(terminated_line, lit(f"({cell}){separator_pattern}"), 1)
    return when(~terminated_line.contains('"'), split(line, separator_pattern)).when(
        terminated_line.rlike(rf"\A(?:(?:{cell}){separator_pattern})++\z"),
        transform(cells, _unquote),
    )


def opens_record(line: Column, separator: str) -> Column:
    """Check whether a line can start a multiline record: its quoting is valid, but it ends inside a quoted cell."""
    return line.rlike(
        rf'\A(?:(?:{_cell_pattern(separator)}){re.escape(separator)})*+"{_QUOTED_TEXT}\z'
    )


def continues_record(line: Column, separator: str) -> Column:
    """Check whether a line can continue a multiline record: it begins and ends inside a quoted cell."""
    return ~line.contains('"') | opens_record(concat(lit('"'), line), separator)


def closes_record(line: Column, separator: str) -> Column:
    """Check whether a line can end a multiline record: it closes a quoted cell and the remaining quoting is valid."""
    return line.rlike(
        rf'\A{_QUOTED_TEXT}"(?:{re.escape(separator)}(?:{_cell_pattern(separator)}))*+\r?\z'
    )


def _cell_pattern(separator: str) -> str:
    return rf'"{_QUOTED_TEXT}"|[^"{re.escape(separator)}]*+'


def _unquote(cell: Column) -> Column:
    return replace(regexp_replace(cell, r'\A"|"\z', ""), lit('""'), lit('"'))


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Trim and parse a cell as `data_type`, returning null if invalid or out of range. Strings are left unchanged."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, DecimalType):
        return to_amount(cell)
    trimmed = trim(cell)
    if isinstance(data_type, DateType):
        return parse_iso_date(trimmed)
    if isinstance(data_type, IntegralType):
        trimmed = when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed)
    return trimmed.try_cast(data_type.simpleString())
