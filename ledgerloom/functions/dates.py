"""UTC date and fiscal calendar helpers, all independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    get,
    lit,
    make_date,
    pmod,
    substring,
    trunc,
    unix_millis,
    unix_seconds,
    when,
)

from ledgerloom.functions import ColumnOrName

FISCAL_START_MONTH = 10

# Month labels in fiscal order; the numeric prefix makes spreadsheets sort them that way.
FISCAL_MONTH_LABELS = (
    "01-octobre",
    "02-novembre",
    "03-décembre",
    "04-janvier",
    "05-février",
    "06-mars",
    "07-avril",
    "08-mai",
    "09-juin",
    "10-juillet",
    "11-août",
    "12-septembre",
)

_SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on `day` as a timestamp literal, which allows predicate pushdown."""
    return expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def within_days(timestamp_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp falls between the UTC dates `start` (inclusive) and `end` (exclusive)."""
    return (col(timestamp_col) >= utc_midnight(start)) & (
        col(timestamp_col) < utc_midnight(end)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_text(timestamp: ColumnOrName) -> Column:
    """An instant in UTC, cut to milliseconds, like `2024-10-01 08:05:00.000`."""
    millis = pmod(unix_millis(timestamp), lit(_SECONDS_PER_DAY * 1000))
    hour, minute, second = (
        floor(millis / unit) % 60 for unit in (3_600_000, 60_000, 1000)
    )
    time_part = format_string(
        " %02d:%02d:%02d.%03d", hour, minute, second, millis % 1000
    )
    return concat(utc_date(timestamp).cast("string"), time_part)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` string as a date, returning null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def date_prefix(text: ColumnOrName) -> Column:
    """Extract the date part of a date or datetime string without validating it."""
    return substring(text, 1, len("yyyy-MM-dd"))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the given month, or null if `year` or `month` is out of range."""
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def fiscal_year(day: ColumnOrName, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the start year of the fiscal year containing `day`."""
    return F.year(add_months(day, 1 - start_month))


def fiscal_year_label(year: Column) -> Column:
    """Build a fiscal year label, e.g. `2024-2025`, from its start year."""
    return concat(year.cast("string"), lit("-"), (year + 1).cast("string"))


def fiscal_range(
    day: ColumnOrName,
    years: tuple[int, int] | None = None,
    start_month: int = FISCAL_START_MONTH,
) -> Column:
    """Return a date's fiscal year label, or null if the year is outside the optional inclusive range `years`."""
    year = fiscal_year(day, start_month)
    return (
        when(year.between(*years), fiscal_year_label(year))
        if years
        else fiscal_year_label(year)
    )


def fiscal_month_index(month: Column) -> Column:
    """Return the zero-based index of a calendar month in the fiscal year (October is 0)."""
    return pmod(month - FISCAL_START_MONTH, lit(12))


def fiscal_month_label(month: Column) -> Column:
    """Return the fiscal label for a calendar month number, or null if it is outside 1-12."""
    return when(
        month.between(1, 12),
        get(lit(list(FISCAL_MONTH_LABELS)), fiscal_month_index(month)),
    )


def fiscal_year_start(year: int) -> date:
    """Return the first day of the fiscal year that starts in `year`."""
    return date(year, FISCAL_START_MONTH, 1)


def fiscal_year_name(year: int) -> str:
    """Return the label of the fiscal year that starts in `year`."""
    return f"{year}-{year + 1}"


def last_finished_fiscal_year(as_of_date: date) -> int:
    """Return the start year of the latest fiscal year that ended before `as_of_date`."""
    return as_of_date.year - (1 if as_of_date.month >= FISCAL_START_MONTH else 2)


def shift_months(day: date, months: int) -> date:
    """Shift a date forward or back by `months`, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
