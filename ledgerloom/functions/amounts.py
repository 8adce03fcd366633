"""Aggregate and parse monetary amounts. Amounts are decimals, so totals do not depend on partition order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rlike, trim, when

from ledgerloom.functions import ColumnOrName
from ledgerloom.schemas import MONEY, MONEY_TOTAL

_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *{_DIGITS} *\z"
_WITH_EXPONENT = rf"\A *{_DIGITS}[eE][+-]?[0-9]++ *\z"


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL.simpleString())


def sum_counts(count: ColumnOrName) -> Column:
    """Sum the non-null counts in a group, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def to_amount(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, decimal point and exponent as `MONEY`, rounding half away from zero.

    Return null for anything else, including decimal commas, currency symbols, `nan` and values that overflow `MONEY`.
    """
    # Check for extreme exponents as doubles; as decimals they would expand to millions of digits.
    magnitude = F.abs(
        when(rlike(text, lit(_WITH_EXPONENT)), trim(text)).try_cast("double")
    )
    is_plain_number = rlike(text, lit(_PLAIN_NUMBER))
    return (
        when(is_plain_number | magnitude.between(1e-3, 1e17), trim(text))
        .when(magnitude < 1e-3, "0")
        .try_cast(MONEY.simpleString())
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents without loss of precision."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an amount without loss of precision."""
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY.simpleString())
