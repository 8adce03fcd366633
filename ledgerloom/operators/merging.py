"""Choosing among rows that share a key. In all keys here, null equals null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerloom.functions import ColumnOrName, quoted


def keep_last(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """The row that comes last in `order` for each key, whole and with its nulls.

    As an aggregate this reduces a hot key before the shuffle, and works on streams too. `count_as`
    names an extra column for the number of rows that had the key.
    """
    payload = [quoted(name) for name in rows.columns if name not in key]
    aggregates = [max_by(struct(*payload), struct(*order)).alias("_last")]
    columns = [
        quoted(name) if name in key else f"_last.{quoted(name)}"
        for name in rows.columns
    ]
    if count_as:
        aggregates.append(count("*").alias(count_as))
        columns.append(count_as)
    return rows.groupBy(*key).agg(*aggregates).selectExpr(*columns)


def first_non_null(value: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    """Aggregate: the first non-null value when a group is sorted by `order`, nulls first."""
    return min_by(value, when(isnotnull(value), struct(*order)))


def differences(
    old: DataFrame, new: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """The keys on which two tables, each with one row per key, disagree.

    `old` and `new` hold each side's measures as a struct, null for a missing side, and `change` is
    `insert`, `delete` or `update`.
    """
    sides = old.select(*key, struct(*measures).alias("old")).unionByName(
        new.select(*key, struct(*measures).alias("new")), allowMissingColumns=True
    )
    change = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        sides.groupBy(*key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~equal_null("old", "new"))
        .select(*key, change.alias("change"), "old", "new")
    )
