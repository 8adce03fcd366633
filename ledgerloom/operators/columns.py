"""Operations on column names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose name contains a match for the regex `pattern`."""
    return df.drop(*(name for name in df.columns if re.search(pattern, name)))


def deduplicate_columns(df: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, keeping the first occurrence."""
    names = df.columns
    duplicates = {
        i: f"_repeat_{i}" for i, name in enumerate(names) if names.index(name) != i
    }
    if not duplicates:
        return df
    return df.toDF(*(duplicates.get(i, name) for i, name in enumerate(names))).drop(
        *duplicates.values()
    )


def suffix_collisions(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with suffixes added to overlapping columns other than the join keys."""
    overlapping = set(left.columns) & set(right.columns) - set(on)
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in overlapping}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in overlapping}),
    )
