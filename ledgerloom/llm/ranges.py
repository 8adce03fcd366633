"""Range partitioning of a global sort order, so that order-dependent work can run in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType


def binary_search_floor(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Return the index of the last element <= `value`, or 0 if none, in a sorted array of up to `max_length` elements."""
    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(
            get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


class KeyRanges:
    """Contiguous, non-empty ranges of `df` ordered by `keys`, with roughly equal row counts.

    Spark resamples range partition boundaries on every execution and evaluates its input twice to do so. These
    boundaries, one key per range, are computed once from the key columns alone, so every job and task retry
    assigns a row to the same range. `count` defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> None:
        count = count or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._key = struct(*keys)
        keys_df = df.select(*keys)
        boundaries_json, self.count = (
            keys_df.repartitionByRange(count, *keys)
            .select(self._key.alias("key"), spark_partition_id().alias("part"))
            .groupBy("part")
            .agg(F.min("key").alias("key"))
            .agg(
                to_json(array_sort(collect_list("key"))), greatest(F.count("*"), lit(1))
            )
            .first()
        )
        self._first_keys = from_json(lit(boundaries_json), ArrayType(keys_df.schema))

    def number(self) -> Column:
        """Return the row's zero-based range index."""
        return binary_search_floor(self._first_keys, self._key, self.count)

    def opens_range(self) -> Column:
        """Return whether the row's key is the lower bound of its range."""
        return get(self._first_keys, self.number()) == self._key

    def deal(self, df: DataFrame, column: str) -> DataFrame:
        """Add the range index as `column` and repartition to one partition per range."""
        return df.withColumn(column, self.number()).repartitionById(
            self.count, col(column)
        )
