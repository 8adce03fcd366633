"""Semi and anti joins against a small set of keys, without shuffling the whole of the large table.

The keys are added to a Bloom filter of bounded size, which is broadcast to every task. Only rows that pass the
filter reach the exact join. With tens of millions of keys the filter saturates and yields more false positives,
which costs time but never changes the result. All key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions import quoted
from ledgerloom.operators.joins import lookup_join

# The filter is a table of at most 2 ** 20 64-bit words. Each key sets three bits in a single word.
_WORD_BITS = 20


def semi_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys`. `keys` is scanned twice."""
    return lookup_join(
        _apply_bloom_filter(df, keys, on, "left_semi"),
        keys.select(*on),
        on,
        "left_semi",
        match_nulls=True,
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys`. Both inputs are scanned twice."""
    candidates = _apply_bloom_filter(df, keys, on, "left_semi")
    false_positives = lookup_join(
        candidates, keys.select(*on), on, "left_anti", match_nulls=True
    )
    return _apply_bloom_filter(df, keys, on, "left_anti").union(false_positives)


def _apply_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _WORD_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
        how,
    )
