"""Shared helpers for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

T = TypeVar("T")

# Intermediate arrays take roughly ten times as much memory as the input text.
_SLICE_BYTES = 4 << 20


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` as valid UTF-8, and any `extra_cols`."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8().alias("text"),
        *extra_cols,
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds `target_size` by at most one item."""
    if not len(sizes):
        return []
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of a few megabytes each, without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a few megabytes of `column`."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index `i` `counts[i]` times; return the indices and each repeat's position within its item."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def array_from_offsets(
    data: pa.Buffer, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from the bytes between consecutive offsets, without copying `data`."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, pa.array(offsets).cast(pa.int32()).buffers()[1], data],
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker and shares the result across its tasks in a query.

    `factory` is broadcast, so it may capture a vocabulary or a model, but nothing that grows with the data.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


class WordCache:
    """Applies an expensive function to arrays of distinct words, caching up to `max_bytes` of results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 40 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        new_words = words.take(miss_indices)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = words, values
        return values
