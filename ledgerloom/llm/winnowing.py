"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

A rolling hash is computed over every `k` consecutive words. The minimum of every `window` consecutive hashes is
kept along with its position, with ties going to the rightmost. Two texts that share a passage of at least
`k + window - 1` words therefore share a fingerprint within it, while passages of fewer than `k` words are not
detected. Each text is processed within its own row in linear time, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    bitwise_not,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.batches import select_id_and_text
from ledgerloom.llm.ranges import binary_search_floor

# Scripts written without spaces, in which each character counts as a word: Thai, Lao, kana and Han.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
# The first alternative is only a fast path for typical words that the second would also match.
_WORD_PATTERN = rf"([!-෿]++(?= )|[^\s{_UNSPACED_SCRIPTS}]++|[{_UNSPACED_SCRIPTS}]) ?"
# `aggregate` copies its accumulator array on every append, so the rolling hash restarts after this many steps.
_RUN = 16
_POSITION_MASK = (1 << 30) - 1


def fingerprint_documents(docs: DataFrame, k: int = 5, window: int = 4) -> DataFrame:
    """Return `doc_id` and the `fingerprints` that `winnow` computes for each row's full text.

    Null and duplicate ids pass through, and other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", winnow(col("text"), k, window).alias("fingerprints")
    )


def winnow(text: Column, k: int = 5, window: int = 4) -> Column:
    """Return a text's fingerprints in text order, as structs of a zero-based word `position` and a 64-bit `hash`.

    Differences in case and whitespace are ignored. A text of fewer than `k` words is hashed as a whole, fewer than
    `window` hashes form a single window, and a null or blank text has no fingerprints.
    """
    if not 1 <= k < 64 or window < 1:
        raise ValueError("k must be between 1 and 63, and window positive")
    words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 1)
    empty_array = array().cast("array<struct<position: int, hash: long>>")
    return _let(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: when(
            size(word_hashes) > 0,
            _let(
                _rolling_hashes(word_hashes, k),
                lambda hashes: _window_minima(hashes, window),
            ),
        ).otherwise(empty_array),
    )


def likeness(ours: Column, theirs: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, from 0 to 1. Two empty arrays score 1."""
    n_shared = size(array_intersect(ours["hash"], theirs["hash"]))
    return coalesce(
        try_divide(n_shared, size(array_union(ours["hash"], theirs["hash"]))), lit(1.0)
    )


def matches(ours: Column, theirs: Column) -> Column:
    """Return `position` and `their_position` for each fingerprint in `ours` whose hash also appears in `theirs`.

    If a hash appears more than once in `theirs`, its last position is used.
    """

    def find_matches(sorted_theirs: Column) -> Column:
        def find_match(fingerprint: Column) -> Column:
            search_key = struct(
                fingerprint["hash"].alias("hash"), lit(_POSITION_MASK).alias("position")
            )
            candidate = get(
                sorted_theirs,
                binary_search_floor(sorted_theirs, search_key, _POSITION_MASK),
            )
            positions = struct(
                fingerprint["position"].alias("position"),
                candidate["position"].alias("their_position"),
            )
            return when(candidate["hash"] == fingerprint["hash"], positions)

        return array_compact(transform(ours, find_match))

    keyed_by_hash = transform(
        theirs,
        lambda x: struct(x["hash"].alias("hash"), x["position"].alias("position")),
    )
    return _let(sort_array(keyed_by_hash), find_matches)


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of every `k` consecutive word hashes.

    Each step rotates the previous hash, then XORs out the oldest word and XORs in the newest.
    """
    last_start = greatest(size(word_hashes) - k, lit(0))

    def compute_delta(outgoing: Column, incoming: Column) -> Column:
        return _rotate_left(outgoing, k).bitwiseXOR(incoming)

    def append_next_hash(hashes: Column, delta: Column) -> Column:
        return array_append(
            hashes, _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta)
        )

    def hash_chunk(start: Column, deltas: Column) -> Column:
        terms = (
            _rotate_left(coalesce(get(word_hashes, start + i), lit(0)), k - 1 - i)
            for i in range(k)
        )
        initial = array(reduce(lambda a, b: a.bitwiseXOR(b), terms))
        return aggregate(
            F.slice(deltas, start + 1, _RUN - 1), initial, append_next_hash
        )

    chunk_starts = sequence(lit(0), last_start, lit(_RUN))
    deltas_expr = zip_with(
        F.slice(word_hashes, 1, last_start),
        F.slice(word_hashes, k + 1, last_start),
        compute_delta,
    )
    return _let(
        deltas_expr,
        lambda deltas: flatten(
            transform(chunk_starts, lambda start: hash_chunk(start, deltas))
        ),
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Select the minimum hash of each sliding window as a fingerprint.

    Hashes are compared by their upper 34 bits. The lower bits of the sort key hold the inverted position, so ties
    go to the rightmost hash.
    """

    def to_sort_key(hash_value: Column, position: Column) -> Column:
        return hash_value.bitwiseOR(_POSITION_MASK) - position

    def select_minima(keys: Column) -> Column:
        if window == 1:
            return keys
        starts = sequence(lit(0), greatest(size(keys) - window, lit(0)))
        return array_distinct(
            transform(
                starts,
                lambda start: least(*(get(keys, start + i) for i in range(window))),
            )
        )

    def to_fingerprint(key: Column) -> Column:
        position = bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
        return struct(position.alias("position"), get(hashes, position).alias("hash"))

    return transform(
        _let(transform(hashes, to_sort_key), select_minima), to_fingerprint
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Referencing it directly in a lambda recomputes it per element."""
    return get(transform(array(value), body), 0)
