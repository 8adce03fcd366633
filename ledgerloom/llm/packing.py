"""Pack documents into training sequences in Hilbert curve order, so that adjacent documents are similar.

Each document's token counts are feature-hashed into a vector, then reduced to a few dimensions by a fixed random
projection. Documents are sorted by their Hilbert index in that space, concatenated, and split at sequence
boundaries. Only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    struct,
    when,
)

from ledgerloom.llm.batches import (
    select_id_and_text,
    sizes_to_offsets,
    split_batches,
    expand_counts,
)
from ledgerloom.llm.ranges import KeyRanges
from ledgerloom.llm.vocabulary import AS_LIST, DocumentEncoder, IdFormat, pack_ids
from ledgerloom.storage.scratch import materialize

_BUCKET_BITS = 9
_KEY_BITS = 62
_TOKENS_PER_UNIT = 512
# 2^32 divided by the golden ratio, the usual multiplier for hashing consecutive integers.
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B1

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    seed: int = 0,
    form: IdFormat = AS_LIST,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    `ids` holds `length` token ids, in the format given by `form`, from position `start` in the document. Each
    document has `doc_tokens` tokens, ending with `end_id`. The piece starts at `offset` in sequence `sequence_id`.
    Null or empty text produces a single piece containing only `end_id`.

    Documents with the same `curve_key` are ordered by id, nulls first, and a large group of duplicates is spread
    across as many tasks as needed. Rows are not deduplicated, and extra columns are ignored. The result does not
    depend on partitioning.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions between 2 and {_KEY_BITS}"
        )
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    id_type = encoder.id_type
    bits = _KEY_BITS // dimensions
    projection = np.random.default_rng(seed).standard_normal(
        (1 << _BUCKET_BITS, dimensions)
    )

    def tokenize_with_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = encoder(batch["text"])
            keys = hilbert_keys(_grid_points(ids, offsets, projection, bits), bits)
            columns = {
                "curve_key": keys,
                "doc_tokens": np.diff(offsets),
                "ids": pack_ids(ids, offsets),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    tokenized = materialize(
        select_id_and_text(docs).mapInArrow(tokenize_with_curve_keys, schema)
    )
    # Long documents are similar and cluster on the curve, so balance ranges by tokens rather than rows to avoid skew.
    weighted = tokenized.withColumn(
        "unit", expr(f"explode(sequence(0, doc_tokens div {_TOKENS_PER_UNIT}))")
    )
    key_ranges = KeyRanges(weighted, ["curve_key", "doc_id"])
    token_counts = dict(
        tokenized.groupBy(key_ranges.number()).sum("doc_tokens").collect()
    )
    range_offsets = sizes_to_offsets(
        np.array(
            [token_counts.get(range_id, 0) for range_id in range(key_ranges.count)]
        )
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_emitted = 0
        for batch in split_batches(batches, "ids"):
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
            yield _pieces(
                batch,
                ids,
                range_offsets[batch["stretch"][0].as_py()] + tokens_emitted,
                sequence_length,
                form,
            )
            tokens_emitted += len(ids)

    sorted_docs = key_ranges.deal(tokenized, "stretch").sortWithinPartitions(
        "curve_key", "doc_id", "ids"
    )
    return sorted_docs.mapInArrow(
        split_into_pieces, f"{_PIECE_SCHEMA}, ids {form.sql_type}"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces with list-format ids into sequences.

    Returns `ids`, `piece_offsets` (for attention masks) and `n_padding` for each sequence.
    A sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    n_padding = (
        when(bit_count("used") == 1, 0)
        .otherwise(sequence_length - col("used"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), array_repeat(lit(pad_id), n_padding)).alias(
            "ids"
        ),
        col("pieces.offset").alias("piece_offsets"),
        n_padding.alias("n_padding"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point (Skilling, 2004). Coordinates must be less than `2 ** bits`."""
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits gives the Gray-coded key; decode it with a prefix XOR.
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _grid_points(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray, bits: int
) -> np.ndarray:
    """Project each document's feature-hashed vector and quantize it to a grid of `2 ** bits` steps per axis."""
    doc_lengths = np.diff(offsets)
    buckets = ids.astype(np.uint32) * np.uint32(_GOLDEN_RATIO_MULTIPLIER) >> (
        32 - _BUCKET_BITS
    )
    flat_indices = (
        np.repeat(np.arange(len(doc_lengths)) << _BUCKET_BITS, doc_lengths) + buckets
    )
    counts = np.bincount(
        flat_indices, minlength=len(doc_lengths) << _BUCKET_BITS
    ).reshape(len(doc_lengths), -1)
    # Square roots of relative frequencies give unit vectors and keep frequent tokens from dominating.
    vectors = np.sqrt(counts / doc_lengths[:, None])
    # Sum row by row, since rounding in a matrix product would depend on the rest of the batch.
    projected = np.stack(
        [(vectors * direction).sum(axis=1) for direction in projection.T], axis=1
    )
    return ((np.tanh(projected) + 1) / 2 * ((1 << bits) - 1)).astype(np.int64)


def _pieces(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    global_offset: int,
    sequence_length: int,
    form: IdFormat,
) -> pa.RecordBatch:
    """Split consecutive documents at sequence boundaries. The first starts at `global_offset` in the token stream."""
    doc_offsets = global_offset + sizes_to_offsets(batch["doc_tokens"].to_numpy())
    first_sequence = doc_offsets[:-1] // sequence_length
    last_sequence = (doc_offsets[1:] - 1) // sequence_length
    doc_idx, piece_idx = expand_counts(last_sequence - first_sequence + 1)
    sequence_ids = first_sequence[doc_idx] + piece_idx
    piece_starts = np.maximum(doc_offsets[doc_idx], sequence_ids * sequence_length)
    local_offsets = np.append(piece_starts, doc_offsets[-1]) - global_offset
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_offsets[doc_idx],
            "length": np.diff(local_offsets),
            "doc_tokens": batch["doc_tokens"].take(doc_idx),
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(doc_idx),
            "ids": form.build(ids, local_offsets),
        }
    )
