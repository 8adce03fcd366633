"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` share at least `8 - d` of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Scanning these lists counts the bytes that each pair shares,
and pairs with at least `8 - d` are verified by computing their exact distance.

A single index would have only 2,048 posting lists, each with 1/256 of the corpus, so it is sharded with no loss
of recall: a qualifying pair must have its first few shared bytes among the leading positions, and is counted in
the shard keyed by those bytes. Fingerprints are deduplicated first, oversized shards are split into tiles of
bounded size, and tasks emit a spanning forest instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from ledgerloom.llm.batches import (
    slice_by_size,
    select_id_and_text,
    expand_counts,
    to_valid_utf8,
)
from ledgerloom.llm.clusters import smallest_reachable
from ledgerloom.operators.components import connected_components, union_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize

_FINGERPRINT_BYTES = 8
_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 19


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. Text with
    fewer than `shingle_words` words forms one shingle, and null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, including those of blank texts. All rows are
    returned, including duplicates. Rows with a null id are linked too, but never determine the component id.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("node")
    doc_fingerprints = materialize(
        select_id_and_text(docs).select("doc_id", fingerprint)
    )
    nodes = materialize(
        doc_fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = smallest_reachable(
        nodes, link_fingerprints(nodes, max_distance, block_size)
    )
    return lookup_join(doc_fingerprints, components, ["node"]).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id (nulls last) and preserving all columns.

    Rows are identified by id and text, so a duplicated row is kept once and dissimilar texts sharing an id are all kept.
    """
    doc_id = col("doc_id").cast("long")
    row_key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(to_valid_utf8()).alias("text"),
    )
    doc_fingerprints = materialize(
        docs.select(
            row_key.alias("identity"),
            simhash(to_valid_utf8(), shingle_words).alias("node"),
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("node").agg(F.min("identity").alias("identity"))
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, block_size)
    )
    canonical_keys = lookup_join(nodes, components, ["node"], "left").groupBy(
        coalesce("component", "node")
    )
    canonical_keys = canonical_keys.agg(F.min("identity").alias("identity")).select(
        "identity"
    )
    canonical_counts = materialize(
        lookup_join(
            canonical_keys, doc_fingerprints.groupBy("identity").count(), ["identity"]
        )
    )

    keyed_docs = docs.select(row_key.alias("identity"), struct("*").alias("row"))
    deduplicated = lookup_join(
        keyed_docs, canonical_counts.filter("count = 1"), ["identity"], "left_semi"
    )
    duplicate_keys = canonical_counts.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(
                keyed_docs, duplicate_keys, ["identity"], "left_semi"
            ).dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    block_size: int = 512,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) over the distinct fingerprints in `node`, with the same connectivity as all matching pairs.

    Each increment of `shard_bytes` makes shards 256 times smaller at the cost of more index entries, without changing
    which pairs match. The default is large enough for a typical shard to fit in one block.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"beyond {_FINGERPRINT_BYTES - 1} differing bits, no shared byte is guaranteed"
        )
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    shard_bytes = shard_bytes or max(
        2, math.ceil(math.log(max(fingerprints.count() / block_size, 1), 256))
    )
    shard_bytes = min(shard_bytes, min_shared_bytes)
    # A matching pair must share a posting list, so if the shard key covers all required bytes, index its last byte too.
    implied_bytes = min(shard_bytes, min_shared_bytes - 1)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, tile_ids in _rebatch_by_tile(batches):
            nodes = entries["node"].to_numpy()
            skip_masks = entries["mask"].to_numpy().view(np.uint64) >> 8 * (
                shard_bytes - implied_bytes
            )
            pairs, shared_counts = _count_shared_bytes(
                nodes, skip_masks, entries["side"].to_numpy(), tile_ids
            )
            pairs = pairs[:, implied_bytes + shared_counts >= min_shared_bytes]
            distances = np.bitwise_count(
                (nodes[pairs[0]] ^ nodes[pairs[1]]).view(np.uint64)
            )
            unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
            roots = unique_nodes[
                union_components(
                    np.arange(len(unique_nodes)),
                    node_indices[pairs[:, distances <= max_distance]],
                )
            ]
            yield pa.record_batch({"a": roots, "b": unique_nodes}).filter(
                roots != unique_nodes
            )

    entries = _shard_entries(fingerprints.select("node"), max_distance, shard_bytes)
    return _partition_into_tiles(entries, block_size).mapInArrow(
        find_edges, "a long, b long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(digests) // _FINGERPRINT_BYTES
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _shard_entries(nodes: DataFrame, max_distance: int, shard_bytes: int) -> DataFrame:
    """Emit each fingerprint once per set of positions (`mask`) that could hold a matching pair's first shared bytes."""
    masks = [
        int.from_bytes(
            bytes(255 * (pos in positions) for pos in range(_FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for positions in combinations(range(max_distance + shard_bytes), shard_bytes)
    ]
    entries = nodes.withColumn("mask", explode(lit(masks).cast("array<long>")))
    return entries.withColumn("bytes", col("node").bitwiseAND(col("mask")))


def _partition_into_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Hash each shard into blocks (usually one), then repartition and sort by shard and `tile`, a pair of blocks.

    `side` is -1 or 1 when a tile compares two different blocks, and 0 when it compares a block with itself.
    """
    shard_keys = ["mask", "bytes"]
    block_counts = entries.groupBy(*shard_keys).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    oversized_shards = materialize(block_counts.filter("blocks > 1"))
    return (
        lookup_join(entries, oversized_shards, shard_keys, "left")
        .fillna(1, ["blocks"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *shard_keys,
            "least(own, other) * blocks + greatest(own, other) AS tile",
            "int(sign(own - other)) AS side",
            "node",
        )
        .repartition(*shard_keys, "tile")
        .sortWithinPartitions(*shard_keys, "tile")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted entries in batches of whole tiles with a bounded pair count, along with each entry's tile id."""
    pending = None
    for batch in batches:
        entries = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack(
            [entries[name].to_numpy() for name in ("mask", "bytes", "tile")]
        )
        is_tile_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        starts = np.flatnonzero(is_tile_start)
        for tile_slice in slice_by_size(np.diff(starts) ** 2, _PAIR_BATCH_SIZE):
            row_slice = slice(starts[tile_slice.start], starts[tile_slice.stop])
            yield entries[row_slice], np.cumsum(is_tile_start[row_slice])
        pending = entries[starts[-1] :]
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def _count_shared_bytes(
    nodes: np.ndarray, masks: np.ndarray, sides: np.ndarray, tile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry pairs that share a posting list within their tile, and the number of lists each pair shares.

    Only positions after an entry's mask are indexed. Pairs that share another earlier byte belong to a different shard.
    """
    encoded_pairs = [np.empty(0, np.int64)]
    for position in range(_FINGERPRINT_BYTES):
        entry_indices = np.flatnonzero(masks >> 8 * position == 0)
        keys = tile_ids[entry_indices] << 8 | nodes[entry_indices] >> 8 * position & 255
        order = np.argsort(keys, kind="stable")
        postings, keys = entry_indices[order], keys[order]
        posting_indices, offsets = expand_counts(
            np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
        )
        left = postings[posting_indices]
        right = postings[posting_indices + offsets + 1]
        encoded_pairs.append((left * len(nodes) + right)[sides[left] == -sides[right]])
    pairs, shared_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    return np.stack(np.divmod(pairs, len(nodes))), shared_counts
