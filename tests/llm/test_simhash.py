"""Tests for SimHash grouping against a reference using per-bit majority voting and all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerloom.llm.queries import simhash_groups
from ledgerloom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_components,
    make_prose,
    sample_rows,
)
from tests.support import multiset, make_df, collect_ordered, rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(records):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in records]
    components = reference_components(
        (fp for _, fp in fingerprints), close_pairs((fp for _, fp in fingerprints), 4)
    )
    for doc_id, fp in fingerprints:
        member_ids = (
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        )
        yield doc_id, fp, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("max_distance", "block_size", "shard_bytes"),
    [
        (4, 512, None),
        (4, 16, None),
        (4, 16, 3),
        (4, 16, 4),
        (1, 512, None),
        (7, 64, None),
    ],
)
def test_byte_index_components_match_brute_force(
    spark, max_distance, block_size, shard_bytes
):
    rng, fingerprints = random.Random(max_distance), set()
    centres = [rng.getrandbits(64) for _ in range(300)]
    for centre in [*centres, *[centres[0]] * 200]:
        # Flipping one bit per byte is the worst case: it leaves the fewest matching bytes.
        flipped_bits = [
            8 * byte + rng.randrange(8)
            for byte in rng.sample(range(8), max_distance + rng.randrange(2))
        ]
        fingerprints |= {
            centre,
            *(
                centre ^ sum(1 << bit for bit in bits)
                for bits in (flipped_bits, rng.sample(range(64), 5))
            ),
        }
    nodes = [fp - 2**63 for fp in fingerprints]
    edges = collect_ordered(
        link_fingerprints(
            make_df(spark, "node long", zip(nodes)),
            max_distance,
            block_size,
            shard_bytes,
        )
    )
    assert reference_components(nodes, edges) == reference_components(
        nodes, close_pairs(nodes, max_distance)
    )


def test_rejects_max_distance_too_large_for_byte_index(spark):
    with pytest.raises(ValueError, match="no shared byte"):
        link_fingerprints(make_df(spark, "node long", []), max_distance=8)


def test_returns_all_edge_case_rows_with_their_groups(odd_docs):
    actual = [
        (doc_id, fp % 2**64, group)
        for doc_id, fp, group in collect_ordered(group_near_duplicates(odd_docs))
    ]
    assert multiset(*actual) == multiset(*reference_groups(EDGE_CASE_DOCS))


def test_sample_groups_match_brute_force(spark, samples):
    groups = list(reference_groups(sample_rows(samples / "sf0.01", "documents")))
    assert len({group for *_, group in groups}) < len({fp for _, fp, _ in groups})
    expected = multiset(
        *((doc_id, f"{fp:016x}", group) for doc_id, fp, group in groups)
    )
    assert rows(simhash_groups(spark, str(samples / "sf0.01"))) == expected


def test_deduplication_keeps_one_complete_row_per_group(spark):
    duplicates = [
        (20, make_prose(40_000) + " and more"),
        (None, "one"),
        *((doc_id, "la " * 50) for doc_id in range(100, 400)),
    ]
    same_id_doc = (6, "another text under the same id")
    unique_docs = [doc for doc in EDGE_CASE_DOCS[1:] if doc[0] not in (2, 4, 5)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*duplicates, *EDGE_CASE_DOCS, same_id_doc])
    )
    assert rows(deduplicated_df) == rows(documents(spark, [*unique_docs, same_id_doc]))
