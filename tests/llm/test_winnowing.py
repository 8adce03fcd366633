"""Tests for winnowing against a brute-force reference that hashes each k-gram from scratch and scans every window."""

import re
from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql.functions import col

from ledgerloom.llm.winnowing import fingerprint_documents, likeness, matches, winnow
from tests.llm.support import EDGE_CASE_DOCS, documents, make_prose
from tests.support import evaluate, make_df, collect_ordered


def gram_hash(words, k):
    shifted_hashes = (
        xxhash.xxh64_intdigest(word.encode(), 42) << (k - 1 - i)
        for i, word in enumerate(words)
    )
    unsigned = reduce(xor, (h % 2**64 | h >> 64 for h in shifted_hashes))
    return unsigned - (unsigned >> 63 << 64)


def reference_winnow(text, k, window):
    words = re.sub("[぀-鿿]", r" \g<0> ", (text or "").lower()).encode().split()
    words = [word.decode() for word in words]
    hashes = [
        gram_hash(words[i : i + k], k)
        for i in range(max(len(words) - k + 1, bool(words)))
    ]
    positions = range(len(hashes))
    windows = (
        positions[i : i + window]
        for i in range(max(len(hashes) - window + 1, bool(hashes)))
    )
    selected_positions = {
        min(reversed(window_positions), key=hashes.__getitem__)
        for window_positions in windows
    }
    return [{"position": i, "hash": hashes[i]} for i in sorted(selected_positions)]


def compare(spark, pairs, compare_fn):
    pairs_df = make_df(spark, "ours string, theirs string", pairs)
    return [
        value
        for (value,) in collect_ordered(
            pairs_df.select(compare_fn(winnow(col("ours")), winnow(col("theirs"))))
        )
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (3, 9)])
def test_fingerprints_are_the_rightmost_minima_of_all_windows(odd_docs, k, window):
    actual = collect_ordered(fingerprint_documents(odd_docs, k, window))
    expected = [
        (doc_id, reference_winnow(text, k, window)) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_hash_ties_select_rightmost_position(spark):
    assert evaluate(
        spark, "string", ["la " * 10, None], winnow(col("v"))["position"]
    ) == [[3, 4, 5], []]


def test_always_locates_shared_passage_at_guarantee_threshold(spark):
    def pad_passage(passage, filler, prefix_length):
        return " ".join(
            [
                *(f"{filler}{i}" for i in range(prefix_length)),
                passage,
                *(f"{i}{filler}" for i in range(9)),
            ]
        )

    pairs = [
        (
            pad_passage(make_prose(num_words, n), "x", n),
            pad_passage(make_prose(num_words, n), "y", 7),
        )
        for num_words in (8, 4)
        for n in range(60)
    ]
    results = compare(spark, pairs, matches)
    for start, pair_matches in enumerate(results[:60]):
        assert pair_matches
        assert all(
            0 <= match["position"] - start == match["their_position"] - 7 <= 3
            for match in pair_matches
        )
    assert not any(results[60:])


def test_similarity_reflects_fraction_of_shared_text(spark):
    text = make_prose(900)
    other_text = make_prose(300, seed=1)
    overlapping_pair = f"{text} {other_text}", f"{text} {make_prose(300, 2)}"
    pairs = [
        (text, text.upper()),
        overlapping_pair,
        (text, other_text),
        (text, ""),
        (None, ""),
    ]
    assert compare(spark, pairs, likeness) == pytest.approx([1, 0.6, 0, 0, 1], abs=0.05)


def test_empty_table_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, samples, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
