"""Test that sequence packing preserves every token, leaves no gaps, and keeps similar documents adjacent."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.support import EDGE_CASE_DOCS, documents, make_prose, word_ids
from tests.support import make_df, collect_ordered, rows


def in_sequence_order(segments):
    return (
        segments.toArrow()
        .sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        .to_pylist()
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_edge_case_documents_contiguously_regardless_of_partitioning(
    odd_docs, word_vocabulary, configure
):
    segments = in_sequence_order(
        pack_documents(odd_docs, word_vocabulary, end_id=1, sequence_length=100)
    )
    position, reconstructed = 0, []
    for segment in segments:
        if segment["start"] == 0:
            reconstructed.append((segment["doc_id"], segment["doc_tokens"], []))
        assert (segment["sequence_id"], segment["offset"]) == divmod(position, 100)
        assert 0 < segment["length"] == len(segment["ids"]) <= 100 - segment["offset"]
        assert segment["start"] == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(segment["ids"])
        position += segment["length"]
    expected = [
        (doc_id, len(word_ids(text)) + 1, [*word_ids(text), 1])
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sorted(reconstructed, key=str) == sorted(expected, key=str)
    assert all(
        left["curve_key"] <= right["curve_key"] for left, right in pairwise(segments)
    )

    configure({"spark.sql.shuffle.partitions": "2"})
    assert (
        in_sequence_order(
            pack_documents(
                odd_docs.coalesce(1), word_vocabulary, 1, sequence_length=100
            )
        )
        == segments
    )


def test_hilbert_order_clusters_documents_by_topic(spark, word_vocabulary):
    topics = ["cat dog pet fur", "tax law fee sum", "sea ship sail port"]
    docs = documents(
        spark,
        [
            (doc_id, make_prose(300, doc_id, topics[doc_id % 3]))
            for doc_id in range(150)
        ],
    )
    segments = in_sequence_order(pack_documents(docs, word_vocabulary, 1))
    doc_order = [segment["doc_id"] for segment in segments if not segment["start"]]
    assert (
        np.mean([left % 3 == right % 3 for left, right in pairwise(doc_order)]) > 0.85
    )


def test_spreads_large_duplicate_group_across_partitions_in_id_order(
    spark, word_vocabulary
):
    segments = pack_documents(
        documents(spark, [(doc_id, "a copy") for doc_id in range(4000)]),
        word_vocabulary,
        1,
    )
    with_partition_ids = segments.withColumn("task", spark_partition_id()).toArrow()
    assert max(rows(with_partition_ids, "task").values()) < len(with_partition_ids) / 4
    positions = collect_ordered(
        with_partition_ids, "doc_id", "start", "sequence_id", "offset"
    )
    assert all(
        sequence_id * 2048 + offset == 3 * doc_id + start
        for doc_id, start, sequence_id, offset in positions
    )


def test_adjacent_long_documents_do_not_skew_partitions(spark, word_vocabulary):
    docs = documents(
        spark, enumerate(["a short one"] * 800 + ["a very long one " * 5000] * 40)
    )
    partition_totals = (
        pack_documents(docs, word_vocabulary, 1)
        .groupBy(spark_partition_id())
        .sum("length")
    )
    token_counts = [count for _, count in collect_ordered(partition_totals)]
    assert max(token_counts) < sum(token_counts) / 3


def test_pads_sequences_unless_length_is_power_of_two(spark):
    segments = [
        (0, 5, 3, [6, 7, 8]),
        (0, 0, 5, [1, 2, 3, 4, 5]),
        (1, 0, 3, [1, 2, 3]),
        (2, 0, 2, [1, 2]),
    ]
    segments_df = make_df(
        spark, "sequence_id long, offset long, length long, ids array<int>", segments
    )
    assert collect_ordered(
        assemble_sequences(segments_df, pad_id=0, sequence_length=8).orderBy(
            "sequence_id"
        )
    ) == [
        (0, [1, 2, 3, 4, 5, 6, 7, 8], [0, 5], 0),
        (1, [1, 2, 3, 0, 0, 0, 0, 0], [0], 5),
        (2, [1, 2], [0], 0),
    ]
