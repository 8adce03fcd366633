"""Tests for range partitioning, size-bounded batching and the word cache."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import spark_partition_id

from ledgerloom.llm.batches import WordCache, slice_by_size, select_id_and_text
from ledgerloom.llm.ranges import KeyRanges
from tests.support import make_df, collect_ordered, rows


def test_range_partitioning_preserves_order_and_splits_skewed_leading_key(spark):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS k", "id"
    )
    partitioned = (
        KeyRanges(df, ["k", "id"])
        .deal(df, "range")
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    ordered = partitioned.sort_by([("k", "ascending"), ("id", "ascending")])
    range_ids = np.roll(ordered["range"].to_numpy(), 3000)
    assert (np.diff(range_ids) >= 0).all()
    assert partitioned["range"].equals(partitioned["task"])
    assert max(rows(partitioned, "task").values()) < 9000 / 4


def test_slices_cover_all_items_and_exceed_size_limit_by_at_most_one_item():
    sizes = np.array([0, 3, 3, 50, 1, 0, 9, 2, 2])
    slices = slice_by_size(sizes, 10)
    assert (
        np.concatenate([sizes[batch_slice] for batch_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[batch_slice][:-1].sum() < 10 for batch_slice in slices)


def test_word_cache_computes_each_word_once_until_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=100)
    for words in (["a", "bb"], ["ccc", "a"], ["x" * 100], ["a"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert computed_words == ["a", "bb", "ccc", "x" * 100, "a"]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text deliberately contains invalid UTF-8.
    malformed_df = make_df(spark, "doc_id int, text binary", [(1, b"a\xffb")])
    assert collect_ordered(select_id_and_text(malformed_df)) == [(1, "a�b")]
