"""Tests that token files match tokenizer output, whether read by Spark or memory-mapped as in training."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.vocabulary import DocumentEncoder, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_DOCS, documents, word_ids
from tests.support import collect_ordered

FRAGMENTS = [
    *"aAJWzßéÉİΣ09 \t\n\x0b\x1c  .,;:!?*%&$#'-<|>漢😀́̊̌",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark, word_vocabulary):
    return DocumentEncoder(spark, word_vocabulary, end_id=2)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*word_ids(text), 2] for text in texts
    ]


def test_edge_case_rows_round_trip_in_id_order_and_can_be_memory_mapped(
    spark, odd_docs, word_vocabulary, tmp_path
):
    output_dir = tmp_path / "with space"
    manifest_df = write_token_files(
        odd_docs, str(output_dir), word_vocabulary, end_id=2, shards=4
    )
    sorted_docs = sorted(EDGE_CASE_DOCS, key=lambda doc: (doc[0] is not None, doc[0]))
    ids = [[*word_ids(text), 2] for _, text in sorted_docs]
    starts = list(accumulate(map(len, ids), initial=0))
    expected = [
        (doc_id, starts[i], len(ids[i]), ids[i])
        for i, (doc_id, _) in enumerate(sorted_docs)
    ]
    assert (
        collect_ordered(
            read_token_files(spark, str(output_dir)).toArrow().sort_by("start")
        )
        == expected
    )

    memmap_docs = []
    for shard, base_offset in collect_ordered(
        manifest_df.orderBy("shard"), "shard", "base"
    ):
        tokens = np.memmap(output_dir / f"shard-{shard:06d}.tokens", "<u2", "r")
        offsets = np.memmap(
            output_dir / f"shard-{shard:06d}.offsets", "<u8", "r"
        ).tolist()
        memmap_docs += [
            (base_offset + start, tokens[start:end].tolist())
            for start, end in pairwise(offsets)
        ]
    assert manifest_df.count() == 4
    assert memmap_docs == list(zip(starts, ids, strict=False))


def test_other_tokenizers_encode_full_text_and_large_ids_use_four_bytes(
    spark, tmp_path
):
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "Case  and\nspacing Matter"
    manifest_df = write_token_files(
        documents(spark, [(1, text)]), str(tmp_path), vocabulary_path, end_id=70_000
    )
    assert collect_ordered(manifest_df, "id_bytes") == [(4,)]
    ids = (
        Tokenizer.from_file(vocabulary_path).encode(text, add_special_tokens=False).ids
    )
    assert collect_ordered(read_token_files(spark, str(tmp_path)), "ids") == [
        ([*ids, 70_000],)
    ]


def test_rejects_existing_output_and_detects_truncated_file(
    spark, word_vocabulary, tmp_path
):
    docs_df = documents(spark, [(1, "some words")])
    write_token_files(docs_df, str(tmp_path), word_vocabulary, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), word_vocabulary, end_id=2)
    # Deliberately corrupt the shard to simulate a truncated file.
    (tmp_path / "shard-000000.tokens").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="do not fit together"):
        read_token_files(spark, str(tmp_path)).collect()
