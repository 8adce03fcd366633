"""Tests for the digests reported by full-table queries, and for each query on empty tables."""

import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import pytest

from ledgerloom.llm import queries
from tests.llm.support import byte_encoding, sample_rows, word_ids, write_corpus
from tests.support import multiset, collect_ordered, rows


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(samples):
    return {
        doc_id: text
        for doc_id, text, *_ in sorted(sample_rows(samples / "sf0.001", "documents"))
    }


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_stored_token_digests(spark, folder, texts):
    ids = [[*word_ids(text), 2] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
        strict=False,
    )
    assert rows(queries.stored_token_digests(spark, folder)) == multiset(*expected)


def test_packing_layout(spark, folder, texts):
    ids_by_doc = {doc_id: [*word_ids(text), 1] for doc_id, text in texts.items()}
    segments = collect_ordered(
        queries.packing_layout(spark, folder),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "offset",
    )
    assert sum(length for _, _, length, *_ in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for doc_id, start, length, checksum, offset in segments:
        assert checksum == crc32(ids_by_doc[doc_id][start : start + length])
        assert offset + length <= 2048


def test_byte_pair_digests(spark, folder, texts):
    def compute_digests(text):
        ids = byte_encoding().encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = multiset(
        *((doc_id, *compute_digests(text)) for doc_id, text in texts.items())
    )
    assert rows(queries.byte_pair_digests(spark, folder)) == expected


def test_line_token_counts(spark, folder, texts):
    expected = multiset(
        *(
            (doc_id, len(byte_encoding().encode_ordinary(text)))
            for doc_id, text in texts.items()
        )
    )
    assert (
        rows(queries.line_token_counts(spark, folder).groupBy("doc_id").sum("n_tokens"))
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.embedding_groups,
        queries.line_token_counts,
        queries.page_texts,
        queries.stored_token_digests,
        queries.personal_data_spans,
        queries.packing_layout,
        queries.byte_pair_digests,
        queries.simhash_groups,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
