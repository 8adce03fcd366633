"""Test the BPE merge transducer against tiktoken, and the streaming decoder against Python's UTF-8 codec."""

import codecs
import random
from operator import length_hint

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerloom.llm.byte_pairs import (
    MergeTransducer,
    StreamDecoder,
    decoded_text,
    encode_documents,
    round_trip,
)
from ledgerloom.llm.vocabulary import read_ranks
from tests.llm.support import EDGE_CASE_DOCS, byte_encoding, documents, make_prose
from tests.support import evaluate, collect_ordered

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [*"aeT09  \n\n\t\r\x1c\x85  .,!'éЖ漢😀́", "'s", "'ll", "the", "ing", "   "]


@pytest.fixture(scope="module")
def ranks(byte_vocabulary):
    return read_ranks(byte_vocabulary)


def merged(ranks):
    return tiktoken.Encoding(
        "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30)),
)
def test_transducer_matches_tiktoken_for_any_vocabulary(tokens, pieces):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    transducer = MergeTransducer(ranks)
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(merged(ranks), pieces)
    )


def test_state_cache_eviction_preserves_token_ids(ranks):
    piece = make_prose(500).replace(" ", "")
    assert MergeTransducer(ranks, max_moves=7).encode(piece.encode()) == merged(ranks)(
        piece
    )


@pytest.mark.parametrize(
    "piece",
    [make_prose(3000).replace(" ", ""), "a" * 10_000, " " * 10_000],
    ids=["text", "a", "gap"],
)
def test_emits_tokens_with_bounded_lookahead(ranks, piece):
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    source = iter(piece.encode())
    emitted_bytes = 0
    max_lookahead = 3 * max(token_lengths.values())
    for token in MergeTransducer(ranks).stream(source):
        emitted_bytes += token_lengths[token]
        assert len(piece) - length_hint(source) <= emitted_bytes + max_lookahead
    assert emitted_bytes == len(piece)


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        MergeTransducer({b"a": 0})


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5")
    )
)
def test_incremental_decoding_matches_utf8_codec(data):
    decoder = StreamDecoder(SINGLE_BYTES)
    text = "".join(decoder.feed([byte]) for byte in data) + decoder.finish()
    assert text == codecs.decode(bytes(data), "utf-8", "replace")


def test_decoder_emits_character_on_its_final_byte():
    decoder = StreamDecoder(SINGLE_BYTES)
    assert [decoder.feed([byte]) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_document_encoding_matches_tiktoken_and_round_trips(spark, byte_vocabulary):
    rng = random.Random(0)
    records = [
        *EDGE_CASE_DOCS,
        *((100 + n, "".join(rng.choices(FRAGMENTS, k=n % 30))) for n in range(2000)),
    ]
    encoded = encode_documents(documents(spark, records), byte_vocabulary)
    actual = collect_ordered(
        encoded.withColumn("text", decoded_text(spark, col("ids"), byte_vocabulary))
    )
    expected = [
        (doc_id, byte_encoding().encode_ordinary(text or ""), text or "")
        for doc_id, text in records
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sorted(
        collect_ordered(round_trip(documents(spark, records), byte_vocabulary)), key=str
    ) == sorted(actual, key=str)


def test_unknown_ids_and_incomplete_utf8_decode_to_replacement_characters(
    spark, ranks, byte_vocabulary
):
    id_lists = [
        None,
        [],
        [ranks[b"a"], None, 10**6],
        [ranks[b"\xc3"]],
        [ranks[b"\xa9"]],
    ]
    decoded = evaluate(
        spark, "array<int>", id_lists, decoded_text(spark, col("v"), byte_vocabulary)
    )
    assert decoded == ["", "", "a��", "�", "�"]
