"""Byte-level BPE as two streaming state machines: an encoder (bytes to ids) and a decoder (ids to text).

A token sequence is a valid BPE encoding if and only if re-encoding each adjacent pair in isolation returns that
pair. BPE is therefore a finite-state transducer that hypothesizes token boundaries and checks each token against
the previous one. `MergeTransducer` tracks all hypotheses at once and emits a token as soon as they agree on it.
The required lookahead depends on the vocabulary but not on the text (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). The full deterministic transducer would be huge, so states are built
lazily as the input reaches them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.batches import (
    WordCache,
    array_from_offsets,
    select_id_and_text,
    sizes_to_offsets,
    cache_per_worker,
    split_batches,
)
from ledgerloom.llm.vocabulary import SPLIT_PATTERN, id_lists, read_ranks

_REPLACEMENT = "\ufffd"

# Well-formed UTF-8 (Unicode, table 3-7): each lead byte range with its required continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0x00, 0x80), ()),
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD = {
    lead: continuations for leads, continuations in _UTF8_SEQUENCES for lead in leads
}

# A hypothesis holds the completed tokens not yet emitted and the bytes of the current partial token.
_Hypothesis = tuple[tuple[int, ...], bytes]
_INITIAL_STATE: tuple[_Hypothesis, ...] = (((), b""),)


def encode_documents(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and token `ids` per row, encoding each `SPLIT_PATTERN` match separately, with no special tokens.

    Null or empty text yields no ids, and long text is never truncated. Null and duplicate document ids pass through,
    and other columns are ignored. Does not shuffle.
    """
    get_encoder = cache_per_worker(
        docs_df.sparkSession, partial(_build_chunk_encoder, read_ranks(ranks_path))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": _encode_texts(batch["text"], get_encoder()),
                }
            )

    return select_id_and_text(docs_df).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded_text(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """Decode a column of token id arrays to text.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    get_decoder = cache_per_worker(
        spark, partial(StreamDecoder, read_ranks(ranks_path))
    )

    def decode(id_arrays: pa.Array) -> pa.Array:
        return _decode_lists(id_arrays, get_decoder())

    return arrow_udf(decode, "string")(ids.cast("array<int>"))


def round_trip(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return the output of `encode_documents` plus a `decoded` column with the ids decoded back to text.

    The encoder and decoder share one Python worker. Chaining `decoded_text` after encoding would need two per task.
    """
    ranks = read_ranks(ranks_path)
    get_codec = cache_per_worker(
        docs_df.sparkSession,
        lambda: (_build_chunk_encoder(ranks), StreamDecoder(ranks)),
    )

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoder, decoder = get_codec()
            ids = _encode_texts(batch["text"], encoder)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": _decode_lists(ids, decoder),
                }
            )

    return select_id_and_text(docs_df).mapInArrow(
        encode_and_decode, "doc_id long, ids array<int>, decoded string"
    )


class MergeTransducer:
    """Encodes bytes in a single left-to-right pass.

    A state is the set of active hypotheses, the last of which always ends on a token boundary. To bound
    memory, the cache is cleared once it holds `max_moves` transitions and is rebuilt on demand.
    """

    def __init__(self, ranks: dict[bytes, int], max_moves: int = 400_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks, self._max_moves = ranks, max_moves
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a pre-tokenized piece. A piece in the vocabulary is a single token, even if no merges produce it."""
        token_id = self._ranks.get(piece) if piece else None
        return list(self.stream(piece)) if token_id is None else [token_id]

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Read bytes, and yield each id as soon as no later byte can change it. Run only one stream at a time."""
        state = 0
        for byte in data:
            state, emitted = self._moves.get(state | byte) or self._build_move(
                state, byte
            )
            if emitted:
                yield from emitted
        yield from self._guesses[state][-1][0]

    def _forget(self) -> None:
        # State ids are multiples of 256, so `state | byte` is a unique transition key.
        self._states, self._guesses = {_INITIAL_STATE: 0}, {0: _INITIAL_STATE}
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._verdicts: dict[tuple[int, ...], bool] = {}

    def _build_move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        hypotheses = self._guesses[state]
        if len(self._moves) >= self._max_moves:
            self._forget()
            state = self._state_of(hypotheses)
        extended = [(ids, prefix + bytes([byte])) for ids, prefix in hypotheses]
        completed = (
            (*ids, self._ranks[prefix])
            for ids, prefix in extended
            if prefix in self._ranks
        )
        active = [
            hypothesis for hypothesis in extended if hypothesis[1] in self._unfinished
        ]
        active.append(
            (next(ids for ids in completed if self._survive_merging(ids[-2:])), b"")
        )

        emitted = commonprefix([ids for ids, _ in active])
        next_hypotheses = tuple((ids[len(emitted) :], prefix) for ids, prefix in active)
        transition = self._moves[state | byte] = (
            self._state_of(next_hypotheses),
            emitted,
        )
        return transition

    def _state_of(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state = self._states.setdefault(hypotheses, len(self._states) << 8)
        self._guesses.setdefault(state, hypotheses)
        return state

    def _survive_merging(self, token_ids: tuple[int, ...]) -> bool:
        """Check whether one or two tokens re-encode to themselves, merging lowest rank first and leftmost on ties."""
        if token_ids not in self._verdicts:
            tokens = [self._tokens[rank] for rank in token_ids]
            parts = [bytes([byte]) for byte in b"".join(tokens)]
            ranks = self._ranks
            while merges := [
                (ranks[a + b], pos)
                for pos, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]:
                _, pos = min(merges)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._verdicts[token_ids] = parts == tokens
        return self._verdicts[token_ids]


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering incomplete UTF-8 sequences between tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        # Nearly every token starts on a character boundary, so precompute those transitions.
        self._from_rest = {
            rank: _read_utf8(b"", token) for rank, token in self._tokens.items()
        }
        self._pending = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode `ids` and return the characters they complete."""
        parts = []
        pending = self._pending
        get_precomputed = self._from_rest.get
        fallback = (_REPLACEMENT, b"")
        for rank in ids:
            if pending:
                text, pending = _read_utf8(
                    pending, self._tokens.get(rank, _REPLACEMENT.encode())
                )
            else:
                text, pending = get_precomputed(rank, fallback)
            parts.append(text)
        self._pending = pending
        return "".join(parts)

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete trailing character becomes U+FFFD."""
        pending, self._pending = self._pending, b""
        return _REPLACEMENT if pending else ""


def _encode_texts(texts: pa.Array, encoder: WordCache) -> pa.Array:
    chunks, first_chunk_indices = _split_into_chunks(texts)
    dict_array = chunks.dictionary_encode()
    encoded = encoder(dict_array.dictionary).take(dict_array.indices)
    return id_lists(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[first_chunk_indices]
    )


def _decode_lists(id_arrays: pa.Array, decoder: StreamDecoder) -> pa.Array:
    rows = (
        row.values.fill_null(-1).to_numpy().tolist() if row.is_valid else ()
        for row in id_arrays
    )
    return pa.array(
        [(decoder.feed(row) + decoder.finish()).encode() for row in rows], pa.string()
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or newline follows a visible character.

    Returns the chunks and the index of each text's first chunk. No `SPLIT_PATTERN` match crosses these
    boundaries, and chunks repeat about as often as words do.
    """
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    padded_bytes = np.frombuffer(b"  " + data, np.uint8)
    prev2 = padded_bytes[:-2]
    prev1 = padded_bytes[1:-1]
    current = padded_bytes[2:]
    # Printable ASCII, or a character from U+00C0 to U+07FF.
    follows_visible = (prev1 > 0x20) & (prev1 < 0x7F) | (prev2 >= 0xC3) & (
        prev2 <= 0xDF
    )
    is_boundary = np.append(
        follows_visible & ((current == 0x20) | (current == 0x0A)), True
    )
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return array_from_offsets(pa.py_buffer(data), chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _build_chunk_encoder(ranks: dict[bytes, int]) -> WordCache:
    transducer = MergeTransducer(ranks)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode(chunks: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for chunk in chunks.to_pylist():
            for piece in pretokenize(chunk):
                ids.extend(transducer.encode(piece.encode()))
            offsets.append(len(ids))
        return id_lists(np.asarray(ids), np.array(offsets))

    return WordCache(encode)


def _read_utf8(pending: bytes, data: bytes) -> tuple[str, bytes]:
    """Incrementally decode `data` as UTF-8, and return the decoded text and the remaining pending bytes."""
    text = ""
    for byte in data:
        if pending and byte not in _CONTINUATIONS_BY_LEAD[pending[0]][len(pending) - 1]:
            text, pending = text + _REPLACEMENT, b""
        pending += bytes([byte])
        if pending[0] not in _CONTINUATIONS_BY_LEAD:
            text, pending = text + _REPLACEMENT, b""
        elif len(pending) > len(_CONTINUATIONS_BY_LEAD[pending[0]]):
            text, pending = text + pending.decode(), b""
    return text, pending
