"""Load vocabulary files and encode documents with a `tokenizers` definition.

Files are read on the driver and sent to the executors, so the executors need no local copy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.batches import (
    WordCache,
    array_from_offsets,
    sizes_to_offsets,
    cache_per_worker,
)

# Pre-tokenization pattern for byte-level vocabularies: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-word and full-text encoding only agree on this text if the tokenizer ignores case, spacing and adjacent words.
_PROBE_TEXT = (
    " New York  isn't\tFAR,\r\n\n12 34\x0b\x0c- - Été... (größer). Unpronounceable?! "
)
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿ"
_WORDS_PER_CALL = 256


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file. Each line has a base64 token, a space, and its id, which is also its merge priority."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values, which reduces shuffle size."""
    return array_from_offsets(pa.py_buffer(ids), offsets * ids.itemsize, pa.binary())


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group the ids between consecutive offsets into integer lists."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), pa.array(ids.astype(np.int32))
    )


class IdFormat(NamedTuple):
    """Output format for token ids: the column's SQL type and a function that builds it from flat ids and offsets."""

    sql_type: str
    build: Callable[[np.ndarray, np.ndarray], pa.Array]


AS_LIST = IdFormat("array<int>", id_lists)
# Little-endian uint32: data loaders can read it zero-copy, and Spark's checksum functions accept it directly.
AS_BYTES = IdFormat("binary", lambda ids, offsets: pack_ids(ids.astype("<u4"), offsets))


class DocumentEncoder:
    """Encodes texts on the executors, without special tokens, and appends `end_id` to each."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._tokenizer = cache_per_worker(
            spark, partial(_BatchTokenizer, tokenizer_json)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of the text boundaries."""
        ids, offsets = self._tokenizer().encode(texts)
        return np.insert(
            ids.astype(self.id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


class _BatchTokenizer:
    """Encodes batches of texts with few tokenizer calls.

    If the tokenizer has an end-of-word suffix and ignores case and whitespace, a text's ids are the concatenated
    ids of its words, so each distinct word is encoded only once. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Encode special tokens as plain text, so a document that contains one cannot inject an end-of-document token.
        self._tokenizer.encode_special_tokens = True
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._memo = WordCache(self._encode_words)
        self._by_words = bool(suffix) and self._encode_by_words(
            pa.array([_PROBE_TEXT])
        )[0].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_words:
            return self._encode_by_words(texts)
        encoded = self._encode_each(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        pieces = _split_trailing_punctuation(
            dict_encoded.dictionary
        ).dictionary_encode()
        piece_ids = self._memo(pieces.dictionary).take(pieces.indices)
        encoded = id_lists(
            piece_ids.values.to_numpy(), piece_ids.offsets.to_numpy()[::2]
        ).take(dict_encoded.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching words of plain letters and splitting their ids at end-of-word tokens."""
        is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain).to_pylist()
        texts = (
            " ".join(plain_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(plain_words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != is_plain.sum():
            return self._encode_each(words)
        encoded = pa.concat_arrays(
            [
                self._encode_each(words.filter(~is_plain)),
                id_lists(ids, np.append(0, word_ends)),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Lowercase each word and split it into two entries: the stem, and any trailing punctuation after a letter."""
    # Some combining marks compose with a lowercase letter but not its uppercase form, so such words keep their case.
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    has_mark = pc.replace_with_mask(
        is_non_ascii,
        is_non_ascii,
        pc.match_substring_regex(words.filter(is_non_ascii), r"\pM"),
    )
    lowercased = pc.if_else(has_mark, words, pc.ascii_lower(words))
    stems = pc.ascii_rtrim(lowercased, ".,;:!?*%&$#")
    ends_with_letter = pc.is_in(
        pc.utf8_slice_codeunits(stems, -1), pa.array(list(_PLAIN_LETTERS))
    )
    offsets = np.repeat(sizes_to_offsets(pc.binary_length(lowercased).to_numpy()), 2)[
        :-1
    ]
    offsets[1::2] += pc.binary_length(
        pc.if_else(ends_with_letter, stems, lowercased)
    ).to_numpy()
    return array_from_offsets(lowercased.buffers()[2], offsets)
