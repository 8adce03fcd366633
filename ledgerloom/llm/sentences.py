"""Split texts into sentences of normalized words, undoing simple obfuscation."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import array_from_offsets, sizes_to_offsets, expand_counts

# Longer words and sentences are split so that the signal is not diluted in text without spaces or periods.
_MAX_WORD_LENGTH = 24
_WORD_OVERLAP = 8
_MAX_SENTENCE_LENGTH = 32
_MIN_SINGLE_LETTER_RUN = 3
_MIN_REPEATED_CHARS = 3
# Matches four or more characters separated by the same filler character.
_FILLER_PATTERN = (
    "^.(?:"
    + "|".join(f"(?:{filler}.){{3,}}" for filler in ascii_lowercase + digits)
    + ")$"
)


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences for a batch of texts.

    `words` holds the distinct words. `word` and `sentence` hold the word and sentence index of each occurrence,
    and `text` holds the source text index of each sentence.
    """

    words: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Return the sum for each sentence, given one value per distinct word."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def greatest(self, word_values: np.ndarray) -> np.ndarray:
        """Return the maximum for each sentence, given one value per distinct word."""
        return np.maximum.reduceat(
            word_values[self.word], np.flatnonzero(np.diff(self.sentence, prepend=-1))
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lowercase alphanumeric words, breaking at newlines and after `.`, `!` and `?`.

    "I.d.i.o.t", "i d i o t", "ixdxixoxt" and "idiooot" all normalize to the same word; less regular obfuscation is
    left to the string kernel. Words are deduplicated within each sentence.
    """
    tokens = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", " . "))
    encoded_tokens = tokens.values.dictionary_encode()
    token_ids = encoded_tokens.indices.to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy())
    is_sentence_end = pc.match_substring_regex(
        encoded_tokens.dictionary, r"[.!?]$"
    ).to_numpy(zero_copy_only=False)[token_ids]
    words, word_ids = _join_single_letters(
        _collapse_repeated_chars(
            _remove_filler_chars(_normalize_tokens(encoded_tokens.dictionary))
        ),
        token_ids,
        text_ids,
    )
    segment_ids = np.cumsum(is_sentence_end) - is_sentence_end + text_ids

    chunks = _split_long_words(words)
    encoded_chunks = chunks.values.dictionary_encode()
    token_chunks = pa.ListArray.from_arrays(
        chunks.offsets, encoded_chunks.indices
    ).take(word_ids)
    parent_indices = pc.list_parent_indices(token_chunks).to_numpy()
    is_sentence_start = np.diff(segment_ids[parent_indices], prepend=-1) > 0
    is_sentence_start |= (
        expand_counts(
            np.diff(np.flatnonzero(is_sentence_start), append=len(is_sentence_start))
        )[1]
        % _MAX_SENTENCE_LENGTH
        == 0
    )
    occurrences = np.sort(
        (np.cumsum(is_sentence_start) - 1) << 32 | token_chunks.values.to_numpy()
    )
    occurrences = occurrences[np.diff(occurrences, prepend=-1) > 0]
    return Sentences(
        encoded_chunks.dictionary,
        occurrences & 0xFFFFFFFF,
        occurrences >> 32,
        text_ids[parent_indices[is_sentence_start]],
    )


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase and NFKC-normalize tokens, keeping only letters, marks and digits."""
    words = pc.ascii_trim(pc.ascii_lower(tokens), ".,!?")
    needs_normalization = pc.invert(pc.ascii_is_alnum(words))
    normalized = pc.utf8_lower(
        pc.utf8_normalize(words.filter(needs_normalization), "NFKC")
    )
    return pc.replace_with_mask(
        words,
        needs_normalization,
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", ""),
    )


def _remove_filler_chars(words: pa.Array) -> pa.Array:
    has_filler = pc.match_substring_regex(words, _FILLER_PATTERN)
    cleaned = [word[::2] for word in words.filter(has_filler).to_pylist()]
    return pc.replace_with_mask(words, has_filler, pa.array(cleaned, words.type))


def _collapse_repeated_chars(words: pa.Array) -> pa.Array:
    """Collapse each run of three or more identical ASCII characters to a single character."""
    offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
    utf8_bytes = np.frombuffer(
        pa.concat_arrays([words]).buffers()[2], np.uint8, offsets[-1]
    )
    is_run_start = np.append(
        (utf8_bytes != np.roll(utf8_bytes, 1)) | (utf8_bytes > 0x7F), True
    )
    is_run_start[offsets] = True
    run_lengths = np.diff(np.flatnonzero(is_run_start))
    keep_mask = is_run_start[:-1] | np.repeat(
        run_lengths < _MIN_REPEATED_CHARS, run_lengths
    )
    return array_from_offsets(
        pa.py_buffer(utf8_bytes[keep_mask]), sizes_to_offsets(keep_mask)[offsets]
    )


def _join_single_letters(
    words: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Join each run of single letters into a word, which replaces the first letter of the run."""
    is_single_char = (pc.utf8_length(words).to_numpy() == 1)[word_ids]
    joined_to_next = (
        is_single_char[:-1] & is_single_char[1:] & (text_ids[:-1] == text_ids[1:])
    )
    runs = np.flatnonzero(np.diff(joined_to_next, prepend=False, append=False)).reshape(
        -1, 2
    )
    starts = runs[:, 0]
    lengths = runs[:, 1] - runs[:, 0] + 1
    starts = starts[lengths >= _MIN_SINGLE_LETTER_RUN]
    lengths = lengths[lengths >= _MIN_SINGLE_LETTER_RUN]
    run_ids, pos_in_run = expand_counts(lengths)
    letters = pa.ListArray.from_arrays(
        sizes_to_offsets(lengths).astype(np.int32),
        words.take(word_ids[starts[run_ids] + pos_in_run]),
    )
    word_ids = word_ids.copy()
    word_ids[starts] = len(words) + np.arange(len(starts))
    return (
        pa.concat_arrays([words, pc.binary_join(letters, pa.scalar("", words.type))]),
        word_ids,
    )


def _split_long_words(words: pa.Array) -> pa.ListArray:
    """Split long words into overlapping chunks. Empty words produce no chunks, and all others a single chunk."""
    lengths = pc.utf8_length(words).to_numpy()
    stride = _MAX_WORD_LENGTH - _WORD_OVERLAP
    chunk_counts = np.where(
        lengths > _MAX_WORD_LENGTH, -((_WORD_OVERLAP - lengths) // stride), lengths > 0
    )
    source_indices = np.repeat(np.arange(len(words)), chunk_counts)
    long_word_chunks = [
        word[start : start + _MAX_WORD_LENGTH]
        for word in words.filter(chunk_counts > 1).to_pylist()
        for start in range(0, len(word) - _WORD_OVERLAP, stride)
    ]
    source_indices[chunk_counts[source_indices] > 1] = len(words) + np.arange(
        len(long_word_chunks)
    )
    chunks = pa.concat_arrays([words, pa.array(long_word_chunks, words.type)]).take(
        source_indices
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(chunk_counts).astype(np.int32), chunks
    )
