"""Subsequence string kernel (Lodhi et al., 2002) for comparing many words against a small set of landmark words.

Two words are similar if they share three-character subsequences, which need not be contiguous. An occurrence's
weight decays with each skipped character, so "stuupid" and "stpid" remain similar to "stupid". The start and
end of a word count as characters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODE_BITS = 21
_WORD_BATCH_SIZE = 2048
_CACHE_BLOCK_WORDS = 128


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted kernel. An occurrence may skip up to `max_gap` characters, each multiplying its weight by `decay`.

    The kernel is normalized to 1 for identical words and raised to `degree`, which makes chance overlaps negligible.
    """

    decay: float = 0.75
    max_gap: int = 3
    degree: int = 3

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, subsequence keys (one row per word) and column weights per batch of equal-length words."""
        lengths = pc.utf8_length(words).to_numpy()
        for length in np.unique(lengths).tolist():
            triples = np.array(
                [
                    (first, *others)
                    for first in range(length)
                    for others in combinations(
                        range(first + 1, min(first + 3 + self.max_gap, length + 2)), 2
                    )
                ]
            ).reshape(-1, 3)
            weights = (self.decay ** (triples[:, 2] - triples[:, 0] - 2)).astype(
                np.float32
            )
            word_indices = np.flatnonzero(lengths == length)
            for start in range(0, len(word_indices) if length else 0, _WORD_BATCH_SIZE):
                batch_indices = word_indices[start : start + _WORD_BATCH_SIZE]
                code_points = np.zeros((len(batch_indices), length + 2), np.int64)
                utf32_bytes = "".join(words.take(batch_indices).to_pylist()).encode(
                    "utf-32-le"
                )
                code_points[:, 1:-1] = np.frombuffer(utf32_bytes, "<u4").reshape(
                    len(batch_indices), length
                )
                first, second, third = (
                    code_points.take(triples[:, i], axis=1) for i in range(3)
                )
                yield batch_indices, (
                    first << _CODE_BITS | second
                ) << _CODE_BITS | third, weights


class Landmarks:
    """Landmark words with a subsequence lookup table, so a word can be compared against all of them in one pass."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]) -> None:
        self.kernel, self.words = kernel, words
        occurrences = list(kernel.occurrences(pa.array(words, pa.string())))
        self._known = np.unique(
            np.concatenate(
                [np.empty(0, np.int64), *(keys.ravel() for _, keys, _ in occurrences)]
            )
        )
        # The last row stays zero and is used for subsequences that do not occur in any landmark.
        self._table = np.zeros((len(self._known) + 1, len(words)), np.float32)
        for word_indices, keys, weights in occurrences:
            table_indices = np.searchsorted(self._known, keys), word_indices[:, None]
            np.add.at(
                self._table, table_indices, weights / _norms(keys, weights)[:, None]
            )

    def compare(
        self, words: pa.Array, reducer: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix. If given, `reducer` reduces each row to a single value."""
        values = np.zeros(
            len(words) if reducer else (len(words), len(self.words)), np.float32
        )
        for word_indices, keys, weights in self.kernel.occurrences(words):
            row_indices = pc.index_in(
                keys.T.ravel(), value_set=pa.array(self._known)
            ).fill_null(len(self._known))
            row_indices = row_indices.to_numpy().reshape(len(weights), -1)
            norms = _norms(keys, weights)
            for start in range(0, len(word_indices), _CACHE_BLOCK_WORDS):
                block = slice(start, start + _CACHE_BLOCK_WORDS)
                cosines = (
                    self._overlaps(row_indices[:, block], weights) / norms[block, None]
                )
                similarity = math.prod([cosines] * self.kernel.degree)
                values[word_indices[block]] = (
                    reducer(similarity) if reducer else similarity
                )
        return values

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection from kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.compare(pa.array(self.words, pa.string())).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _overlaps(self, row_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of table rows for each word. `row_indices` has shape (n_weights, n_words)."""
        total = np.zeros((row_indices.shape[1], len(self.words)), np.float32)
        for weight in np.unique(weights):
            subtotal = np.zeros_like(total)
            for indices in row_indices[weights == weight]:
                subtotal += self._table.take(indices, axis=0)
            total += weight * subtotal
        return total


def _norms(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each word's L2 norm in feature space. Weights of the same subsequence are summed before squaring."""
    order = np.argsort(keys, axis=1)
    sorted_keys = np.take_along_axis(keys, order, axis=1)
    starts = np.flatnonzero(np.diff(sorted_keys, axis=1, prepend=-1))
    totals = np.add.reduceat(weights[order].ravel(), starts)
    return np.sqrt(np.bincount(starts // keys.shape[1], totals**2)).astype(np.float32)
