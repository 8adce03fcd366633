"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding each section separately would count tokens that the model never sees, because tokens merge across
boundaries. Instead, each token's character span is joined to the section spans. Both come from the same row,
so the interval join runs as a merge within the task and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from ledgerloom.llm.batches import (
    select_id_and_text,
    sizes_to_offsets,
    cache_per_worker,
    split_batches,
    expand_counts,
    to_valid_utf8,
)
from ledgerloom.llm.vocabulary import SPLIT_PATTERN, read_ranks

ATTRIBUTION_RULES = ("largest_overlap", "first_character", "proportional")

_SPAN_BOUNDS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_LENGTH_SECTIONS_TYPE = "array<struct<name: string, length: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section long, name string, start long, end long, n_tokens double, n_inside long, "
    "n_crossing long, doc_tokens long"
)


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "largest_overlap",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row per document section, with its zero-based `section` index and its share of `doc_tokens`.

    `sections` is an array of (name, start, exclusive end) structs, measured in code points, or of (name, length)
    structs for contiguous sections starting at the beginning of the text. `n_tokens` is the `n_inside` tokens fully
    contained in the section, plus its share of the `n_crossing` boundary-crossing tokens according to `rule`:

    - `largest_overlap`: assign the token to the section with most of its characters; ties go to the first listed.
    - `first_character`: assign the token to the section containing its first character.
    - `proportional`: split the token across sections in proportion to character overlap.

    Under every rule, sections that partition a text sum to `doc_tokens`. Sections may also leave gaps or nest.
    Bounds are clipped to the text, and a section that is null, reversed or missing a bound is empty. A document
    without sections gets one unnamed section covering its text. A null or empty text has no tokens, and texts are
    never truncated. Null and duplicate ids pass through, and other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_TokenSpanEncoder, read_ranks(ranks_path), pattern)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _count_batch(batch, get_encoder(), rule)

    sections_df = select_id_and_text(docs, sections.alias("sections"))
    is_length_based = len(sections_df.schema["sections"].dataType.elementType) == 2
    sections_type, start_field = (
        (_LENGTH_SECTIONS_TYPE, [])
        if is_length_based
        else (_SPAN_BOUNDS_SCHEMA, [lit(0)])
    )
    default_sections = array(struct(lit(None), *start_field, F.length("text"))).cast(
        sections_type
    )
    sections_col = when(
        size("sections") > 0, col("sections").cast(sections_type)
    ).otherwise(default_sections)
    return sections_df.withColumn("sections", sections_col).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def line_sections(text_column: str = "text") -> Column:
    """Build one section per line, including its line break. The first is named `lead` and the rest `body`."""

    def to_section(line: Column, index: Column) -> Column:
        return _section_struct(
            when(index == 0, "lead").otherwise("body"), F.length(line) + 1
        )

    return transform(split(to_valid_utf8(text_column), "\n"), to_section)


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into `text`, with one entry in `sections` per field.

    Each separator counts toward the preceding field, and null fields are treated as empty.
    """
    parts = [concat(to_valid_utf8(name), lit(separator)) for name in fields[:-1]] + [
        to_valid_utf8(fields[-1])
    ]
    sections = (
        _section_struct(lit(name), F.length(part))
        for name, part in zip(fields, parts, strict=True)
    )
    return records.select(
        "doc_id", concat(*parts).alias("text"), array(*sections).alias("sections")
    )


def _section_struct(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.alias("length"))


class _TokenSpanEncoder:
    """Encodes texts and computes the character span of each token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks, self._pattern = ranks, pattern
        self._encoding = tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._widths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets in the concatenated texts, and the token count per text.

        A token containing only part of a multi-byte character spans that whole character.
        """
        byte_lengths = [self._widths[self._ids(text)] for text in texts]
        byte_offsets = sizes_to_offsets(np.concatenate(byte_lengths))
        utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        cumulative_chars = np.cumsum(utf8_bytes & 0xC0 != 0x80)
        token_counts = np.array([len(lengths) for lengths in byte_lengths])
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            token_counts,
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million spaces. `regex` produces the same splits.
            pieces = (match[0] for match in regex.finditer(self._pattern, text))
            return np.array(
                [
                    id_
                    for piece in pieces
                    for id_ in self._unsplit.encode_ordinary(piece)
                ]
            )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )


def _count_batch(
    batch: pa.RecordBatch, encoder: _TokenSpanEncoder, rule: str
) -> pa.RecordBatch:
    token_starts, token_ends, doc_tokens = encoder(batch["text"].to_pylist())
    text_lengths = pc.utf8_length(batch["text"]).to_numpy()
    doc_idx, section_idx = expand_counts(
        pc.list_value_length(batch["sections"]).to_numpy()
    )
    names, *span_fields = batch["sections"].flatten().flatten()
    starts, ends = _section_bounds(span_fields, section_idx)
    starts = np.clip(starts, 0, text_lengths[doc_idx])
    ends = np.clip(ends, starts, text_lengths[doc_idx])
    doc_offsets = sizes_to_offsets(text_lengths)[doc_idx]
    n_inside, n_crossing, n_attributed = _count_section_tokens(
        token_starts, token_ends, doc_offsets + starts, doc_offsets + ends, rule
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": section_idx,
            "name": names,
            "start": starts,
            "end": ends,
            "n_tokens": n_inside + n_attributed,
            "n_inside": n_inside,
            "n_crossing": n_crossing,
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def _section_bounds(
    span_fields: list[pa.Array], section_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return section start and end offsets, from either explicit bounds or section lengths.

    `section_idx` is each section's index within its document.
    """
    if len(span_fields) == 2:
        return (
            pc.coalesce(*span_fields, 0).to_numpy(),
            span_fields[1].fill_null(0).to_numpy(),
        )
    offsets = sizes_to_offsets(np.maximum(span_fields[0].fill_null(0).to_numpy(), 0))
    doc_offsets = offsets[np.arange(len(section_idx)) - section_idx]
    return offsets[:-1] - doc_offsets, offsets[1:] - doc_offsets


def _count_section_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each section's contained tokens, boundary-crossing tokens, and attributed share of the crossing tokens.

    Tokens are sorted, so those overlapping a section form a contiguous range. Only the crossing tokens at either
    end of the range are materialized.
    """
    first_overlapping = np.searchsorted(token_ends, starts, "right")
    n_overlapping = np.where(
        starts < ends,
        np.searchsorted(token_starts, ends, "left") - first_overlapping,
        0,
    )
    first_inside = np.searchsorted(token_starts, starts, "left")
    n_inside = np.maximum(np.searchsorted(token_ends, ends, "right") - first_inside, 0)

    section_idx, crossing_idx = expand_counts(n_overlapping - n_inside)
    token_idx = first_overlapping[section_idx] + crossing_idx
    token_idx += np.where(
        token_idx >= first_inside[section_idx], n_inside[section_idx], 0
    )
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    if rule == "proportional":
        weights = overlap / (token_ends[token_idx] - token_starts[token_idx])
    elif rule == "first_character":
        weights = token_starts[token_idx] >= starts[section_idx]
    else:
        sort_order = np.lexsort((section_idx, -overlap, token_idx))
        weights = np.zeros(len(token_idx))
        weights[sort_order] = np.diff(token_idx[sort_order], prepend=-1) > 0
    return (
        n_inside,
        n_overlapping - n_inside,
        np.bincount(section_idx, weights, len(starts)).astype(float),
    )
