"""Tests for token attribution against a brute-force comparison of every token span with every section."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    join_fields,
    line_sections,
)
from tests.llm.support import EDGE_CASE_DOCS, byte_encoding, documents
from tests.support import multiset, make_df, collect_ordered, rows

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"


def token_spans(text):
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    byte_lengths = map(
        len, byte_encoding().decode_tokens_bytes(byte_encoding().encode_ordinary(text))
    )
    return [
        (byte_to_char[start], byte_to_char[end - 1] + 1)
        for start, end in pairwise(accumulate(byte_lengths, initial=0))
    ]


def reference_counts(text, sections, rule):
    counts = [0.0] * len(sections)
    for token_start, token_end in token_spans(text):
        overlaps = [
            max(min(token_end, end) - max(token_start, start), 0)
            for start, end in sections
        ]
        partial_overlaps = [
            overlap if overlap < token_end - token_start else 0 for overlap in overlaps
        ]
        for i, (start, end) in enumerate(sections):
            if rule == "proportional" or not partial_overlaps[i]:
                counts[i] += overlaps[i] / (token_end - token_start)
            else:
                counts[i] += (
                    start <= token_start < end
                    if rule == "first_character"
                    else i == partial_overlaps.index(max(partial_overlaps))
                )
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_each_rule_attributes_tokens_crossing_section_boundaries(
    spark, byte_vocabulary, rule
):
    rng, cases = random.Random(0), []
    for text in [text for _, text in EDGE_CASE_DOCS if text and len(text) < 500] * 4:
        offsets = sorted(rng.choices(range(len(text) + 1), k=8))
        cases += [
            (text, list(pairwise([0, *offsets, len(text)]))),
            (text, list(zip(offsets[:4], offsets[4:], strict=True))),
        ]
    records = [
        (doc_id, text, [("part", *bounds) for bounds in sections])
        for doc_id, (text, sections) in enumerate(cases)
    ]
    docs_df = make_df(spark, SECTIONED_DOCS_SCHEMA, records)
    count_rows = (
        attribute_tokens(docs_df, col("parts"), byte_vocabulary, rule)
        .toArrow()
        .sort_by("section")
        .to_pylist()
    )
    for doc_id, (text, sections) in enumerate(cases):
        counts = [row["n_tokens"] for row in count_rows if row["doc_id"] == doc_id]
        assert counts == pytest.approx(reference_counts(text, sections, rule))
        assert doc_id % 2 or sum(counts) == pytest.approx(len(token_spans(text)))


def test_line_counts_sum_to_document_total_for_edge_case_rows(
    odd_docs, byte_vocabulary
):
    expected = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS):
        line_ends = accumulate((len(line) + 1 for line in text.split("\n")), initial=0)
        line_spans = list(pairwise(min(end, len(text)) for end in line_ends))
        counts = reference_counts(text, line_spans, "largest_overlap")
        expected += [
            (doc_id, i, *line_spans[i], count, sum(counts))
            for i, count in enumerate(counts)
        ]
    counts_df = attribute_tokens(odd_docs, line_sections(), byte_vocabulary)
    assert rows(
        counts_df, "doc_id", "section", "start", "end", "n_tokens", "doc_tokens"
    ) == multiset(*expected)


def test_invalid_sections_are_clamped_or_empty(spark, byte_vocabulary):
    sections = [
        ("wide", -5, 99),
        ("reversed", 6, 2),
        ("open", 2, None),
        (None, None, 4),
        None,
    ]
    docs_df = make_df(
        spark,
        SECTIONED_DOCS_SCHEMA,
        [(1, "one two", sections), (2, "one two", None), (3, None, [])],
    )
    counts_df = attribute_tokens(docs_df, col("parts"), byte_vocabulary).orderBy(
        "doc_id", "section"
    )
    empty_sections = [(1, name, 0) for name in ("reversed", "open", None, None)]
    assert collect_ordered(counts_df, "doc_id", "name", "n_tokens") == [
        (1, "wide", 2),
        *empty_sections,
        (2, None, 2),
        (3, None, 0),
    ]


def test_null_or_negative_length_sections_are_empty_and_do_not_shift_offsets(
    spark, byte_vocabulary
):
    sections = [
        ("a", 3),
        ("negative", -2),
        ("unknown", None),
        None,
        ("b", 4),
        ("long", 99),
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, length: int>>"
    docs_df = make_df(spark, schema, [(1, "one two ten", sections)])
    counts_df = attribute_tokens(docs_df, col("parts"), byte_vocabulary).orderBy(
        "section"
    )
    assert collect_ordered(counts_df, "start", "end", "n_tokens") == [
        (0, 3, 1),
        *[(3, 3, 0)] * 3,
        (3, 7, 1),
        (7, 11, 1),
    ]


def test_field_tokens_are_counted_in_concatenated_text(spark, byte_vocabulary):
    docs_df = make_df(
        spark,
        "doc_id long, title string, note string, body string",
        [(1, "the inter", None, "national")],
    )
    counts_df = attribute_tokens(
        join_fields(docs_df, ["title", "note", "body"], ""),
        col("sections"),
        byte_vocabulary,
    )
    assert rows(counts_df, "name", "n_tokens", "n_inside", "n_crossing") == multiset(
        ("title", 1, 1, 1), ("note", 0, 0, 0), ("body", 1, 0, 1)
    )


def test_encodes_very_long_whitespace_run(spark, byte_vocabulary):
    def count_tokens(num_spaces):
        return len(byte_encoding().encode_ordinary("a" + " " * num_spaces + "b"))

    counts_df = attribute_tokens(
        documents(spark, [(1, "a" + " " * 2**21 + "b")]),
        line_sections(),
        byte_vocabulary,
    )
    assert collect_ordered(counts_df, "doc_tokens") == [
        (count_tokens(1024) + 2047 * (count_tokens(2048) - count_tokens(1024)),)
    ]


def test_rejects_unknown_attribution_rule(odd_docs, byte_vocabulary):
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(odd_docs, line_sections(), byte_vocabulary, "nearest")
