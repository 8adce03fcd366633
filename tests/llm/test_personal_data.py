"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode_outer

from ledgerloom.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_spans,
    redact_text,
)
from ledgerloom.llm.queries import personal_data_spans
from tests.llm.support import EDGE_CASE_DOCS, documents, make_prose, sample_rows
from tests.support import multiset, evaluate, rows

CARD = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..  -+()aZ_é\n01",
    "255",
    "256",
    "0007",
    "1.2.3",
    "x@y.z",
    "+33 1 23",
    "45 67 89",
    "4111 1111",
    CARD,
]


def is_valid_match(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind in PII_TYPES
        for match in re.finditer(PATTERNS[kind], text)
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda s: s[1],
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " at ", "[dot]", "five ", "​", "＠", "½"]),
        max_size=25,
    ).map("".join)
)
def test_plain_spans_match_regex_reference_regardless_of_obfuscated_spans(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)example(DOT)org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo @ example . org"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jо@еxample.оrg"),
        ("email", "jo​@​example.org"),
        ("email", "ﬁ@example.ﬁ"),
        ("email", "jo AT example.org"),
        ("email", "jo-at-my-example-dot-org"),
        ("email", "jo arobase example point fr"),
        ("email", "j o @ e x a m p l e . o r g"),
        ("email", "jo&#64;example%2Eorg"),
        ("email", "j\N{COMBINING ACUTE ACCENT}@example.org"),
        ("card", "4l11 1111 1I11 1111"),
        ("phone", "plus one, five, five, five, oh, one, double oh, one, nine, nine"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 double one double one 1111"),
        ("card", "𝟒111-1111-1111-111１"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "+33 un deux 34 cinq six 78 neuf"),
    ],
)
def test_obfuscated_span_offsets_refer_to_original_text(kind, disguise):
    prefix = "😀 ﬃ… two (at) home​, write to "
    assert find_spans(f"{prefix}{disguise}, thanks") == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]


def test_overlapping_plain_and_obfuscated_spans_are_both_returned():
    assert find_spans("jоe@example.org") == [
        ("email", 0, 15, True),
        ("email", 2, 15, False),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at five. LOOK AT EXAMPLE.ORG, or at stay-at-home.org.",
        "One or two of nine. At that point we left.",
        "Look at this point in time, stop at some point in time, and aim at the dot of it.",
        "We met at noon . Then we left .",
        "v1.2.3, 256.1.1.1, +12 34",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "7", "1 ", "a.", "+1 ", "one ", " at ", "a-at-", "l", "1l", "&#"]
)
def test_detects_pii_after_long_repetitive_prefix(unit):
    prefix = unit * 100_000
    assert find_spans(f"{prefix}\njo@example.org") == [
        ("email", len(prefix) + 1, len(prefix) + 15, False)
    ]


def test_preserves_edge_case_rows(spark):
    long_text = make_prose(50_000)
    spans_df = find_personal_data(
        documents(spark, [*EDGE_CASE_DOCS, (None, f"{long_text} 192.0.2.1")])
    )
    expected = multiset(
        *((doc_id, None) for doc_id, _ in EDGE_CASE_DOCS), (None, len(long_text) + 1)
    )
    assert rows(spans_df.select("doc_id", explode_outer("spans.start"))) == expected


def test_redaction_replaces_pii_and_preserves_clean_text(spark):
    cases = {
        "é jo [at] example [dot] org, +1 555 010 0199.": "é [EMAIL], [PHONE].",
        "jo@192.0.2.1!": "[EMAIL]!",
        f"192.0.2.1 {CARD}": "[IP] [CARD]",
        "ｃｌｅａｎ at one": "ｃｌｅａｎ at one",
        "": "",
        None: None,
    }
    assert evaluate(spark, "string", cases, redact_text(col("v"))) == list(
        cases.values()
    )


def test_sample_counts_and_plain_span_digests_match_reference(spark, samples):
    expected = []
    for doc_id, text, *_ in sample_rows(samples / "sf0.01", "documents"):
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_TYPES)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0)
        )
    assert rows(personal_data_spans(spark, str(samples / "sf0.01"))) == multiset(
        *expected
    )
