"""Detect PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

A chain of transducers normalizes the text: escapes and homoglyphs become ASCII, spelled-out digits become
digits, and obfuscated "at" and "dot" become symbols. Each step records its edits. The patterns run on both the
source text and the normalized text, and matches in the latter are mapped back through the recorded edits, so all
spans use source offsets. Each row is processed independently, with no shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ledgerloom.llm.batches import select_id_and_text

PII_TYPES = ("email", "ip", "card", "phone")

# (*SKIP) does not affect the matches. It avoids retrying a long run of characters from every start position.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Maps each ASCII character to the Cyrillic and Greek letters, dashes or dots that resemble it.
_HOMOGLYPHS = {
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "g": "ɡ",
    "h": "һ",
    "i": "іιı",
    "j": "ј",
    "k": "κ",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "СϹ",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。｡·",
}
_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# The names of the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Common words that count as digits only when adjacent to another spelled-out digit.
_AMBIGUOUS_DIGIT_NAMES = ("un", "oh")
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_LETTER_DIGITS = str.maketrans("OoIl", "0011")
_AT = "at sign|at|arroba|arobase"
_DOT = "dot|punto|punkt|point"
# Common top-level domains that are not ordinary words, and determiners, which indicate prose rather than a domain.
_TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov mil int info biz io co eu uk de fr es nl ch ca au jp cn br ru".split()
)
_DETERMINERS = frozenset("the a an this that each every one".split())

_ESCAPE = re.compile(
    r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&commat;|&period;|%40|%2[eE]"
)
# Accented Latin letters are excluded because they are ordinary text, not obfuscation.
_SUSPECT_CHAR = re.compile(r"[^\x00-\x7F\xC0-\xFF]")
_DIGITS_AND_LETTERS = re.compile(r"\b(?=[OoIl]*+[0-9])[0-9]*+[OoIl][0-9OoIl]*+\b")
_SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S\b| [@.](?= )){5,}+")
_DIGIT_NAME_PATTERN = "|".join(sorted(_WORD_TO_DIGIT, key=len, reverse=True))
_SPELLED_DIGIT = re.compile(
    rf"(?<![^\W\d])(?:(?:(double|triple) )?({_DIGIT_NAME_PATTERN})|plus(?= ?[0-9]| (?:{_DIGIT_NAME_PATTERN})))(?![^\W\d])",
    re.I,
)
_BRACKETED = re.compile(
    rf"[\[({{<] ?(?:({_AT}|@)|{_DOT}|\.) ?[\])}}>]|_(?:({_AT})|{_DOT})_", re.I
)
_BARE_DOT = rf"[ -](?i:{_DOT})[ -]| \. (?![A-Z])"
_SPACED = re.compile(rf"(?:{_BARE_DOT}| (@) )(?=[A-Za-z0-9])")
_DOMAIN_DOT = re.compile(rf"{_BARE_DOT}|\.")
_LABEL = rf"[A-Za-z0-9]++(?:(?!{_BARE_DOT}|-(?i:{_AT})-)-[A-Za-z0-9]++)*+"
_BARE_AT = re.compile(
    rf"[ -]((?i:{_AT}))[ -](?=({_LABEL}(?:(?:{_BARE_DOT}|\.){_LABEL}){{1,8}}))"
)
_MAILBOX = regex.compile(r"(?r)[A-Za-z][._+0-9][A-Za-z0-9._%+-]{0,62}(?<=[A-Za-z0-9])")


class Span(NamedTuple):
    """A PII match over [`start`, `end`) in code points. `disguised` is true if it matched only after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


# (start, end, replacement): replaces the source characters in [start, end).
_Edit = tuple[int, int, str]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `spans` that `find_spans` detects in its full text.

    Null or empty text has no spans. Null and duplicate ids pass through, and other columns are ignored.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(pa.struct(fields))
        )

    return_type = (
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return select_id_and_text(docs).select(
        "doc_id", arrow_udf(detect_spans, return_type)("text").alias("spans")
    )


def redact_text(text: Column) -> Column:
    """Replace each PII span with a placeholder for its type, such as `[EMAIL]`. Overlapping spans are merged.

    Redacted text is rescanned, because a card number directly after an IP address is only detectable once the
    address is removed. Text without PII is unchanged, and nulls are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact(text.as_py()) if text.is_valid else None for text in texts],
            pa.string(),
        )

    return arrow_udf(redact, "string")(make_valid_utf8(text))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by start, then type in `PII_TYPES` order, then end.

    Matches of each type are leftmost and non-overlapping, and those that fail validation are dropped without a
    retry. Plain spans are always kept. An obfuscated span is added unless a plain span of the same type contains it.
    """
    plain_matches = list(_match_identifiers(text))
    normalized, rewrites = text, []
    for transducer in _TRANSDUCERS:
        if edits := list(transducer(normalized)):
            rewrites.append(_Rewrite(normalized, edits))
            normalized = rewrites[-1].text

    spans = {Span(*match, disguised=False) for match in plain_matches}
    plain_matches.sort()
    for pii_type, start, end in _match_identifiers(normalized) if rewrites else ():
        for rewrite in reversed(rewrites):
            start = rewrite.source_of(start)[0]
            end = rewrite.source_of(end - 1)[1]
        idx = bisect_left(plain_matches, (pii_type, start + 1))
        if not (
            idx
            and plain_matches[idx - 1][0] == pii_type
            and plain_matches[idx - 1][2] >= end
        ):
            spans.add(Span(pii_type, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _redact(text: str) -> bytes:
    while spans := find_spans(text):
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
    return text.encode()


class _Rewrite:
    """The result of applying sorted, non-overlapping edits to a text, with a mapping back to source offsets."""

    def __init__(self, source: str, edits: Iterable[_Edit]) -> None:
        parts = []
        self._starts = [0]
        self._edits = [(0, 0, 0)]
        for start, end, replacement in edits:
            _, prev_end, output_end = self._edits[-1]
            parts += [source[prev_end:start], replacement]
            self._starts.append(output_end + start - prev_end)
            self._edits.append((start, end, self._starts[-1] + len(replacement)))
        self.text = "".join([*parts, source[self._edits[-1][1] :]])

    def source_of(self, pos: int) -> tuple[int, int]:
        """Return the source range that produced the character at `pos`."""
        start, end, output_end = self._edits[bisect_right(self._starts, pos) - 1]
        return (
            (start, end)
            if pos < output_end
            else (end + pos - output_end, end + pos - output_end + 1)
        )


def _decode_escapes(text: str) -> Iterator[_Edit]:
    """Decode HTML character references, as in "jo&#64;example.org", and percent-encoded "@" and "."."""
    for match in _ESCAPE.finditer(text) if "&" in text or "%" in text else ():
        yield *match.span(), unescape(unquote(match[0]))


def _normalize_homoglyphs(text: str) -> Iterator[_Edit]:
    """Map homoglyphs, styled forms and Unicode digits to ASCII, and strip invisible characters and combining marks."""
    for match in _SUSPECT_CHAR.finditer(text):
        character = match[0]
        category = unicodedata.category(character)
        if category in ("Cf", "Mn"):
            replacement = ""
        elif category == "Nd":
            replacement = str(unicodedata.digit(character))
        else:
            replacement = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def _normalize_letter_digits(text: str) -> Iterator[_Edit]:
    """Replace the letters O, o, I and l inside a number with the digits they resemble."""
    for match in _DIGITS_AND_LETTERS.finditer(text) if _has_digits(text) else ():
        yield *match.span(), match[0].translate(_LETTER_DIGITS)


def _collapse_spaced_chars(text: str) -> Iterator[_Edit]:
    """An address written one character at a time, as in "j o @ e x a m p l e . o r g", loses its spaces."""
    for match in _SPACED_OUT.finditer(text) if " @ " in text else ():
        if "@" in match[0]:
            yield from (
                (pos, pos + 1, "") for pos in range(match.start() + 1, match.end(), 2)
            )


def _normalize_spelled_digits(text: str) -> Iterator[_Edit]:
    """Convert spelled-out digits to numerals, e.g. "plus four double four" to "+444"."""
    matches = list(_SPELLED_DIGIT.finditer(text))
    starts = {match.start() for match in matches}
    cursor = -1
    for match in matches:
        start, end = match.span()
        separator_widths = (
            len(sep) for sep in (" ", "-", ", ") if text.startswith(sep, end)
        )
        gap = next((width for width in separator_widths if end + width in starts), 0)
        if match[0].lower() in _AMBIGUOUS_DIGIT_NAMES and not gap and cursor != start:
            continue
        if match[2]:
            cursor = end + gap
            yield start, cursor, _WORD_TO_DIGIT.get(
                match[2].lower(), match[2]
            ) * _REPEAT_COUNTS.get((match[1] or "").lower(), 1)
        else:
            cursor = end + text.startswith(" ", end)
            yield start, cursor, "+"


def _normalize_bracketed_symbols(text: str) -> Iterator[_Edit]:
    """Replace forms like "[at]", "(dot)", "{@}" and "_at_" with their symbol, consuming a space on either side."""
    cursor = 0
    for match in _BRACKETED.finditer(text):
        start = match.start() - text.endswith(" ", cursor, match.start())
        cursor = match.end() + text.startswith(" ", match.end())
        yield start, cursor, "@" if match.lastindex else "."


def _normalize_spelled_at(text: str) -> Iterator[_Edit]:
    """Replace a bare "at" with "@" when the context suggests an email address.

    The word is common in prose, as in "look at example.com" and "look at this point in time". It is replaced only
    before a likely domain, and only if that domain is also obfuscated, the "at" is emphasized, or it follows a
    local part such as "j.doe" or "jo7".
    """
    for match in _BARE_AT.finditer(text):
        word = match[1]
        domain = match[2].lower()
        start = match.start()
        is_emphasized = (
            word.lower() != "at"
            or word == "AT"
            and not text[start - 1 : start].isupper()
        )
        is_obfuscated = re.search(_BARE_DOT, domain)
        if _is_likely_domain(domain) and (
            is_obfuscated or is_emphasized or _MAILBOX.match(text, 0, start)
        ):
            yield *match.span(), "@"


def _is_likely_domain(domain: str) -> bool:
    """Check for a plausible domain. Unlike "dot", " . " and "point" are common in prose, so they need a known TLD."""
    first_label, *other_labels = _DOMAIN_DOT.split(domain)
    if first_label in _DETERMINERS:
        return False
    if re.search(_BARE_DOT, domain) and " dot " not in domain:
        return not _TOP_LEVEL_DOMAINS.isdisjoint(other_labels)
    return any(len(label) > 1 and label.isalpha() for label in other_labels)


def _normalize_spaced_symbols(text: str) -> Iterator[_Edit]:
    """Replace " dot ", "-dot-" and " @ " between words with the symbol, and likewise " . " unless a sentence follows."""
    for match in _SPACED.finditer(text) if "@" in text or _has_digits(text) else ():
        yield *match.span(), match[1] or "."


_TRANSDUCERS = (
    _decode_escapes,
    _normalize_homoglyphs,
    _normalize_letter_digits,
    _collapse_spaced_chars,
    _normalize_spelled_digits,
    _normalize_bracketed_symbols,
    _normalize_spelled_at,
    _normalize_spaced_symbols,
)


def _match_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    has_digits = _has_digits(text)
    for pii_type, pattern in _PATTERNS.items():
        if "@" in text if pii_type == "email" else has_digits:
            yield from (
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if _VALIDATORS[pii_type](match[0])
            )


def _has_digits(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": bool,
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
}
