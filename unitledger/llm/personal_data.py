"""Detect and mask personal data (PII) in text by anchor expansion.

A single Aho-Corasick pass over a text finds all anchors: at-signs, digits, URL schemes and keywords such as
"IBAN". Each anchor triggers its registered parsers. A parser inspects only the characters around the
anchor, determines the span boundaries, and validates the match. Text without anchors needs no further work.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from ipaddress import IPv6Address
from string import ascii_letters, digits, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import map_texts
from unitledger.llm.corpus import sanitize_text

# Kinds detectable by format alone. All others need a context keyword or involve non-ASCII characters.
BASE_KINDS = ("email", "ip", "card", "phone")

# A parser takes the text, the start and end of its anchor, and the end of its own previous match (``floor``).
# It returns (start, end, is_valid), or None if there is no match.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_UNICODE_DOMAIN_PATTERN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++", re.IGNORECASE
)
_HEX_GROUPS_PATTERN = re.compile(r"[0-9A-Fa-f]*+(?:::?[0-9A-Fa-f]++)++")
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]{1,20}){1,3}\Z"
)
_STREET_PREFIX_MAX_CHARS = 72
_KEYWORD_SUFFIX_PATTERN = r"(?i:[ _]?(?:number|no\.?|nr\.?|id))?[ :=#]{1,4}"


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in digits]


def _has_valid_octets(value: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in value.split(".")
    )


def _is_valid_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _find_run_start(
    text: str, end: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    start = end
    while start > floor and predicate(text[start - 1]):
        start -= 1
    return start


def _make_number_parser(pattern: str, validator: Callable[[str], bool]) -> Parser:
    """Build a parser for a number that starts at its anchor. Anchors in the middle of a digit run are ignored."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        if start and text[start] in digits and text[start - 1] in digits:
            return None
        match = regex.match(text, start)
        return match and (start, match.end(), validator(match[0]))

    return parse


def _make_keyword_parser(
    pattern: str, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the value (group 1 of ``pattern``) after a keyword. Keywords starting mid-word are ignored."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        if start and text[start].isalpha() and text[start - 1].isalpha():
            return None
        match = regex.match(text, end)
        return match and (*match.span(1), validator(match[1]))

    return parse


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARS.__contains__)
    domain = _DOMAIN_PATTERN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def _parse_international_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    span_start = _find_run_start(
        text, start, floor, lambda char: char in _LOCAL_PART_CHARS or char.isalpha()
    )
    domain = _UNICODE_DOMAIN_PATTERN.match(text, end)
    return (
        (span_start, domain.end(), not text[span_start : domain.end()].isascii())
        if domain and span_start < start
        else None
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_part_end = start - text.endswith(" ", floor, start)
    span_start = _find_run_start(
        text, local_part_end, floor, _LOCAL_PART_CHARS.__contains__
    )
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(text, end)
    return (
        (span_start, domain.end(), True)
        if domain and span_start < local_part_end
        else None
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_run_start(text, start, floor, hexdigits.__contains__)
    match = _HEX_GROUPS_PATTERN.match(text, span_start)
    if not match:
        return None
    try:
        IPv6Address(match[0])
    except ValueError:
        return span_start, match.end(), False
    adjacent_chars = (
        text[max(span_start - 1, 0) : span_start] + text[match.end() : match.end() + 1]
    )
    return (
        span_start,
        match.end(),
        start - span_start == 4 and not any(map(str.isalnum, adjacent_chars)),
    )


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    if text[end : end + 1].isalnum():
        return None
    match = _STREET_PREFIX_PATTERN.search(
        text, max(floor, start - _STREET_PREFIX_MAX_CHARS), start
    )
    return match and (match.start(), end, True)


# Maps each kind to its lower-case anchors and parser. Entry order determines the order of the output spans.
KINDS: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (
        tuple(digits),
        _make_number_parser(r"[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    ),
    "card": (
        tuple(digits),
        _make_number_parser(r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    ),
    "phone": (
        ("+",),
        _make_number_parser(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    "international_email": (("@",), _parse_international_email),
    "spelled_email": (("[at]", "(at)"), _parse_obfuscated_email),
    "ipv6": ((":",), _parse_ipv6),
    "street_address": (
        (" street", " avenue", " road", " lane", " drive", " boulevard"),
        _parse_street_address,
    ),
    "local_phone": (
        ("tel", "telephone", "phone", "mobile", "fax", "sms", "callto"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN + r"(\(?[0-9][ ().0-9-]{5,24}[0-9])",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    "url_login": (("://",), _make_keyword_parser(r"([^\s/:@]++:[^\s/@]++)@")),
    "iban": (
        ("iban",),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
            _is_valid_iban,
        ),
    ),
    "social_security": (
        ("ssn", "social security"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN
            + r"((?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4})\b"
        ),
    ),
    "account": (
        ("account", "acct", "passport"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN + r"([A-Z]{0,3}[0-9](?:-?[0-9]){5,19})\b"
        ),
    ),
    "secret": (
        ("token", "secret", "password", "passwd", "api_key", "api key", "apikey"),
        _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([\w+/=!$%&*-]{8,})""",
            lambda value: not value.isalpha(),
        ),
    ),
}


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and candidate kinds."""
    kinds_by_anchor = defaultdict(list)
    for kind, (anchors, _) in KINDS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans in a text. Matches that fail validation are skipped entirely, not rescanned."""
    match_ends = defaultdict(int)
    spans_by_kind = defaultdict(list)
    # The dotted capital I is the only letter that gets longer when lower-cased, which would shift later offsets.
    for last_index, (length, kinds) in automaton.iter(text.replace("İ", "I").lower()):
        start = last_index + 1 - length
        for kind in kinds:
            if start >= match_ends[kind] and (
                parsed := KINDS[kind][1](text, start, last_index + 1, match_ends[kind])
            ):
                span_start, match_ends[kind], is_valid = parsed
                if is_valid:
                    spans_by_kind[kind].append((kind, span_start, match_ends[kind]))
    return [
        span for kind in KINDS if kind in spans_by_kind for span in spans_by_kind[kind]
    ]


def build_masking_edits(
    spans: list[tuple[str, int, int]],
) -> list[tuple[int, int, str]]:
    """Return (start, end, replacement) edits that replace each span with ``<kind>``, merging overlapping spans."""
    edits = []
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if edits and start < edits[-1][1]:
            prev_start, prev_end, mask = edits.pop()
            edits.append((prev_start, max(prev_end, end), mask))
        else:
            edits.append((start, end, f"<{kind}>"))
    return edits


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``, an array of (kind, start, end), ordered by kind as in ``KINDS`` and then by start.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of the same kind never overlap;
    spans of different kinds may. A null or empty text has no spans. Every row, including duplicates, is scanned
    independently and in full, in time linear in its length. Empty input gives no rows. No shuffle is needed.
    """
    spans = _map_spans(
        text_col,
        lambda _, spans: spans,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("spans", spans)


def with_masking_edits(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``edits``, the result of ``build_masking_edits`` for the spans detected by ``with_personal_data``."""
    edit_schema = "struct<start: int, end: int, replacement: string>"
    return docs.withColumn(
        "edits",
        _map_spans(
            text_col,
            lambda _, spans: build_masking_edits(spans),
            f"array<{edit_schema}>",
        ),
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span detected by ``with_personal_data`` with ``<kind>``. A null text stays null."""
    return docs.withColumn(
        text_col,
        F.when(F.col(text_col).isNotNull(), _map_spans(text_col, _mask_text, "string")),
    )


def _mask_text(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for start, end, mask in build_masking_edits(spans):
        parts += [text[cursor:start], mask]
        cursor = end
    return "".join([*parts, text[cursor:]])


def _map_spans(
    text_col: str, transform: Callable[[str, list], object], return_type: str
) -> Column:
    automaton = build_anchor_automaton()

    def process_batch(texts: pa.Array) -> list:
        return [
            transform(text, find_spans(text, automaton)) for text in texts.to_pylist()
        ]

    return map_texts(sanitize_text(text_col), process_batch, return_type)
