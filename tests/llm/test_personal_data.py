"""All addresses, numbers and credentials in these tests are synthetic."""

import re
from hashlib import sha256
from time import process_time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_duckdb_connection,
    documents,
    edge_case_texts,
    with_clashing_columns,
)
from unitledger.llm import queries
from unitledger.llm.personal_data import (
    BASE_KINDS,
    build_anchor_automaton,
    find_spans,
    mask_personal_data,
    with_personal_data,
)

AUTOMATON = build_anchor_automaton()


def find_spans_by_regex(text: str) -> list[tuple[str, int, int]]:
    """Find spans of the base PII kinds with one full-text regex scan per kind."""

    def extract_digits(value):
        return [int(char) for char in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(
                d if n % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
                for n, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


FRAGMENTS = [
    *"@.+- ()aZ_é0159İ٣\n",
    "a@b.c",
    "255.",
    "256.",
    "007.",
    "4111 1111 ",
    "4111111111111111",
    "+1 555",
    "..",
    "--",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in find_spans(text, AUTOMATON) if span[0] in BASE_KINDS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("to josé@bücher.example.", "international_email", "josé@bücher.example"),
        (
            "ask jo.ann [at] mail [dot] example now",
            "spelled_email",
            "jo.ann [at] mail [dot] example",
        ),
        ("from 2001:db8::8a2e:7334, then", "ipv6", "2001:db8::8a2e:7334"),
        ("lives at 221B Old Mill Road, near", "street_address", "221B Old Mill Road"),
        ("Tel: (030) 555-0142.", "local_phone", "(030) 555-0142"),
        ("ftp://anna:hunter22@files/x", "url_login", "anna:hunter22"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 EUR",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("Social Security number 123-45-6789", "social_security", "123-45-6789"),
        ("account no. 0012-345678", "account", "0012-345678"),
        ('MY_TOKEN = "00ff00ff00ff"', "secret", "00ff00ff00ff"),
    ],
)
def test_detects_extended_kinds_from_context_and_format(text, kind, value):
    assert [
        (name, text[start:end]) for name, start, end in find_spans(text, AUTOMATON)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "version 4.0, at 12:30:45 on 2024-05-01, see std::cafe and https://example.org:80/a",
        "IBAN DE00 3704 0044 0532 0130 00, SSN 000-12-3456, 4111 1111 1111 1112, 1.2.3.256.1",
        "a token of thanks; password: required; the hotel 12345678; 3 cars on the road; @home",
    ],
)
def test_no_false_positives_on_pii_lookalikes(text):
    assert find_spans(text, AUTOMATON) == []


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "1 ", "a@", "@", "+1 ", "f:", "://a", "token=", " road", "a(at)", "a"],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = process_time()
    find_spans(unit * 50_000 + "@", AUTOMATON)
    assert process_time() - start_time < 5


def test_query_matches_regex_scan(spark, sample_dir):
    texts = dict(
        create_duckdb_connection(sample_dir, "documents")
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    rows = queries.personal_data(spark, sample_dir).collect()

    assert len(rows) == len(texts) and all(
        sum(row[f"n_{kind}"] for row in rows) for kind in BASE_KINDS
    )
    for row in rows:
        spans = find_spans_by_regex(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_masking_merges_overlapping_spans_and_handles_edge_cases(spark):
    texts = [*edge_case_texts(), *["😀 a@b.cd and éva@1.2.3.4, +1 (555) 555-0100"] * 2]
    docs_df = with_clashing_columns(documents(spark, texts))

    masked = [row.text for row in mask_personal_data(docs_df).collect()]
    assert masked == [
        *edge_case_texts(),
        *["😀 <email> and <international_email>, <phone>"] * 2,
    ]
    assert with_personal_data(docs_df.limit(0)).collect() == []
