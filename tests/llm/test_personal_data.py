"""Tests for PII detection and redaction, against a full regex scan. All values are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from wakeline.llm.personal_data import BASE_KINDS, redact, with_personal_data
from wakeline.llm.queries import personal_data_spans, read_documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
REDACTIONS = {
    "😀 mail jo.doe@mail.example, 192.0.2.7.": "😀 mail [EMAIL], [IP].",
    "+1 (202) 555-0143 or 4111-1111-1111-1111": "[PHONE] or [CARD]",
    "4111111111111111@192.0.2.7.example ok": "[EMAIL] ok",
    "4111111111111111 4111111111111111": "[ACCOUNT] [ACCOUNT]",
    "IBAN: GB82 WEST 1234 5698 7654 32 thanks": "IBAN: [ACCOUNT] thanks",
    "SSN 000-12-3456, Account no. 12345678": "SSN [ACCOUNT], Account no. [ACCOUNT]",
    'token = "0a1b2c3d4e5f"': 'token = "[SECRET]"',
    "Bearer abcdefghij0123456789": "Bearer [SECRET]",
    "ftp://jo:hunter2@localhost/a": "ftp://[SECRET]@localhost/a",
    "jo [at] mail [dot] example, Tel: (202) 555-0143": "[CONTACT], Tel: [CONTACT]",
    "at 12 Old Mill Road, on Monday": "at [ADDRESS], on Monday",
    "from 2001:db8::7, [2001:DB8:0:0:0:0:0:1]:80": "from [ADDRESS], [[ADDRESS]]:80",
    "peer:2001:db8::7: gone, as is 00:00:5e:00:53:01.": "peer:[ADDRESS]: gone, as is [ADDRESS].",
    "sms:202-555-0143 or callto:2025550143": "sms:[CONTACT] or callto:[CONTACT]",
    f"use AKIA{'X0' * 8} or ghp_{'x0' * 18}.": "use [SECRET] or [SECRET].",
    "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY----- b": "[SECRET] b",
}
NON_PII_TEXTS = [
    "IBAN GB83 WEST 1234 5698 7654 32 has wrong check digits, as has 4111 1111 1111 1112",
    "Version 2.0.1 of 300.1.1.1 costs +12 at https://shop.example/a, the secret: patience",
    "An account of 1999 Big Roads, @home",
    "At 12:30:45 call std::add, Face::add or x[1::2] in SLOVAKIA, see -----BEGIN PUBLIC KEY-----",
]


def reference_base_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_anchor_search_matches_full_regex_scan(spark):
    rng = Random(1)
    fragments = [
        *"@@...  -+(é1",
        "a.b",
        "255",
        "0256",
        "1.1",
        "+1 202",
        "555-0143",
        "4111111111111111",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=25)) for _ in range(4_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "spans"
    )
    result = with_personal_data(docs).collect()
    assert Counter(row.text for row in result) == Counter(texts)
    assert {span.kind for row in result for span in row.spans} >= set(BASE_KINDS)
    for row in result:
        base_spans = [tuple(span) for span in row.spans if span.kind in BASE_KINDS]
        assert base_spans == reference_base_spans(row.text)


def test_redacts_pii_and_preserves_other_text(spark):
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS}
    result = redact(make_documents_df(spark, enumerate(expected)))
    assert collect_sorted(result, "doc_id", "text") == list(
        enumerate(expected.values())
    )


@pytest.mark.parametrize(
    "filler", ["a", "7", "9.", "@", "+1", "token=", "(at)", "1:", "ghp_"]
)
def test_detects_pii_after_long_run_of_anchors(spark, filler):
    text = filler * 200_000 + " , jo@mail.example"
    (row,) = with_personal_data(make_documents_df(spark, [(1, text)])).collect()
    assert tuple(row.spans[-1]) == (len(text) - 15, len(text), "email")


def test_personal_data_spans_match_reference_on_sample(spark, sample):
    joined_df = personal_data_spans(spark, sample).join(
        read_documents(spark, sample), "doc_id"
    )
    for row in joined_df.collect():
        spans = reference_base_spans(row.text)
        serialized = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in BASE_KINDS
        )
