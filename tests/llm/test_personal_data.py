"""Test PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    detect_spans,
)
from tests.builders import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, with_conflicting_columns

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a.@+- (10é",
    "255.",
    "256.",
    "1.2.3.4",
    "@b.co",
    "x@y",
    "12345678",
    CARD_NUMBER,
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in detect_spans(text) if span.base
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("to BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        ("to GB83 WEST 1234 5698 7654 32.", []),
        ("amex 3782 822463 10005", [("card", "3782 822463 10005")]),
        ("amex 3782 822463 10006", []),
        ("item 3782 822463 10005", []),
        ("call (212) 555-0142", [("phone", "(212) 555-0142")]),
        ("call +1 (212) 555-0142", [("phone", "+1 (212) 555-0142")]),
        ("part 212-555-0142", []),
        ("078-05-1120", [("national_id", "078-05-1120")]),
        ("order 078-05-1120", []),
        ("ssn 000-05-1120", []),
        ("12345678Z or 12345678A", [("national_id", "12345678Z")]),
        ("2 55 08 14 168 025 38", [("national_id", "2 55 08 14 168 025 38")]),
        ("routing 123456780", [("routing_number", "123456780")]),
        ("imei 490154203237518", [("device", "490154203237518")]),
        ("at 2001:db8::7, 12:30:45, a::b", [("ip", "2001:db8::7")]),
    ],
)
def test_validates_additional_spans_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_spans(text)
    ] == expected


def test_context_adjusts_base_span_score_without_dropping_span():
    scores = [
        detect_spans(f"{word} 10.2.3.4")[0].score
        for word in ("version", "plain", "server")
    ]
    assert scores == [0.25, 0.6, 0.95]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "1 ", "a@", "+1 ", "0:", "x@y.z ", "AB12 "]
)
def test_detection_runs_in_linear_time_on_repetitive_input(piece):
    start_time = time.process_time()
    detect_spans(piece * 100_000 + "@1")
    assert time.process_time() - start_time < 10


def test_query_returns_span_counts_digest_and_list(spark, tmp_path):
    text = f"🙂 +49 30 1234567, {CARD_NUMBER}; a@box.invalid 2001:db8::7 10.0.0.1"
    make_docs_df(spark, [text, *EDGE_CASE_TEXTS]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "email:39:52,ip:65:73,card:18:37,phone:2:16"
    assert rows_of(
        queries.personal_data_spans(spark, str(tmp_path)).drop("top_score")
    ) == [
        (
            0,
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans.replace("ip:", "ip:53:64,ip:"),
        ),
        *(
            (i + 1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
            for i in range(len(EDGE_CASE_TEXTS))
        ),
    ]


def test_redaction_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    texts = ["mail 10.0.0.1@example.org now"] * 2 + [None]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts, [1, 1, None]), "spans"
    )
    assert rows_of(redact_personal_data(docs_df), "doc_id", "text") == [
        (None, ""),
        (1, "mail <EMAIL> now"),
        (1, "mail <EMAIL> now"),
    ]
    assert sorted(len(row.spans) for row in find_personal_data(docs_df).collect()) == [
        0,
        2,
        2,
    ]
    assert find_personal_data(make_docs_df(spark, [])).collect() == []
