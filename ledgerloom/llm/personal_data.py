"""PII detection and redaction using pattern matching, checksum validation and context scoring."""

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import checksums
from ledgerloom.llm.texts import sanitize_text, with_arrow_columns

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35

# Context words that make a nearby number less likely to be PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy fake version build release isbn sku order invoice tracking".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_DIGIT_OR_AT = re.compile("[0-9@]")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


SPAN_SCHEMA = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Recognizer:
    """Detects one format of one kind of PII.

    Candidates from ``propose`` that pass ``confirm`` start at ``score``. The score increases by
    ``CONTEXT_WEIGHT`` if one of the space-separated ``cues`` appears nearby, and decreases by the
    same amount near a negative context word. Spans from a ``base`` recognizer are reported
    regardless of score.
    """

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    cues: str
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield validated spans with their context-adjusted scores."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                left_context = text[max(0, start - CONTEXT_CHARS) : start]
                context_words = set(
                    _WORD.findall(
                        f"{left_context} {text[end : end + CONTEXT_CHARS]}".lower()
                    )
                )
                context_sign = context_words.isdisjoint(
                    NEGATIVE_CONTEXT_WORDS
                ) - context_words.isdisjoint(self.cues.split())
                score = round(
                    min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_sign)), 6
                )
                yield Span(self.kind, start, end, score, self.base)


def regex_finder(pattern: str) -> CandidateFinder:
    """Return a finder that yields the spans of the leftmost non-overlapping regex matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _standalone_regex_finder(pattern: str) -> CandidateFinder:
    return regex_finder(rf"(?<![\w+])(?<![0-9][ .-])(?:{pattern})(?!\w|[.-][0-9])")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address spans. Anchoring on the @ keeps matching linear on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


_find_iban_candidates = regex_finder(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming trailing words that only resemble IBAN groups."""
    for start, end in _find_iban_candidates(text):
        while not checksums.is_iban(text[start:end]) and " " in text[start:end]:
            end = text.rindex(" ", start, end)
        yield start, end


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable:
    def is_valid(text: str) -> bool:
        digits = checksums.extract_digits(text)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return is_valid


_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax telefon handy téléphone teléfono móvil"
)
_IP_CONTEXT_WORDS = "ip address host client server login adresse dirección"

RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        bool,
        0.85,
        "email mail contact courriel correo",
        base=True,
    ),
    Recognizer(
        "ip",
        regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        checksums.is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _make_digit_validator(16, 19, checksums.passes_luhn),
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_validator(8, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        checksums.is_iban,
        0.85,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ip",
        regex_finder(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        checksums.is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _standalone_regex_finder(r"[34](?:[ -]?[0-9]){12,14}+(?! [0-9])"),
        _make_digit_validator(13, 15, checksums.passes_luhn),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _standalone_regex_finder(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9](?:[ .-]?[0-9])++"
        ),
        _make_digit_validator(9, 12),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_id",
        _standalone_regex_finder("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        checksums.is_social_security_number,
        0.5,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "national_id",
        _standalone_regex_finder("[12](?: ?[0-9]){14}"),
        checksums.is_french_insurance_number,
        0.5,
        "nir insee sécurité sociale",
    ),
    Recognizer(
        "national_id",
        _standalone_regex_finder("[0-9]{8}-?[A-Z]"),
        checksums.is_spanish_identity_number,
        0.5,
        "dni nif identidad",
    ),
    Recognizer(
        "routing_number",
        _standalone_regex_finder("[0-9]{9}"),
        checksums.is_routing_number,
        0.2,
        "routing aba rtn",
    ),
    Recognizer(
        "device",
        _standalone_regex_finder("[0-9]{15}"),
        checksums.passes_luhn,
        0.2,
        "imei",
    ),
)


def detect_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, threshold: float = 0.5
) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in recognizer order) and then by start.

    Base spans are always kept, even if different kinds overlap. Other spans must score at least
    ``threshold`` and are dropped if they overlap a span from an earlier recognizer. Every kind of
    PII contains a digit or an @, so texts with neither are skipped.
    """
    detected: list[Span] = []
    if not _DIGIT_OR_AT.search(text):
        return detected
    for recognizer in recognizers:
        spans = [
            span
            for span in recognizer.spans(text)
            if span.base or span.score >= threshold
        ]
        detected += (
            _drop_overlapping_spans(detected, spans)
            if spans and not recognizer.base
            else spans
        )
    kinds = [recognizer.kind for recognizer in recognizers]
    return sorted(detected, key=lambda span: (kinds.index(span.kind), span.start))


def _drop_overlapping_spans(accepted: list[Span], candidates: list[Span]) -> list[Span]:
    intervals = sorted((span.start, span.end) for span in accepted)
    prefix_max_end = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span
        for span in candidates
        if prefix_max_end[bisect_left(intervals, (span.end,))] <= span.start
    ]


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` array with the result of ``detect_spans``, empty for null or empty text.

    Rows are processed independently, in time linear in the text length and without a shuffle. An
    existing ``spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> Iterator[tuple]:
        return (
            (detect_spans(text, recognizers, threshold),) for text in texts.to_pylist()
        )

    return with_arrow_columns(
        docs, detect_batch, pa.struct({"spans": pa.list_(SPAN_SCHEMA)}), sanitize_text()
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            parts, cursor = [], 0
            for span in sorted(
                detect_spans(text, recognizers, threshold), key=lambda s: s.start
            ):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
                cursor = max(cursor, span.end)
            yield ("".join(parts) + text[cursor:],)

    return with_arrow_columns(
        docs, redact_batch, pa.struct({"text": pa.string()}), sanitize_text()
    )
