"""Detect and redact personal data (PII) using anchor-based matching.

A single Aho-Corasick pass finds anchors: at-signs, URL schemes, digits and keywords such as "IBAN".
A small parser then expands each anchor to the boundaries of the candidate match and validates it.
Ordinary text has few anchors, so it is scanned at the automaton's speed, and no parser rescans
text that it has already consumed.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.llm.arrays import apply_text_udf

# Base kinds are identified by format alone; the others need a context keyword or extra checks.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "address", "contact", "secret")

Span = tuple[int, int, str]
# A parser takes the text, the anchor's start and end offsets (`at`, `after`), and the offset it
# has already consumed up to (`floor`). It returns the new consumed offset and the spans it found.
Parser = Callable[[str, int, int, int], tuple[int, list[Span]]]

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)
_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# Patterns that the parsers match forward from their start position.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)++"
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_IN_RUN = re.compile(
    r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9])"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LABEL = r"(?i: ?(?:number|num|no|nr|id)\b\.?)?(?: is)?[ :=#]{0,4}"
_IBAN = re.compile(
    _LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT_NUMBER = re.compile(_LABEL + r"\b([A-Z]{0,3}[0-9](?:[ -]?[0-9]){6,19})\b")
_LOCAL_PHONE = re.compile(r" ?([(0-9][ ().0-9-]{5,18}[0-9])\b")
_URL_CREDENTIALS = re.compile(r"([^\s/@:]{1,128}:[^\s/@]{1,256})@")
_ASSIGNED_VALUE = re.compile(r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]{8,}+)""")
_BEARER_TOKEN = re.compile(r"([A-Za-z0-9._~+/=-]{20,}+)")
_STREET_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}$")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}\b)++")
_MAC_ADDRESS = re.compile(r"..(?::..){5}")
_KEY_BODY = re.compile(r"[A-Za-z0-9_-]{16,}+")
_PRIVATE_KEY = re.compile(
    r"([A-Z ]{0,12}PRIVATE KEY-----)[A-Za-z0-9+/=\s]++-----END \1"
)

# Access key prefixes of widely used services.
_KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_PHONE_KEYWORDS = ("tel:", "phone:", "fax:", "sms:", "callto:")
_ACCOUNT_KEYWORDS = ("account", "acct", "passport", "ssn", "social security", "tax id")
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "api key",
    "apikey",
)
_STREET_SUFFIXES = (" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace a ``spans`` array column of PII matches, keeping all rows and duplicates.

    Each span has a ``kind``, and a ``start`` and exclusive ``end`` in code points of ``text``.
    Spans are sorted by start, then by ``KINDS`` order, and spans of different kinds can overlap.
    Null or empty text has no spans. Long text is scanned in full.

    Base kinds use leftmost, non-overlapping matching within each kind, and a candidate that fails
    validation is discarded entirely: an ``ip`` needs octets up to 255, a ``card`` needs 12 to 19
    digits that pass the Luhn check, and a ``phone`` needs a plus sign and 9 to 15 digits.

    The other kinds are ``account`` (bank and identity numbers), ``address`` (street, IPv6 and MAC
    addresses), ``contact`` (obfuscated emails, phone numbers after a keyword) and ``secret``.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [_scan(text or "", automaton) for text in texts.to_pylist()], _SPANS_TYPE
        )

    schema = "array<struct<start: long, end: long, kind: string>>"
    return docs.withColumn("spans", apply_text_udf(find_spans, schema, col("text")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        redacted = (
            text and "".join(_iter_redacted_parts(text, _scan(text, automaton)))
            for text in texts.tolist()
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", apply_text_udf(redact_batch, "string", col("text")))


def _scan(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    spans, consumed_offsets = set(), {}
    for last_index, (length, parser) in automaton.iter(text):
        start = last_index + 1 - length
        floor = consumed_offsets.get(parser, 0)
        if start >= floor:
            consumed_offsets[parser], new_spans = parser(
                text, start, last_index + 1, floor
            )
            spans.update(new_spans)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _iter_redacted_parts(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = 0
    for start, end, kind in spans:
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]


def _build_automaton() -> ahocorasick.Automaton:
    def case_variants(*keywords: str) -> set[str]:
        return {
            convert(keyword)
            for keyword in keywords
            for convert in (str, str.upper, str.title, str.capitalize)
        }

    anchors_by_parser: dict[Parser, set[str]] = {
        _parse_email: {"@"},
        _parse_ipv4: {f"{digit}." for digit in _DIGITS},
        _parse_card: set(_DIGITS),
        _parse_phone: {"+"},
        _parse_obfuscated_email: case_variants("[at]", "(at)"),
        _parse_street_address: set(_STREET_SUFFIXES),
        _parse_network_address: {f"{digit}:" for digit in string.hexdigits},
        partial(_parse_prefixed_secret, _KEY_BODY): set(_KEY_PREFIXES),
        partial(_parse_prefixed_secret, _PRIVATE_KEY): {"-----BEGIN "},
        partial(
            _parse_keyword_value, "contact", _LOCAL_PHONE, _has_phone_length
        ): case_variants(*_PHONE_KEYWORDS),
        partial(_parse_keyword_value, "account", _IBAN, _passes_mod_97): case_variants(
            "iban"
        ),
        partial(_parse_keyword_value, "account", _ACCOUNT_NUMBER, bool): case_variants(
            *_ACCOUNT_KEYWORDS
        ),
        partial(_parse_keyword_value, "secret", _URL_CREDENTIALS, bool): {"://"},
        partial(
            _parse_keyword_value, "secret", _ASSIGNED_VALUE, _extract_digits
        ): case_variants(*_SECRET_KEYWORDS),
        partial(_parse_keyword_value, "secret", _BEARER_TOKEN, _extract_digits): {
            "Bearer "
        },
    }
    automaton = ahocorasick.Automaton()
    for parser, anchors in anchors_by_parser.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parser))
    automaton.make_automaton()
    return automaton


def _parse_email(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    start = _find_run_start(text, at, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, after)
    if start == at or not domain:
        return floor, []
    return domain.end(), [(start, domain.end(), "email")]


def _parse_obfuscated_email(
    text: str, at: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    at -= text.endswith(" ", floor, at)
    start = _find_run_start(text, at, floor, _EMAIL_LOCAL_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, after)
    if start == at or not domain:
        return floor, []
    return domain.end(), [(start, domain.end(), "contact")]


def _parse_ipv4(text: str, at: int, _after: int, floor: int) -> tuple[int, list[Span]]:
    match = _DOTTED_QUAD.match(text, _find_run_start(text, at, floor, _DIGITS))
    if not match:
        return floor, []
    is_valid = all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )
    return match.end(), [(*match.span(), "ip")] if is_valid else []


def _parse_card(text: str, at: int, _after: int, floor: int) -> tuple[int, list[Span]]:
    digit_run = _DIGIT_RUN.match(text, at)
    if not digit_run:
        return floor, []
    if _is_card(digit_run[0]):
        return digit_run.end(), [(*digit_run.span(), "card")]
    # A card number adjacent to another number matches as one digit run, so search inside the run.
    candidates = _CARD_IN_RUN.finditer(text, *digit_run.span())
    return digit_run.end(), [
        (*match.span(), "account") for match in candidates if _is_card(match[0])
    ]


def _parse_phone(text: str, at: int, _after: int, floor: int) -> tuple[int, list[Span]]:
    match = _PHONE.match(text, at)
    if not match:
        return floor, []
    return match.end(), (
        [(*match.span(), "phone")] if _has_phone_length(match[0]) else []
    )


def _parse_street_address(
    text: str, at: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    match = _STREET_ADDRESS_PREFIX.search(text, max(floor, at - 80), at)
    if not match or text[after : after + 1].isalpha():
        return floor, []
    return after, [(match.start(), after, "address")]


def _parse_network_address(
    text: str, at: int, _after: int, floor: int
) -> tuple[int, list[Span]]:
    match = _HEX_GROUPS.match(text, _find_run_start(text, at, floor, _ALPHANUMERIC))
    if not match:
        return floor, []
    is_valid = _MAC_ADDRESS.fullmatch(match[0]) or _is_ipv6(match[0])
    return match.end(), [(*match.span(), "address")] if is_valid else []


def _parse_prefixed_secret(
    form: re.Pattern, text: str, at: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    """Parse a secret whose prefix is the anchor. The anchor must be at the start of a word."""
    match = text[at - 1 : at] not in _ALPHANUMERIC and form.match(text, after)
    if not match:
        return floor, []
    return match.end(), [(at, match.end(), "secret")]


def _parse_keyword_value(
    kind: str,
    form: re.Pattern,
    is_valid: Callable,
    text: str,
    _at: int,
    after: int,
    floor: int,
) -> tuple[int, list[Span]]:
    """Parse and validate the value that follows a keyword."""
    match = form.match(text, after)
    if not match:
        return floor, []
    return match.end(), [(*match.span(1), kind)] if is_valid(match[1]) else []


def _find_run_start(text: str, end: int, floor: int, allowed_chars: frozenset) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _has_phone_length(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ipv6(value: str) -> bool:
    """Check for a valid, non-reserved IPv6 address. Most false positives are in reserved ranges."""
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    numbers = (str(int(character, 36)) for character in compact[4:] + compact[:4])
    return int("".join(numbers)) % 97 == 1
