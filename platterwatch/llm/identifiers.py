"""Detect and mask structured PII: e-mail and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range of code points in a text, and its replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and validator for each kind. The patterns avoid rescanning long runs, which would take
# quadratic time: the email one consumes runs without an @, and the IP one never starts mid-number.
_IDENTIFIER_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda v: "@" in v,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}

IDENTIFIER_KINDS = tuple(_IDENTIFIER_PATTERNS)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in _IDENTIFIER_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def mask(text: str, spans: list[Span]) -> str:
    """Replace the spans in the text. Overlapping spans are merged and use the first replacement.

    Masking can expose another identifier, such as a card number that failed validation because it
    directly followed an IP address. Those are masked as well.
    """
    while spans:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], span.replacement]
            cursor = max(cursor, span.end)
        text = "".join(parts) + text[cursor:]
        spans = find_identifiers(text)
    return text
