"""Regex patterns for email addresses, IP addresses, card numbers and international phone numbers.

Each entity type is matched left to right without overlaps. Matches that fail validation are discarded
and not retried. Runtime is linear in the text length, even for very long words and numbers.
"""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The domain is optional only so that a long word without one is consumed once instead of being rescanned.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII entity's type and its end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGITS.sub("", text)


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` is 13 to 19 digits long and passes the Luhn check."""
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def fits_byte(digits: str) -> bool:
    """Return whether a digit string of any length represents a value of at most 255."""
    significant_digits = digits.lstrip("0")
    return (len(significant_digits), significant_digits) <= (3, "255")


def pattern_spans(text: str) -> list[Span]:
    """Return all validated regex matches, sorted in ``KINDS`` order and then by start offset."""
    matches = {
        "email": (
            [match for match in _EMAIL.finditer(text) if match[1]]
            if "@" in text
            else []
        ),
        "ip": [
            match
            for match in _IP.finditer(text)
            if all(map(fits_byte, match[0].split(".")))
        ],
        "card": [
            match
            for match in _CARD.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ],
        "phone": [
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ],
    }
    return [Span(kind, *match.span()) for kind in KINDS for match in matches[kind]]
