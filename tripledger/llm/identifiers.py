"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is discarded without retrying a shorter span. All searches run in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Cheap prefilter: a text that does not match this pattern cannot contain an identifier.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Identifier(NamedTuple):
    """A detected identifier, with its span in code points and its normalised value."""

    kind: str
    start: int
    end: int
    value: str


def _find_emails(text: str) -> Iterator[Identifier]:
    """Match the domain, then scan back for the local part. Matching that first is quadratic."""
    scan_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            yield Identifier(
                "email", start, match.end(), text[start : match.end()].lower()
            )
        scan_start = match.end() if start < match.start() else match.start()


def _normalise_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(match: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 14 <= len(digits) <= 19:
        return None
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    passes_luhn = sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    return digits if passes_luhn else None


def _normalise_phone(match: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return digits if 10 <= len(digits) <= 15 else None


def _numbers(
    kind: str, pattern: re.Pattern, normalise: Callable[[str], str | None], text: str
) -> Iterator[Identifier]:
    for match in pattern.finditer(text):
        if value := normalise(match[0]):
            yield Identifier(kind, *match.span(), value)


def find_identifiers(text: str) -> list[Identifier]:
    """Return all identifiers in a text, grouped by kind. Spans of different kinds may overlap."""
    return [
        *_find_emails(text),
        *_numbers("ip", _IP_PATTERN, _normalise_ip, text),
        *_numbers("card", _CARD_PATTERN, _normalise_card, text),
        *_numbers("phone", _PHONE_PATTERN, _normalise_phone, text),
    ]
