"""Regex-based PII detection: email addresses, IP addresses, card numbers and international phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped without a retry.
All searches run in linear time, even on very long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return end-exclusive (kind, start, end) spans in code points, ordered by ``PATTERN_KINDS``, then by start."""
    spans = list(_find_email_spans(text))
    if first_digit := _DIGIT_PATTERN.search(text):
        start = max(first_digit.start() - 1, 0)
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text, start)
                if is_valid(match[0])
            ]
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part without overlapping the previous address."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(found)) <= 15
