"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# A non-matching run of characters is consumed whole or never rescanned, which keeps every scan linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = extract_digits(candidate)
    luhn_terms = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone(candidate: str) -> bool:
    return 10 <= len(extract_digits(candidate)) <= 15


_NUMBER_VALIDATORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def classify_number(token: str) -> str | None:
    """Return the PII kind if the entire ``token`` is a valid IP address, card or phone number, otherwise None."""
    return next(
        (
            kind
            for kind, pattern, is_valid in _NUMBER_VALIDATORS
            if pattern.fullmatch(token) and is_valid(token)
        ),
        None,
    )


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches. Invalid ones are dropped, not trimmed."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if _DIGIT.search(text):
        for kind, pattern, is_valid in _NUMBER_VALIDATORS:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
