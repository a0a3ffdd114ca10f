"""Detect secrets and direct identifiers (email addresses, IP addresses, card numbers and phone numbers) in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Matches every text that contains an identifier or secret.
PREFILTER_PATTERN = "[0-9@=:_]|-----|AKIA|eyJ"

# To keep the search linear, the first two patterns consume a prefix even when the rest does not match, instead of
# retrying from each of its characters. These matches have no group 1 and are discarded.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_UNSPACED = re.compile(r"[0-9-]+")

# In each pattern, the last matched capture group is the secret.
_SECRETS = [
    # A quoted value, or a long unquoted value containing a digit, assigned to a name such as `api_key` or `password`.
    re.compile(
        r"(?i:(?:access|api|private|secret)[_-]?key|credentials?|passw(?:or)?d|secret|token)[\"']?[ \t]*+[=:][ \t]*+"
        r"""(?:["']([^\s"']{6,}+)["']|(?=[\w+/.=-]{0,200}?[0-9])([\w+/.=-]{12,}+))"""
    ),
    # Known formats: AWS access key IDs, GitHub tokens and JSON Web Tokens.
    re.compile(
        r"(?<![\w-])(AKIA[0-9A-Z]{16}\b|gh[oprsu]_[0-9A-Za-z]{36,}+|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++)"
    ),
    # The body of a PEM private key.
    re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([\s0-9A-Za-z+/=]++)-----END"),
]


class Span(NamedTuple):
    """A text span with zero-based code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return match[1] is not None and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each identifier kind to (required substring, pattern, validator).
_DETECTORS = {
    "email": ("@", _EMAIL, _is_email),
    "ip": (".", _IP, _is_ip),
    "card": ("", _CARD, _is_card),
    "phone": ("+", _PHONE, _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the valid leftmost non-overlapping matches of each kind in turn. Invalid matches are not retried."""
    for kind, (required_substring, pattern, is_valid) in _DETECTORS.items():
        if required_substring in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            )


def find_concatenated_numbers(text: str) -> Iterator[Span]:
    """Yield 'number' spans for phone and card numbers that fail validation only because of an adjacent number."""
    for match in _PHONE.finditer(text):
        if len(_extract_digits(match)) > 15 and not _is_card(match):
            yield Span("number", *match.span())
    for match in _CARD.finditer(text):
        if " " in match[0] and not _is_card(match):
            parts = _UNSPACED.finditer(text, *match.span())
            yield from (
                Span("number", *part.span()) for part in parts if _is_card(part)
            )


def find_secrets(text: str) -> list[Span]:
    """Return 'secret' spans for keys, tokens and passwords, detected by name or format."""
    matches = (match for pattern in _SECRETS for match in pattern.finditer(text))
    return sorted({Span("secret", *match.span(match.lastindex)) for match in matches})
