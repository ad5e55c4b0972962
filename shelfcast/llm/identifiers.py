"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match[0])
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


class _DetectionRule(NamedTuple):
    needs: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]


# The first two patterns have optional suffixes, so an invalid candidate is consumed in one match
# instead of being retried from each of its characters. This keeps the search linear.
_DETECTION_RULES = {
    "email": _DetectionRule(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": _DetectionRule(
        "0123456789", re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?"), _is_ip
    ),
    "card": _DetectionRule(
        "0123456789", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    "phone": _DetectionRule(
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_digits(match[0])) <= 15,
    ),
}
KINDS = tuple(_DETECTION_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return each rule's valid leftmost non-overlapping matches, ordered by kind, then start."""
    return [
        Span(kind, *match.span())
        for kind, rule in _DETECTION_RULES.items()
        if any(character in text for character in rule.needs)
        for match in rule.pattern.finditer(text)
        if rule.accepts(match)
    ]


def normalise_identifier(text: str, span: Span) -> str:
    """Return an identifier's canonical ``kind:value`` form, ignoring spacing and case."""
    raw = text[span.start : span.end]
    return (
        f"{span.kind}:{_digits(raw) if span.kind in ('card', 'phone') else raw.lower()}"
    )
