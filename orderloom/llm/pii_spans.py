"""Detect PII spans in a single text, using strict validation rules and loose candidate patterns.

All patterns run in time linear in the text length, for any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Every strict or candidate span contains a match of this pattern.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]|(?i: dot )|:[A-Fa-f]*:"

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_AT = r"(?:@|[\[({]at[\])}]| at (?=[\w-]{1,63} dot ))"
_LOOSE_DOMAIN = re.compile(rf"{_AT} ?[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}})+", re.I)
_LOOSE_LOCAL = re.compile(
    r"[\w.%+'-]+(?: ?[\[({]dot[\])}] ?[\w-]+| dot [\w-]+)? ?\Z", re.I
)
_NUMBER_GAP = re.compile(r"[ ./()\xa0-]{1,3}|\[\.\]")
_COLON_GROUPS = re.compile(r"(?::[0-9A-Fa-f]{0,4}){2,7}")

# Context keywords that indicate each PII kind, and keywords that indicate non-PII numbers.
CUES = {
    "email": ("mail", "email", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
OTHER_CUES = (
    "order",
    "invoice",
    "version",
    "isbn",
    "id",
    "ref",
    "serial",
    "total",
    "section",
)
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "de",
    "fr",
    "es",
    "uk",
)
_CONTEXT_CHARS = 24
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A half-open code point range [`start`, `end`). `kind` is an index into `KINDS`."""

    start: int
    kind: int
    end: int


EMAIL, IP, CARD, PHONE = range(len(KINDS))


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each PII kind that pass validation, sorted by position.

    IP addresses need four octets of at most 255, cards 12 to 19 digits that pass the Luhn check,
    and phone numbers a plus sign and 9 to 15 digits. Spans of different kinds may overlap.
    """
    spans = list(_find_strict_emails(text))
    rules = (IP, _IP, _is_ip), (CARD, _CARD, _is_card), (PHONE, _PHONE, _is_phone)
    for kind, pattern, is_valid in rules:
        spans += [
            Span(m.start(), kind, m.end())
            for m in pattern.finditer(text)
            if is_valid(m[0])
        ]
    return sorted(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans, including irregular and obfuscated formats. Spans may overlap."""
    yield from _find_loose_emails(text)
    yield from _find_digit_sequences(text)
    for match in _COLON_GROUPS.finditer(text):
        prefix = text[max(match.start() - 4, 0) : match.start()]
        first_group_length = len(prefix) - len(prefix.rstrip(string.hexdigits))
        yield Span(match.start() - first_group_length, IP, match.end())


def describe(text: str, span: Span) -> list[int]:
    """Extract small integer and boolean features from a candidate span's format and context."""
    value = text[span.start : span.end].lower()
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    sizes = list(map(len, groups)) or [0]
    words = _WORD.findall(value) or [""]
    context_words = set(_WORD.findall(before))
    return [
        *[span.kind == kind for kind in range(len(KINDS))],
        *[
            len(value),
            len(digits),
            len(groups),
            min(sizes),
            max(sizes),
            sizes[0],
            sizes[-1],
        ],
        *[
            sizes[len(sizes) // 2],
            int(digits[:1] or 0),
            len(set(digits)),
            passes_luhn(digits),
        ],
        *map(
            value.count,
            (" ", "-", ".", "/", ":", "::", "(", ")", "+", "[", "@", " at ", "dot"),
        ),
        *[_is_ip(".".join(groups)), len(words[-1]), words[-1] in TOP_LEVEL_DOMAINS],
        *map(
            _character_class,
            (value[-1:], before[-2:-1], before[-1:], after[:1], after[1:2]),
        ),
        *[_count_adjacent_digits(before[::-1]), _count_adjacent_digits(after)],
        *[
            not context_words.isdisjoint(CUES[KINDS[span.kind]]),
            not context_words.isdisjoint(OTHER_CUES),
        ],
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends with a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = "".join(_DIGITS.findall(value))
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _find_strict_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching domains and extending left, to avoid testing every word."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield Span(start, EMAIL, domain.end())


def _find_loose_emails(text: str) -> Iterator[Span]:
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL.search(
            text, max(domain.start() - 64, 0), domain.start()
        ):
            yield Span(local_part.start(), EMAIL, domain.end())


def _find_digit_sequences(text: str) -> Iterator[Span]:
    """Yield sequences of adjacent digit groups whose length fits an IP, card or phone number."""
    recent_groups: list[re.Match] = []
    for group in _DIGITS.finditer(text):
        if recent_groups and not _NUMBER_GAP.fullmatch(
            text, recent_groups[-1].end(), group.start()
        ):
            recent_groups = []
        recent_groups = [*recent_groups[-5:], group]
        n_digits = 0
        for n_groups, first_group in enumerate(reversed(recent_groups), 1):
            start = first_group.start()
            n_digits = n_digits + len(first_group[0])
            if n_digits > 19:
                break
            if (
                n_groups == 4
                and n_digits <= 12
                and text.count(".", start, group.end()) == 3
            ):
                yield Span(start, IP, group.end())
            if n_digits >= 12:
                yield Span(start, CARD, group.end())
            if 7 <= n_digits <= 15:
                yield Span(
                    start - text.endswith(("+", "("), 0, start), PHONE, group.end()
                )


def _character_class(character: str) -> int:
    if not character.strip():
        return 0
    return (
        5
        if character.isdigit()
        else 4 if character.isalpha() else 2 + ".-".find(character)
    )


def _count_adjacent_digits(context: str) -> int:
    """Return the first digit group's length if only a number separator precedes it, else 0."""
    group = _DIGITS.search(context)
    is_adjacent = group and _NUMBER_GAP.fullmatch(context, 0, group.start())
    return len(group[0]) if is_adjacent else 0
