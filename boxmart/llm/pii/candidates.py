"""Strict pattern-based PII detection, candidate span generation and feature extraction for classification."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
FEATURE_BINS = 32

# Every span contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[({]at[\])}]| dot |[a-f:]:[a-f:]"

# The lookbehinds and the optional domain do not affect results. They avoid rescanning long runs from every position.
_STRICT_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r" ?(?:@|[\[({]at[\])}]) ?"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LABEL = r"[\w-]{1,63}+"
_LOOSE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,8}}))"
        ),
    ),
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+ at {_LABEL}(?: dot {_LABEL}){{1,8}}))"
        ),
    ),
    (
        "ip",
        re.compile(
            r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
        ),
    ),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
    ),
)
_NUMBER_GROUP_PATTERN = re.compile(r"[+(]?([0-9]+)")
_NUMBER_SEPARATOR_PATTERN = re.compile(r"\)?[ \xa0./-]?")
_NUMBER_DIGITS = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_NUMBER_GROUPS = 7

_CONTEXT_CHARS = 40
_CUE_PATTERNS = {
    "email": re.compile(r"(?i)mail|contact|kontakt|write|courriel|correo"),
    "ip": re.compile(r"(?i)\bip|host|server|client|addr|gateway|\bssh"),
    "card": re.compile(r"(?i)card|visa|amex|karte|carte|tarjeta|\bpa(?:y|id)"),
    "phone": re.compile(
        r"(?i)phone|\bt[eé]l|\bcall|mobil|\bcell|\bfax|handy|llam|appel"
    ),
}
_NON_PII_CUE_PATTERN = re.compile(
    r"(?i)order|invoice|serial|isbn|\bref|tracking|\bid\b|version|build|total|price|date|#|[$€£]"
)
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?(?!\d)|(?<!\d)\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)
_YEARS_PATTERN = re.compile(r"(?:(?:1[5-9]|20)\d\d\D*)+")
_NUMBER_BEFORE = re.compile(r"[0-9]\)?[ \xa0./-]?\Z")
_NUMBER_AFTER = re.compile(r"\)?[ \xa0./-]?\(?[0-9]")
_TLD_PATTERN = re.compile(r"(?<![\w-])[A-Za-z]+\Z")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind's strict pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _passes_check(kind, match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all spans that loosely resemble PII. Spans may overlap, and most are false positives."""
    for kind, pattern in _LOOSE_PATTERNS:
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(1))
    adjacent_groups = []
    for group in _NUMBER_GROUP_PATTERN.finditer(text):
        is_continuation = (
            adjacent_groups
            and group[0][0] != "+"
            and _NUMBER_SEPARATOR_PATTERN.fullmatch(
                text, adjacent_groups[-1].end(), group.start()
            )
        )
        adjacent_groups = (
            [*adjacent_groups[1 - _MAX_NUMBER_GROUPS :], group]
            if is_continuation
            else [group]
        )
        num_digits = 0
        for first_group in reversed(adjacent_groups):
            num_digits += len(first_group[1])
            yield from (
                Span(kind, first_group.start(), group.end())
                for kind, valid_lengths in _NUMBER_DIGITS.items()
                if num_digits in valid_lengths
            )


def features(text: str, span: Span) -> bytes:
    """Encode a span's format and context features as one byte each, clamped to [0, ``FEATURE_BINS``)."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    groups = re.findall("[0-9]+", value) or [""]
    sizes = [len(group) for group in groups]
    digits = "".join(groups)
    tld_match = _TLD_PATTERN.search(value)
    format_features = [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        *(
            len(value),
            len(digits),
            len(groups),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *map(value.count, " .-/:[+@"),
        value.count("(") - value.count(")") + 8,
        "(" in value,
        int(digits[:1] or 10),
        _passes_luhn(digits) and kind == "card",
        kind == "ip" and _is_ip_address(value.replace("[.]", ".")),
        len(tld_match[0]) if tld_match else 0,
        bool(_DATE_PATTERN.search(value)),
        kind in _NUMBER_DIGITS and bool(_YEARS_PATTERN.fullmatch(value)),
    ]
    context_features = [
        _cue_distance(_CUE_PATTERNS[kind], before),
        _cue_distance(_NON_PII_CUE_PATTERN, before),
        bool(_NUMBER_BEFORE.search(before[-3:])),
        bool(_NUMBER_AFTER.match(after)),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.endswith((".", "-", "/", ":", ",")),
        after[:1] in ".-/:," and after[1:2].isdigit(),
    ]
    return bytes(
        min(max(feature, 0), FEATURE_BINS - 1)
        for feature in format_features + context_features
    )


def _passes_check(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = re.sub("[^0-9]", "", value)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _passes_luhn(digits: str) -> bool:
    return luhn_sum(digits) % 10 == 0


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _cue_distance(cue_pattern: re.Pattern, before: str) -> int:
    return min(
        (len(before) - match.end() for match in cue_pattern.finditer(before)),
        default=_CONTEXT_CHARS,
    )
