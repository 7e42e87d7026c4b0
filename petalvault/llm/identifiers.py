"""Scan text for fixed-format PII and other identifier-like strings.

All scans run in linear time, even on megabytes of unbroken letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")

# Match a word containing a digit or an at sign, plus any digit groups that follow it.
_IDENTIFIER_PATTERN = re.compile(
    r"""(?<![\w.+(/-]) (?:[^\W0-9]++|[.+(/-])*+ (?:[0-9]|(?<=\w)(?:@|\[at\])(?=\w)) [\w.+()/@-]*+
        (?:(?<=[0-9)])\ \(?[0-9][0-9.()/-]*+)*+""",
    re.VERBOSE,
)
_MIN_IDENTIFIER_LENGTH = 6
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARS = 80
# Number of tokens (before, after) an identifier in each of its context patterns.
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str | None
    start: int
    end: int


def find_formatted_spans(text: str) -> Iterator[Span]:
    """Yield spans for emails, IPv4 addresses, cards and international phone numbers, in that order.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    discarded entirely.
    """
    scan_pos = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_pos + len(
            text[scan_pos : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        scan_pos = match.end() if start < match.start() else match.start()
        if start < match.start():
            yield Span("email", start, match.end())
    for kind, pattern, is_valid in (
        ("ip", _IPV4_PATTERN, _is_ipv4_address),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def find_candidate_spans(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield identifier-like spans that do not overlap any of ``known_spans``."""
    known_mask = bytearray(len(text))
    for _, start, end in known_spans:
        known_mask[start:end] = b"\1" * (end - start)
    for match in _IDENTIFIER_PATTERN.finditer(text):
        value = match[0].rstrip(".+()/@-")
        end = match.start() + len(value)
        start = end - len(value.lstrip("./-" if ")" in value else "./-("))
        if end - start >= _MIN_IDENTIFIER_LENGTH and known_mask.find(1, start, end) < 0:
            yield Span(None, start, end)


def patterns(text: str, span: Span) -> list[str]:
    """The wordings around a span, such as ``call me on <number>``, each with a word in it."""
    value = text[span.start : span.end]
    if "@" in value or "[at]" in value:
        placeholder = "<address>"
    else:
        placeholder = "<code>" if any(map(str.isalpha, value)) else "<number>"
    tokens_before = _tokenize(text[max(span.start - _CONTEXT_CHARS, 0) : span.start])
    tokens_after = _tokenize(text[span.end : span.end + _CONTEXT_CHARS])
    contexts = [
        [
            *tokens_before[len(tokens_before) - n_before :],
            placeholder,
            *tokens_after[:n_after],
        ]
        for n_before, n_after in _CONTEXT_WINDOWS
        if n_before <= len(tokens_before) and n_after <= len(tokens_after)
    ]
    return [" ".join(tokens) for tokens in contexts if any(map(str.isalpha, tokens))]


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(_DIGIT_PATTERN.sub("0", text.lower()))


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and a valid Luhn checksum."""
    digits = text.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15
