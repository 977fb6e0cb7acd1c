"""Extract seed entities, candidates and their context patterns from a single text for PII detection."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex


@dataclass(frozen=True)
class SeedRule:
    """Detection rule for one entity ``kind``: the leftmost non-overlapping regex matches that pass ``valid``."""

    kind: str
    pattern: regex.Pattern
    valid: Callable[[str], bool] = bool


class Mention(NamedTuple):
    """A span in code point offsets. ``kind`` comes from the matching seed rule, or is None for a candidate."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


_TEXT, _OFFSET = pa.string(), pa.int64()
MENTIONS_TYPE = pa.list_(
    pa.struct(zip(Mention._fields, (_TEXT, _OFFSET, _OFFSET, _TEXT, pa.list_(_TEXT))))
)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdecimal()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# (*SKIP) does not affect the matches. It avoids retrying a long non-matching run from every character.
BASE_RULES = (
    SeedRule(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ),
    SeedRule("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    SeedRule("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    SeedRule("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)
# Personal access keys in the common format: 40 hexadecimal digits in quotes.
KEY_RULE = SeedRule("key", regex.compile(r"""["']\K[0-9a-f]{40}(?=["'])"""))

# A run of identifier characters containing a digit, optionally followed by digit groups separated by single spaces.
_CANDIDATE = regex.compile(
    r"(?<![\w./@+-])[\w./@+-]*?\d[\w./@+-]*+(?:(?<=\d)\)? \(?\d[\w./-]*+)*+"
)
_MIN_CANDIDATE_CHARS = 6
_MIN_CANDIDATE_DIGITS = 4
_CONTEXT_CHARS = 48
_WORDS_BEFORE = regex.compile(r"\w+\W*")
_WORDS_AFTER = regex.compile(r"\W*\w+")
_NUMBER = regex.compile(r"\d+")
_SPACE = regex.compile(r"\s+")


def find_mentions(text: str, rules: tuple[SeedRule, ...]) -> list[Mention]:
    """Return the seeds ordered by rule and start offset, followed by the candidates that overlap no seed."""
    seeds = [
        _build_mention(text, rule.kind, *match.span())
        for rule in rules
        for match in rule.pattern.finditer(text)
        if rule.valid(match[0])
    ]
    seed_mask = bytearray(len(text))
    for seed in seeds:
        seed_mask[seed.start : seed.end] = b"\1" * (seed.end - seed.start)
    return seeds + [
        _build_mention(text, None, start, end)
        for start, end in _find_candidates(text)
        if not any(seed_mask[start:end])
    ]


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        value = match[0].rstrip("./@+-")
        if (
            len(value) >= _MIN_CANDIDATE_CHARS
            and len(_extract_digits(value)) >= _MIN_CANDIDATE_DIGITS
        ):
            yield match.start(), match.start() + len(value)


def _build_mention(text: str, kind: str | None, start: int, end: int) -> Mention:
    """Build a mention with its context patterns.

    The patterns cover one word before, two before, two after, and one on each side, including punctuation.
    """
    words_before = _WORDS_BEFORE.findall(
        _normalize_context(text[max(0, start - _CONTEXT_CHARS) : start])
    )
    words_after = _WORDS_AFTER.findall(
        _normalize_context(text[end : end + _CONTEXT_CHARS])
    )
    patterns = [
        "".join(
            [
                *words_before[len(words_before) - n_before :],
                "<X>",
                *words_after[:n_after],
            ]
        )
        for n_before, n_after in ((1, 0), (2, 0), (0, 2), (1, 1))
        if n_before <= len(words_before) and n_after <= len(words_after)
    ]
    return Mention(kind, start, end, text[start:end], patterns)


def _normalize_context(context: str) -> str:
    return _SPACE.sub(" ", _NUMBER.sub("0", context.lower()))
