"""Detect personally identifiable information (PII) and secrets in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from groundshift.llm.person_names import find_names

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_COUNTRY = r"\+(?:[17]|[0-9]{2})"

# (entity type, regex) pairs. Each regex has one capture group marking the span to replace; the rest
# of the match, such as a country code, is preserved.
PATTERNS = [
    ("email", r"(?<![\w.+-])([\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"),
    (
        "secret",
        r"(?i:passwd|password|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
        r"(?=[A-Za-z+/_-]{0,64}[0-9])([A-Za-z0-9+/_-]{8,})",
    ),
    ("secret", r"\b(?:AKIA|ASIA|gh[pousr]_)([A-Za-z0-9]{16,})"),
    ("secret", r"\b(?:sk-(?:[a-z]{2,8}-)?|xox[abp]-)(?![a-z-]*+(?!\w))([\w-]{16,})"),
    ("secret", r"\b(?:sk-(?:[a-z]{2,8}-)?|xox[abp]-)([a-z]{16,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    (
        "card",
        r"(?<![\w+])(?<![0-9]\.)([0-9]{15,16}|(?:[0-9]{4}[ -]){3}[0-9]{4})(?![0-9])",
    ),
    ("card", r"(?<![\w+])(3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"),
    ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    ("ipv4", rf"(?<!\w)(?<![0-9]\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\.?[0-9])"),
    (
        "ipv6",
        rf"(?<![\w:])({_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})(?!:?\w)",
    ),
    (
        "phone",
        rf"(?<![\w+])(?:{_COUNTRY}[ .-]?)?"
        r"(\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![0-9])",
    ),
    ("phone", rf"(?<![\w+]){_COUNTRY}[ .-]?([0-9](?:[ .-]?[0-9]){{6,10}})(?![0-9])"),
    ("phone", r"(?<![\w+])(?<![0-9] )([0-9]{3} [0-9]{3}[ -][0-9]{4})(?! ?[0-9])"),
]

# Entity types that need normalizing, as separators or case can vary between mentions of an entity.
GROUPED_KINDS = ("card", "iban", "phone", "ssn")
CASELESS_KINDS = ("email", "ipv6", "name")

_STRUCTURED_PATTERN = re.compile("|".join(pattern for _, pattern in PATTERNS))

# A line must match this prefilter for any pattern to match. The syntax is also Arrow-compatible.
STRUCTURED_PREFILTER = r"[0-9@]|AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"


class Mention(NamedTuple):
    """An entity span, in code points. Mentions of the same entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def iban_remainder(iban: str) -> int:
    """Compute the IBAN mod-97 checksum, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _build_mention(match: re.Match, group: int, kind: str) -> Mention:
    value = match[group]
    if kind in GROUPED_KINDS:
        value = "".join(filter(str.isalnum, value))
    return Mention(
        *match.span(group), kind, value.lower() if kind in CASELESS_KINDS else value
    )


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for line in re.finditer(f"(?:{STRUCTURED_PREFILTER}).*", text):
        for match in _STRUCTURED_PATTERN.finditer(
            text, text.rfind("\n", 0, line.start()) + 1, line.end()
        ):
            mention = _build_mention(
                match, match.lastindex, PATTERNS[match.lastindex - 1][0]
            )
            if mention.kind != "iban" or iban_remainder(mention.value) == 1:
                yield mention


def find_mentions(text: str, with_names: bool = True) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    names = (
        (_build_mention(match, 0, "name") for match in find_names(text))
        if with_names
        else ()
    )
    mentions = []
    candidates = [*_find_structured_mentions(text), *names]
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
