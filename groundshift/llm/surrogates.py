"""Generate type- and format-preserving surrogates for PII, derived from a secret key."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count, cycle

from groundshift.llm.entities import CASELESS_KINDS, GROUPED_KINDS, iban_remainder
from groundshift.llm.person_names import GIVEN_NAMES, SCRIPT_AND_GENDER

# Candidates per entity. The second half are longer, for formats with few unused values left.
NUM_CANDIDATES = 8

# Classes of interchangeable characters: digits, then the vowels and consonants of three scripts.
_CHARACTER_CLASSES = [
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρτφχψ",
]

# Consonants, vowels and gender-specific suffixes for synthetic names, keyed by script.
_NAME_ALPHABETS = {
    "Latin": ("bdfgklmnprstvz", "aeiou", {"female": "a", "male": "o"}),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу", {"female": "а", "male": "ий"}),
    "Greek": ("βγδζθκλμνπρτφ", "αεηιο", {"female": "α", "male": "ος"}),
}

# Name suffixes that indicate gender.
_GENDERED_ENDING = re.compile(
    "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[sc]k[ia]|ov[aá]?|ος|ης|ας|ου|[aoаяαη])$"
)

ChoiceFn = Callable[[Sequence], object]


def _substitute_char(char: str, choose: ChoiceFn) -> str:
    """Return a character of the same class, script and case. Punctuation is left unchanged."""
    if not char.isalnum():
        return char
    lowercase = char.lower()[0]
    options = next((group for group in _CHARACTER_CLASSES if lowercase in group), None)
    if options is None:
        neighbours = map(chr, range(ord(lowercase) & ~63, (ord(lowercase) | 63) + 1))
        options = [c for c in neighbours if c.isalnum() and c.lower() == c]
    replacement = choose(options)
    return replacement.upper()[0] if char.isupper() else replacement


def _substitute_chars(value: str, extra_len: int, choose: ChoiceFn) -> str:
    padding = "0" if value[-1:].isdigit() else "na"
    return "".join(
        _substitute_char(char, choose)
        for char in value + (padding * extra_len)[:extra_len]
    )


def _luhn_sum(digits: str) -> int:
    doubled = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10


def _generate_card_number(value: str, extra_len: int, choose: ChoiceFn) -> str:
    """Generate a card number with the same first (network) digit and Luhn validity as ``value``."""
    body = value[0] + _substitute_chars(value[1:-1], extra_len, choose)
    return f"{body}{(_luhn_sum(value) - _luhn_sum(body + '0')) % 10}"


def _generate_iban(value: str, extra_len: int, choose: ChoiceFn) -> str:
    account = _substitute_chars(value[4:], extra_len, choose).upper()
    return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"


def _generate_email(value: str, extra_len: int, choose: ChoiceFn) -> str:
    user, _, domain = value.partition("@")
    site, _, tld = domain.rpartition(".")
    return f"{_substitute_chars(user, extra_len, choose)}@{_substitute_chars(site, 0, choose)}.{tld}"


def _generate_ipv6(value: str, extra_len: int, choose: ChoiceFn) -> str:
    template = ":".join(["0000"] * 8) if extra_len else value
    return re.sub("[^:]", lambda _: choose("123456789abcdef"), template)


def _generate_ipv4(value: str, extra_len: int, choose: ChoiceFn) -> str:
    """Generate an address with the same octet widths. Later attempts use any IPv4, then IPv6."""
    if extra_len >= NUM_CANDIDATES:
        return _generate_ipv6(value, extra_len, choose)
    by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    return ".".join(
        str(choose(range(256) if extra_len else by_width[len(octet)]))
        for octet in value.split(".")
    )


def _generate_secret(value: str, extra_len: int, choose: ChoiceFn) -> str:
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet):
            return "".join(choose(alphabet) for _ in range(len(value) + extra_len))
    return _substitute_chars(value, extra_len, choose)


def _generate_name_stem(template: str, choose: ChoiceFn) -> str:
    """Generate a stem of alternating consonants and vowels in the script of ``template``.

    The stem ends in a consonant so that a suffix can be appended.
    """
    script = unicodedata.name(template[-1], "").partition(" ")[0].title()
    if script not in _NAME_ALPHABETS:
        return _substitute_chars(template, 0, choose)
    char_options = zip(reversed(template), cycle(_NAME_ALPHABETS[script][:2]))
    return "".join(
        choose(options) if char.isalpha() else char for char, options in char_options
    )[::-1]


def _generate_name(value: str, extra_len: int, choose: ChoiceFn) -> str:
    """Choose a known name of the same script and gender, falling back to a synthetic name."""
    stem = _GENDERED_ENDING.sub("", value)
    suffix = value[len(stem) :]
    if value in SCRIPT_AND_GENDER:
        script, gender = SCRIPT_AND_GENDER[value]
        if not extra_len:
            return choose(GIVEN_NAMES[script, gender]).lower()
        stem = value[:3]
        suffix = _NAME_ALPHABETS[script][2][gender]
    return _generate_name_stem(stem + stem[-1] * extra_len, choose) + suffix


_GENERATORS = {
    "card": _generate_card_number,
    "email": _generate_email,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "name": _generate_name,
    "phone": _substitute_chars,
    "secret": _generate_secret,
    "ssn": _substitute_chars,
}


class SurrogateGenerator:
    """Derives surrogate candidates from a secret key. Without it, they reveal only the format."""

    def __init__(self, key: bytes):
        self._key = key

    def digest(self, kind: str, value: str) -> int:
        """Return a keyed 64-bit hash to use in place of ``value`` in comparisons."""
        mac = hmac.digest(self._key, f"digest {kind} {value}".encode(), "sha256")
        return int.from_bytes(mac[:8], signed=True)

    def candidate(self, kind: str, value: str, attempt: int) -> str:
        """Return the surrogate for ``attempt``, used when all earlier candidates are taken."""
        seed = hmac.digest(
            self._key, f"candidate {attempt} {kind} {value}".encode(), "sha256"
        )
        blocks = (
            hashlib.blake2b(seed + counter.to_bytes(8)).digest() for counter in count()
        )
        random_ints = (
            int.from_bytes(block[i : i + 4])
            for block in blocks
            for i in range(0, 64, 4)
        )
        extra_len = 2 * max(attempt - NUM_CANDIDATES // 2 + 1, 0)
        return _GENERATORS[kind](
            value, extra_len, lambda options: options[next(random_ints) % len(options)]
        )


def match_original_format(surrogate: str, original: str, kind: str) -> str:
    """Apply the separators and capitalization of the ``original`` mention to ``surrogate``."""
    if kind in GROUPED_KINDS:
        remaining = iter(surrogate)
        return "".join(
            [next(remaining) if char.isalnum() else char for char in original]
            + list(remaining)
        )
    if kind in CASELESS_KINDS and original.isupper():
        return surrogate.upper()
    if kind in CASELESS_KINDS:
        upper_mask = [char.isupper() for char in original.ljust(len(surrogate))]
        return "".join(
            c.upper() if is_upper else c for c, is_upper in zip(surrogate, upper_mask)
        )
    return surrogate
