"""Rule-based person name detection using capitalization and context cues.

A candidate is a sequence of capitalized words. It is classified as a person if it starts with a
title or known given name, appears in a person context (before "wrote", after "dear" or in a
"Name:" field), is followed by a person-specific cue (an age or "who"), or is in a list with another
person. The words of the detected names are then matched case-insensitively across the whole text.
"""

import re
from collections.abc import Iterator

# Common given names, by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Claire Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria
        Marie Mary Monika Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan
        Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George
        Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Marco Matthew Michael
        Miguel Paul Peter Pierre Rajesh Richard Robert Stefan Steven Thomas William
        Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
SCRIPT_AND_GENDER = {
    name.lower(): key for key, names in GIVEN_NAMES.items() for name in names
}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Verbs and phrases that follow or precede a person's name, in English and a few other languages.
_PERSON_VERBS = """added agreed answered argued asked called died emailed explained lives married met
    phoned recalled replied said says signed spoke thanked told visited works writes wrote
    fragte sagte schrieb écrit explique dijo escribió preguntó написал написала сказал сказала
    έγραψε είπε""".split() + [
    "was born",
    "a dit",
]
_LEADING_CUES = """asked contact dear emailed hello interviewed married met phoned regards
    sincerely thanked told liebe lieber querida querido""".split() + [
    *(
        "according to",
        "name is",
        "replied to",
        "said to",
        "spoke to",
        "spoke with",
        "talked to",
    ),
    *("signed as", "signed by", "written by", "wrote to"),
]

# Verbs between a quotation and its speaker, field labels in forms and letters, and kinship terms.
_SPEECH_VERBS = "said says sagte dijo".split()
_FIELD_LABELS = "author customer patient name nom nombre имя".split()
_RELATIVES = "brother daughter father husband mother sister son wife".split()

# Words capitalized at the start of a sentence, and words that indicate a place or organization.
_LEADING_STOPWORDS = frozenset(
    """after also an and as at before but by for from he her here his however if in it later nobody
    now on our she since so someone that the their then there they this to today we what when while
    who with yesterday you monday tuesday wednesday thursday friday saturday sunday""".split()
    + [word.lower() for word in (*TITLES, *_LEADING_CUES)]
)
_NON_PERSON_WORDS = frozenset(
    """agency association avenue bank city college committee company corp council county court
    department foundation group hospital hotel house inc institute kingdom license ltd madam
    ministry museum nations new news office police press republic river road school service sir
    society states street support team times union university""".split()
)

_UPPERCASE = "[A-ZÀ-ÖØ-ÞΆ-ΩЁА-ЯČİŁŚŞŠŻŽ]"
_LOWERCASE = "[a-zß-öø-žά-ώа-яё]"
_NAME_PART = (
    rf"(?:{_UPPERCASE}['’])?{_UPPERCASE}{_LOWERCASE}+(?:-?{_UPPERCASE}{_LOWERCASE}+)?\b"
)
_NAME_CONNECTOR = rf"(?: {_UPPERCASE}\.| (?:al|bin|da|de|del|der|di|van|von))* "

_BEFORE_PERSON = (
    rf"(?i:(?:{'|'.join(_LEADING_CUES)})[,:]?|(?:{'|'.join(_FIELD_LABELS)}):"
    rf"|[\"”»“],? (?:{'|'.join(_SPEECH_VERBS)})"
    rf"|(?:my|his|her|our|your) (?:{'|'.join(_RELATIVES)}|colleague|friend),?)\s"
)
_AFTER_PERSON = (
    rf"(?: (?:{'|'.join(_PERSON_VERBS)})|, who|, (?:aged )?[1-9][0-9], [a-z]+"
    rf"|(?:['’]s| and his| and her) (?:{'|'.join(_RELATIVES)})| <[^\s<>@]{{1,64}}@[^\s<>]{{1,64}}>)"
)

_NAME_CANDIDATE = re.compile(rf"\b{_NAME_PART}(?:{_NAME_CONNECTOR}{_NAME_PART})*")
_WORD = re.compile(r"(?:[^\W\d_]['’](?=[^\W\d_]{3}))?[^\W\d_]{2,}")
_TITLE_PREFIX = re.compile(rf"\b(?:{'|'.join(TITLES)})\.? \Z")
_LEFT_CONTEXT = re.compile(rf"(?:(?<!\w)|(?=\W)){_BEFORE_PERSON}\Z")
_RIGHT_CONTEXT = re.compile(rf"{_AFTER_PERSON}(?!\w)")
_LIST_SEPARATOR = re.compile(r", |,? (?:and|or|&|und|et|y|и|και) ")
_CONTEXT_CHARS = 20

# Texts that do not match can skip name detection. The regex is valid in both Python and Arrow.
NAME_PREFILTER = (
    rf"(?:{'|'.join(name.title() for name in SCRIPT_AND_GENDER)}|{'|'.join(TITLES)})\.? {_UPPERCASE}"
    rf"|{_UPPERCASE}{_LOWERCASE}+{_AFTER_PERSON}|{_BEFORE_PERSON}{_UPPERCASE}"
)


def _candidates(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Yield the start offset, end offset and lowercased words of each candidate name."""
    for candidate in _NAME_CANDIDATE.finditer(text):
        parts = [
            part
            for part in _WORD.finditer(text, *candidate.span())
            if not part[0].islower()
        ]
        parts = [part for part in parts if part[0].lower() not in _LEADING_STOPWORDS]
        words = [part[0].lower() for part in parts]
        if words and (
            _NON_PERSON_WORDS.isdisjoint(words)
            or _is_preceded_by(_TITLE_PREFIX, text, parts[0].start())
        ):
            yield parts[0].start(), parts[-1].end(), words


def _is_preceded_by(pattern: re.Pattern, text: str, start: int) -> bool:
    return bool(pattern.search(text, max(start - _CONTEXT_CHARS, 0), start))


def _extract_name_words(text: str) -> set[str]:
    """Return the words of detected names. A single word must follow a title or be a given name."""
    name_words = set()
    pending_words = set()
    is_person_list = False
    last_end = 0
    for start, end, words in _candidates(text):
        has_title = _is_preceded_by(_TITLE_PREFIX, text, start)
        has_given_name = words[0] in SCRIPT_AND_GENDER
        is_full_name = len(set(words)) > 1
        if not (has_title or has_given_name or is_full_name):
            continue
        if not _LIST_SEPARATOR.fullmatch(text, last_end, start):
            pending_words, is_person_list = set(), False
        has_cue = _RIGHT_CONTEXT.match(text, end) or _is_preceded_by(
            _LEFT_CONTEXT, text, start
        )
        is_person_list |= bool(
            has_title or (has_given_name and is_full_name) or has_cue
        )
        pending_words.update(words)
        last_end = end
        if is_person_list:
            name_words |= pending_words
            pending_words = set()
    return name_words


def find_names(text: str) -> Iterator[re.Match]:
    """Yield a match for each word of a detected name, plus known given names if any was detected.

    A lowercase word only matches next to another name word, since "miller" alone is an occupation.
    """
    if not (names := _extract_name_words(text)):
        return
    names |= SCRIPT_AND_GENDER.keys()
    matches = [match for match in _WORD.finditer(text) if match[0].lower() in names]
    starts, ends = ({match.span()[side] for match in matches} for side in (0, 1))
    for match in matches:
        if (
            not match[0].islower()
            or match.end() + 1 in starts
            or match.start() - 1 in ends
        ):
            yield match
