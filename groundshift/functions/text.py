"""SQL expressions for a site's text columns: dates, statuses, tags and class names."""

from groundshift.functions.sql import let, literal, lookup, string_array
from groundshift.vocabulary import (
    CLASSES,
    NOT_AVAILABLE_TAG,
    PHASES,
    STATUS_RANKS,
    STATUSES,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Dates use day-month-year format. Only years that fit entirely in a nanosecond timestamp are
# accepted, so the feature tables also load into tools that store dates that way.
DATE_PATTERN = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Supported date format directives and the regex capture group for each.
DAY_MONTH_YEAR = "%d-%m-%Y"
_DATE_FIELDS = {
    "%d": "(?<d>[0-9]{1,2})",
    "%m": "(?<m>[0-9]{1,2})",
    "%Y": "(?<y>[0-9]{4})",
}


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def parse_date(text: str) -> str:
    """Parse a day-month-year string to a date, or null. Independent of the session time zone."""
    # Malformed input matches the fallback branch and is reduced to hyphens, which cast to null.
    full_match_pattern = literal(rf"(?s)\A(?:{DATE_PATTERN}|.*)\z")
    parsed = (
        f"try_cast(regexp_replace({text}, {full_match_pattern}, '$3-$2-$1') AS DATE)"
    )
    in_range = f"day >= DATE '{FIRST_YEAR}-01-01' AND day <= DATE '{LAST_YEAR}-12-31'"
    return let(f"if({in_range}, day, NULL)", day=parsed)


def date_format_pattern(date_format: str) -> str:
    """Convert a date format to a regex for ``normalize_date_string``.

    Everything except the directives is matched literally. A format that does not contain each
    directive exactly once matches no dates.
    """
    pattern = rf"replace({date_format}, '\\', '\\E\\\\\\Q')"
    for field, group in _DATE_FIELDS.items():
        pattern = rf"replace({pattern}, '{field}', '\\E{group}\\Q')"
    is_valid = " AND ".join(
        f"regexp_count({date_format}, '{field}') = 1" for field in _DATE_FIELDS
    )
    date_regex = (
        rf"if({is_valid}, concat('\\Q', {pattern}, '\\E'), '(?!)(?<d>)(?<m>)(?<y>)')"
    )
    return rf"concat('(?s)\\A(?:', {date_regex}, '|.*)\\z')"


def normalize_date_string(text: str, pattern: str) -> str:
    """Reformat a date string as day-month-year. Non-matching input yields ``--``."""
    return (
        f"regexp_replace({text}, {pattern}, concat('$', '{{d}}-$', '{{m}}-$', '{{y}}'))"
    )


def split_tags(text: str) -> str:
    """Split a comma-separated list into trimmed tags, keeping duplicates and dropping blanks.

    The "not available" sentinel itself contains a comma, and is treated as a single tag only when
    it is the entire value.
    """
    tags = f"transform(split(coalesce({text}, ''), ','), piece -> {strip('piece')})"
    sentinel = literal(NOT_AVAILABLE_TAG)
    return (
        f"if({strip(text)} = {sentinel}, array({sentinel}), array_remove({tags}, ''))"
    )


def status_code(status: str) -> str:
    """Return the zero-based index of a status, or -1 if it is unknown or null."""
    return f"int(coalesce(array_position({string_array(STATUSES)}, {status}), 0)) - 1"


def status_name(code: str) -> str:
    """Return the status name for a code, or null."""
    return f"get({string_array(STATUSES)}, {code})"


def status_phase(status: str) -> str:
    """Return the construction phase of a status, or null."""
    return lookup(
        status, {name: phase for phase, names in PHASES.items() for name in names}
    )


def status_rank(status: str) -> str:
    """Return the progress rank of a status, or 0 if it has none."""
    return lookup(status, STATUS_RANKS, default="0")


def class_code(name: str) -> str:
    """Return the code for a class name (exact match), or null."""
    return lookup(name, {label: code for code, label in enumerate(CLASSES)})


def class_name(code: str) -> str:
    """Return the class name for a code, or null."""
    return f"get({string_array(CLASSES)}, {code})"
