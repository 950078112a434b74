"""Parse, sort and forward-fill a site's five observation slots.

A site's five input dates are unordered. Every column family with the suffixes ``date0`` to
``date4`` is aligned with those dates and must be reordered with them.

The operators here apply one step at a time to flat columns. ``timeline`` combines the same
expressions and stores the results in arrays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.names import renumber_image_column
from groundshift.functions.sql import (
    Columns,
    append,
    array,
    let,
    literal,
    quote_identifier,
    replace,
    unpack,
)
from groundshift.functions.text import (
    date_format_pattern,
    parse_date,
    normalize_date_string,
)
from groundshift.schema import DATE_COLUMNS, STATUS_COLUMNS, require_columns
from groundshift.vocabulary import SLOT_COUNT, SLOTS

# An epoch day later than any real date, so that undated slots sort last.
_NULL_DATE_SORT_KEY = 10_000_000


def parse_dates(
    date_strings: str, date_format: str | None = None, strict: bool = False
) -> str:
    """Return SQL that parses an array of date strings.

    Invalid dates become null, or fail the job if ``strict``. The format is day-month-year unless
    ``date_format`` specifies a Spark datetime pattern.
    """
    date_expr = (
        f"try_to_date(text, {literal(date_format)})"
        if date_format
        else parse_date("text")
    )
    if strict:
        error = "raise_error(concat('date', slot, ' is not a valid date: ', text))"
        date_expr = f"coalesce({date_expr}, if(text IS NULL, NULL, {error}))"
    return f"transform({date_strings}, (text, slot) -> {date_expr})"


def date_order(dates: str) -> str:
    """Return SQL for the slot indices sorted by date, with nulls last and ties in input order."""
    sort_key = f"coalesce(unix_date(day), {_NULL_DATE_SORT_KEY}) * {SLOT_COUNT} + slot"
    sorted_keys = f"sort_array(transform({dates}, (day, slot) -> {sort_key}))"
    return f"transform({sorted_keys}, key -> pmod(key, {SLOT_COUNT}))"


def forward_fill(statuses: str, first_date: str) -> str:
    """Return SQL that forward-fills nulls in date-sorted statuses. Leading nulls are preserved.

    A site with no dates has no chronological order, so it is left unchanged.
    """
    preceding = ", ".join(f"get(known, place - {lag})" for lag in SLOTS[1:])
    filled = f"transform(known, (status, place) -> coalesce(status, {preceding}))"
    return let(f"if({first_date} IS NULL, known, {filled})", known=statuses)


def null_count(values: str) -> str:
    """Return SQL that counts the nulls in an array."""
    return f"size(filter({values}, value -> value IS NULL))"


def reorder_slot_families(columns: Sequence[str], order: str) -> Columns:
    """Reorder every complete five-slot family in ``columns`` by the index array ``order``."""
    reordered = {}
    for prefix in (name[:-1] for name in columns if name.endswith("date0")):
        family = [f"{prefix}{slot}" for slot in SLOTS]
        if set(family) <= set(columns):
            values = array(map(quote_identifier, family))
            reordered |= {
                name: f"get({values}, get({order}, {k}))"
                for k, name in enumerate(family)
            }
    return reordered


def renumber_image_columns(sites: DataFrame) -> DataFrame:
    """Renumber ``img_*_date<n>`` columns from 0 to match the dates. Apply once, at ingestion."""
    return sites.toDF(*map(renumber_image_column, sites.columns))


def parse_slot_dates(
    sites: DataFrame, date_format: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the five date columns and count parse failures in ``unparsed_count``."""
    require_columns(sites, DATE_COLUMNS)
    date_strings = array(DATE_COLUMNS)
    parsed = append(sites, {"_dates": parse_dates(date_strings, date_format, strict)})
    metrics = {"unparsed_count": f"{null_count('_dates')} - {null_count(date_strings)}"}
    return replace(parsed, unpack("_dates", DATE_COLUMNS) | metrics, drop=["_dates"])


def restate_slot_dates(sites: DataFrame, date_format: str) -> DataFrame:
    """Normalize the five date strings to day-month-year and count failures in ``unparsed_count``.

    ``date_format`` is a SQL expression for each row's format, using ``%d``, ``%m`` and ``%Y``.
    """
    dates_expr = f"transform({array(DATE_COLUMNS)}, text -> {normalize_date_string('text', 'pattern')})"
    normalized = append(
        sites, {"_texts": let(dates_expr, pattern=date_format_pattern(date_format))}
    )
    metrics = {
        "unparsed_count": f"{null_count(parse_dates('_texts'))} - {null_count('_texts')}"
    }
    return replace(
        normalized, unpack("_texts", DATE_COLUMNS) | metrics, drop=["_texts"]
    )


def sort_slots(sites: DataFrame) -> DataFrame:
    """Sort the slots by their parsed dates. Incomplete column families are left unchanged."""
    require_columns(sites, DATE_COLUMNS)
    ordered = append(sites, {"_order": date_order(array(DATE_COLUMNS))})
    return replace(
        ordered, reorder_slot_families(sites.columns, "_order"), drop=["_order"]
    )


def forward_fill_status(sites: DataFrame) -> DataFrame:
    """Forward-fill null statuses in sorted slots and count the fills in ``filled_count``."""
    require_columns(sites, DATE_COLUMNS + STATUS_COLUMNS)
    statuses = array(STATUS_COLUMNS)
    filled = append(sites, {"_filled": forward_fill(statuses, "date0")})
    metrics = {"filled_count": f"{null_count(statuses)} - {null_count('_filled')}"}
    return replace(
        filled, unpack("_filled", STATUS_COLUMNS) | metrics, drop=["_filled"]
    )
