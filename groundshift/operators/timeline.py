"""Build site timelines: dated slots in date order, each with a status and six band values.

There are only five slots, so the timeline is stored as arrays in the site's row and everything
derived from it is a projection with no shuffle. Undated slots sort last, so observation ``k`` of
the timeline is the slot at position ``k``.

A run is a maximal sequence of consecutive equal statuses. It starts on its first date and lasts
until the next run starts, so the last run has a null duration.
"""

from pyspark.sql import DataFrame

from groundshift.functions.numbers import zero_if_missing
from groundshift.functions.sql import (
    Columns,
    append,
    array,
    let,
    literal,
    quote_identifier,
    replace,
    struct,
    unpack,
)
from groundshift.functions.text import status_code, status_rank, strip
from groundshift.operators.slots import (
    date_order,
    forward_fill,
    null_count,
    parse_dates,
)
from groundshift.schema import (
    BAND_COLUMNS,
    DATE_COLUMNS,
    INPUT_BAND_COLUMNS,
    SITE_PROPERTIES,
    STATUS_COLUMNS,
    require_columns,
)
from groundshift.vocabulary import BANDS, SLOT_COUNT, STATUSES, UNKNOWN_STATUS


def pack_slots(sites: DataFrame) -> DataFrame:
    """Pack the 40 raw slot columns into three arrays. Missing optional columns become null."""
    input_cols = set(require_columns(sites, DATE_COLUMNS).columns)

    def pack_columns(names: tuple[str, ...]) -> str:
        values = array(name if name in input_cols else "NULL" for name in names)
        return f"CAST({values} AS ARRAY<{SITE_PROPERTIES[names[0]]}>)"

    arrays = {
        "_slot_dates": parse_dates(pack_columns(DATE_COLUMNS)),
        "_slot_statuses": pack_columns(STATUS_COLUMNS),
        "_slot_bands": pack_columns(INPUT_BAND_COLUMNS),
    }
    return replace(
        sites, arrays, drop=DATE_COLUMNS + STATUS_COLUMNS + INPUT_BAND_COLUMNS
    )


def status_runs_expr(slot_count: str) -> str:
    """Return SQL to run-length encode the first ``_entries`` of ``_statuses``, using ``_dates``."""
    is_start = "place < _entries AND _statuses[place] IS DISTINCT FROM get(_statuses, place - 1)"
    next_start = "get(starts, run + 1)"
    run = struct(
        run_pos="run",
        status="_statuses[start]",
        started_on="_dates[start]",
        observation_count=f"coalesce({next_start}, _entries) - start",
        run_days=f"datediff(get(_dates, {next_start}), _dates[start])",
    )
    starts = f"filter(sequence(0, {slot_count} - 1), place -> {is_start})"
    return let(f"transform(starts, (start, run) -> {run})", starts=starts)


def _status_bitmask_expr() -> str:
    if len(STATUSES) * SLOT_COUNT > 64:
        raise ValueError(
            "Too many statuses and slots for one word; use operators.histories"
        )
    bit = f"if(code < 0, 0L, shiftleft(1L, code * {SLOT_COUNT} + place))"
    codes = f"transform(_statuses, status -> {status_code('status')})"
    return f"aggregate(transform({codes}, (code, place) -> {bit}), 0L, (bits, bit) -> bits | bit)"


def order_slots(packed_sites: DataFrame) -> DataFrame:
    """Add the intermediate columns used by feature expressions to the output of ``pack_slots``.

    - ``_order``, ``_dates``: the input slot index and the date at each position.
    - ``_entries``: the number of dated slots.
    - ``_written``: the raw status at each position, forward-filled.
    - ``_statuses``: ``_written`` trimmed, with remaining nulls replaced by ``Unknown``.
    - ``_status_bits``: bit ``5 * code + pos`` is set if that known status is at that position.
    - ``_step_bits``: bit ``pos`` is set if the next position is dated.
    - ``_ranks``, ``_runs``: the progress rank of each observation, and the status runs.
    - ``_bands``: the six band values per position, flattened in position order.
    - ``_known_bands``: ``_bands`` with missing or undated values replaced by 0.

    Columns not used downstream are pruned from the plan.
    """
    n_bands = len(BANDS)
    bands = f"flatten(transform(_order, slot -> slice(bands, slot * {n_bands} + 1, {n_bands})))"
    statuses = let("transform(_order, slot -> raw[slot])", raw="_slot_statuses")
    trimmed = f"coalesce({strip('status')}, {literal(UNKNOWN_STATUS)})"
    imputed = f"transform(_bands, (value, at) -> if(at < dated, {zero_if_missing('value')}, 0D))"
    # A null band makes the NaN check return null, so the row is also treated as incomplete.
    is_complete = (
        f"_entries = {SLOT_COUNT} AND NOT array_contains(_bands, double('NaN'))"
    )
    steps = (
        {
            "_order": date_order("_slot_dates"),
            "_dates": "array_sort(_slot_dates)",
            "_entries": f"{SLOT_COUNT} - {null_count('_slot_dates')}",
        },
        {
            "_written": forward_fill(statuses, "_dates[0]"),
            "_bands": let(bands, bands="_slot_bands"),
        },
        {
            "_statuses": f"transform(_written, status -> {trimmed})",
            "_ranks": f"transform(slice(_written, 1, _entries), status -> {status_rank('status')})",
            "_known_bands": f"if({is_complete}, _bands, {let(imputed, dated=f'_entries * {n_bands}')})",
        },
        {
            "_status_bits": _status_bitmask_expr(),
            "_step_bits": "shiftright(shiftleft(1L, _entries) - 1, 1)",
            "_runs": status_runs_expr(str(SLOT_COUNT)),
        },
    )
    for step in steps:
        packed_sites = append(packed_sites, step)
    return packed_sites


def build_timeline(sites: DataFrame) -> DataFrame:
    """Parse, sort and forward-fill the slots of raw sites; see ``order_slots``."""
    return order_slots(pack_slots(sites))


def ordered_slot_columns() -> Columns:
    """Unpack the sorted dates, filled statuses and renumbered image values into flat columns."""
    return (
        unpack("_dates", DATE_COLUMNS)
        | unpack("_written", STATUS_COLUMNS)
        | unpack("_bands", BAND_COLUMNS)
    )


def explode_observations(timeline: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert timelines to long format, with one row per observation, retaining ``keep_cols``."""
    explode_expr = "posexplode(slice(_dates, 1, _entries)) AS (obs_pos, observed_on)"
    return timeline.selectExpr("*", explode_expr).selectExpr(
        *map(quote_identifier, keep_cols),
        "obs_pos",
        "_order[obs_pos] AS slot",
        "observed_on",
        "_statuses[obs_pos] AS status",
        *(
            f"_bands[obs_pos * {len(BANDS)} + {n}] AS {band}"
            for n, band in enumerate(BANDS)
        ),
    )
