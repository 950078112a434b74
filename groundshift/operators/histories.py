"""Status, sequence and progress features for any number of slots and any list of statuses.

These are the feature table's features, packed into arrays sized by the slot and status counts.
The input has one row per ``site_id`` and ``slot``, with a ``day`` and a ``change_status``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.sql import (
    Columns,
    aggregate,
    append,
    array,
    let,
    literal,
    to_select_exprs,
    struct,
    string_array,
)
from groundshift.functions.text import parse_date, status_rank, strip
from groundshift.operators import sequence
from groundshift.operators.feed import OBSERVED_DAY, READING_ORDER, valid_readings
from groundshift.operators.timeline import status_runs_expr
from groundshift.schema import require_columns
from groundshift.vocabulary import STATUSES, UNKNOWN_STATUS


def daily_slots(feed: DataFrame) -> DataFrame:
    """Return one slot per site and observed day, with the status of that day's latest reading."""
    latest_status = f"max_by(change_status, struct({', '.join(READING_ORDER)}))"
    readings = append(valid_readings(feed), {"day": OBSERVED_DAY})
    daily = aggregate(readings, ["site_id", "day"], {"change_status": latest_status})
    return append(daily, {"slot": "unix_date(day)"})


def unpivot_slots(sites: DataFrame, slot_count: int) -> DataFrame:
    """Unpivot the 0-based ``date<n>`` and ``change_status_date<n>`` columns to one row per slot."""
    names = [(f"date{n}", f"change_status_date{n}") for n in range(slot_count)]
    require_columns(sites, [name for pair in names for name in pair])
    slots = array(
        struct(slot=str(n), text=d, change_status=s) for n, (d, s) in enumerate(names)
    )
    return append(
        sites.selectExpr("site_id", f"inline({slots})"), {"day": parse_date("text")}
    )


def _build_timelines(slots: DataFrame) -> DataFrame:
    """Return one row per site, with the working columns described in ``timeline.order_slots``."""
    window = "OVER (PARTITION BY site_id ORDER BY day NULLS LAST, slot ROWS UNBOUNDED PRECEDING)"
    filled = f"if(min(day) {window} IS NULL, change_status, last(change_status, true) {window})"
    numbered = append(slots, {"place": f"row_number() {window}", "written": filled})
    slot_agg = {"_slots": "sort_array(collect_list(struct(place, day, written)))"}
    sites = aggregate(numbered, ["site_id"], slot_agg | {"_entries": "int(count(day))"})
    trimmed = f"coalesce({strip('status')}, {literal(UNKNOWN_STATUS)})"
    steps = (
        {"_dates": "_slots.day", "_written": "_slots.written"},
        {
            "_statuses": f"transform(_written, status -> {trimmed})",
            "_ranks": f"transform(slice(_written, 1, _entries), status -> {status_rank('status')})",
        },
        {"_runs": status_runs_expr("size(_dates)")},
    )
    for step in steps:
        sites = append(sites, step)
    return sites


def _per_status_features(statuses: Sequence[str]) -> Columns:
    status_array = f"CAST({string_array(statuses)} AS ARRAY<STRING>)"
    one_hot = f"transform({status_array}, name -> tinyint(status = name))"
    first_seen_date = "get(_dates, int(array_position(_statuses, name)) - 1)"
    successors = "filter(seen, (status, n) -> get(seen, n - 1) = name)"
    counts = let(
        f"transform({status_array}, to -> size(filter(next, s -> s = to)))",
        next=successors,
    )
    return {
        "status_one_hot": f"flatten(transform(_statuses, status -> {one_hot}))",
        "days_to_status": f"""transform({status_array},
            name -> coalesce(datediff({first_seen_date}, _dates[0]), -1))""",
        "transition_counts": let(
            f"flatten(transform({status_array}, name -> {counts}))", seen="_runs.status"
        ),
    }


def history_features(slots: DataFrame, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Compute one row of features per site. ``statuses`` does not affect phases or ranks."""
    by_status = _per_status_features(statuses)
    runs = sequence.run_durations()
    later_days = "slice(_dates, 2, size(_dates))"
    days_if_change = (
        "if(_statuses[n] != _statuses[n + 1], datediff(day, _dates[n]), NULL)"
    )
    change_intervals = (
        f"transform({later_days}, (day, n) -> coalesce({days_if_change}, 0))"
    )
    columns = {
        "slot_count": "size(_dates)",
        "status_one_hot": by_status["status_one_hot"],
        "timeline_len": runs["timeline_len"],
        "total_duration_days": runs["total_duration_days"],
        "days_to_status": by_status["days_to_status"],
        "delta_days": f"transform({later_days}, (day, n) -> coalesce(get(_runs, n).run_days, 0))",
        "phase_durations": array(sequence.phase_durations().values()),
        "prior_construction_flags": array(sequence.prior_construction_flags().values()),
        "status_changes": f"concat(array(greatest(size(_runs) - 1, 0)), {change_intervals})",
        "transition_counts": by_status["transition_counts"],
        **sequence.status_progress(),
        **sequence.observation_spread(),
    }
    return _build_timelines(slots).selectExpr("site_id", *to_select_exprs(columns))
