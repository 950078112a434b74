"""Features derived from the order and timing of a site's statuses.

Each function that returns ``Columns`` defines a feature family over the intermediate columns of
``build_timeline``. Pass any of them to ``add_sequence_features``.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame

from groundshift.functions.sql import (
    Columns,
    append,
    array,
    let,
    literal,
    is_in,
    quote_identifier,
    struct,
)
from groundshift.vocabulary import (
    ACTIVE_WORK_RANKS,
    PHASES,
    SLOT_COUNT,
    SLOTS,
    STATUSES,
    UNKNOWN_STATUS,
    slug,
)


def _first_index(status: str) -> str:
    """Return SQL for a status's first zero-based index, or -1 if absent. Includes undated slots."""
    return f"(int(array_position(_statuses, {literal(status)})) - 1)"


def _first_date(status: str) -> str:
    return f"get(_dates, {_first_index(status)})"


def _days_in_phase(phase: str) -> str:
    """Return SQL for the total days of a phase's completed runs, or null if there are none."""
    condition = f"run.run_days IS NOT NULL AND {is_in('run.status', PHASES[phase])}"
    merge_expr = f"if({condition}, coalesce(days, 0) + run.run_days, days)"
    return f"aggregate(_runs, int(NULL), (days, run) -> {merge_expr})"


def status_flags() -> Columns:
    """One-hot encode the known statuses for each sorted slot, including undated slots."""
    return {
        f"status_{slug(status)}_date{pos}": f"bit_get(_status_bits, {code * SLOT_COUNT + pos})"
        for pos in SLOTS
        for code, status in enumerate(STATUSES)
    }


def run_durations() -> Columns:
    """Compute the run count, days between the first and last run starts, and each run's length."""
    last_start = "try_element_at(_runs, -1).started_on"
    return {
        "timeline_len": "size(_runs)",
        "total_duration_days": f"coalesce(datediff({last_start}, get(_dates, 0)), 0)",
        **{
            f"delta_days_{n + 1}": f"coalesce(get(_runs, {n}).run_days, 0)"
            for n in SLOTS[:-1]
        },
    }


def days_to_status() -> Columns:
    """Compute days from the first observation to each status's first occurrence; -1 if absent."""
    return {
        f"days_to_{slug(status)}": f"coalesce(datediff({_first_date(status)}, get(_dates, 0)), -1)"
        for status in STATUSES
    }


def phase_durations() -> Columns:
    """Compute the days spent in completed runs of each construction phase."""
    return {
        f"phase_days_{phase}": f"coalesce({_days_in_phase(phase)}, 0)"
        for phase in PHASES
    }


def is_seen(status: str) -> str:
    """Return a SQL predicate that checks whether a status occurs in the timeline."""
    return f"{_first_date(status)} IS NOT NULL"


def is_seen_before(first: str, second: str) -> str:
    """Return a SQL predicate that checks that both statuses occur and ``first`` occurs earliest."""
    in_order = f"{_first_index(first)} < {_first_index(second)}"
    return f"{is_seen(first)} AND {is_seen(second)} AND {in_order}"


def prior_construction_flags() -> Columns:
    """Flag whether ``Prior Construction`` occurs, and whether it precedes ``Land Cleared``."""
    prior = "Prior Construction"
    return {
        "prior_construction_present": f"int({is_seen(prior)})",
        "prior_construction_before_cleared": f"int({is_seen_before(prior, 'Land Cleared')})",
    }


def status_changes() -> Columns:
    """Count status changes between observations and compute the interval in days for each."""
    change_intervals = {
        f"days_if_change_{a}_{b}": (
            f"if(_entries > {b} AND get(_statuses, {a}) != get(_statuses, {b}),"
            f" datediff(get(_dates, {b}), get(_dates, {a})), 0)"
        )
        for a, b in pairwise(SLOTS)
    }
    return {
        "change_status_frequency": "greatest(size(_runs) - 1, 0)",
        **change_intervals,
    }


def transition_counts() -> Columns:
    """Count the direct transitions between each pair of different known statuses.

    A transition is a position with the source status followed by a dated one with the target.
    """

    def count_transitions(source: int, target: int) -> str:
        source_bits = f"shiftright(_status_bits, {source * SLOT_COUNT})"
        target_bits = f"shiftright(_status_bits, {target * SLOT_COUNT + 1})"
        return (
            f"bit_count({source_bits} & {target_bits} & _step_bits)"
            if source != target
            else "0"
        )

    return {
        f"tr_{slug(source)}_to_{slug(target)}": count_transitions(
            source_code, target_code
        )
        for source_code, source in enumerate(STATUSES)
        for target_code, target in enumerate(STATUSES)
    }


def status_progress() -> Columns:
    """Compute the duration of active work, the maximum status rank and the net rank change.

    Ranks use the untrimmed status, so a status with surrounding whitespace has rank 0.
    """
    is_active = f"rank >= {ACTIVE_WORK_RANKS.start} AND rank < {ACTIVE_WORK_RANKS.stop}"
    work_dates = f"zip_with(_ranks, _dates, (rank, day) -> if({is_active}, day, NULL))"
    span_days = let("datediff(array_max(work), array_min(work))", work=work_dates)
    return {
        "work_duration_days": f"coalesce({span_days}, 0)",
        "status_rank_max": "coalesce(array_max(_ranks), 0)",
        "status_progression_delta": "coalesce(try_element_at(_ranks, -1) - get(_ranks, 0), 0)",
    }


def observation_spread() -> Columns:
    """Count distinct untrimmed statuses and compute the mean days between observations."""
    unknown = literal(UNKNOWN_STATUS)
    untrimmed = f"transform(slice(_written, 1, _entries), status -> coalesce(status, {unknown}))"
    span_days = "datediff(array_max(_dates), get(_dates, 0))"
    return {
        "unique_status_count": f"size(array_distinct({untrimmed}))",
        "avg_days_between_status": f"coalesce({span_days} / greatest(_entries - 1, 1), 0D)",
    }


ALL_FAMILIES = (
    status_flags,
    run_durations,
    days_to_status,
    phase_durations,
    prior_construction_flags,
    status_changes,
    transition_counts,
    status_progress,
    observation_spread,
)


def sequence_features(*families: Callable[[], Columns]) -> Columns:
    """Return the column expressions for the given feature families (all by default)."""
    return {
        name: sql
        for family in families or ALL_FAMILIES
        for name, sql in family().items()
    }


def add_sequence_features(
    timeline: DataFrame, *families: Callable[[], Columns]
) -> DataFrame:
    """Add the given feature families (all by default) to the output of ``build_timeline``."""
    return append(timeline, sequence_features(*families))


def explode_status_runs(timeline: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per run, with ``keep_cols``. ``run_days`` is null for a site's last run."""
    runs = timeline.selectExpr(*map(quote_identifier, keep_cols), "inline_outer(_runs)")
    return runs.filter("run_pos IS NOT NULL")


def explode_status_transitions(timeline: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per pair of consecutive runs, with the ``days`` between their start dates.

    ``first_at_site`` flags one row per site and status pair, so counting sites needs no distinct.
    """
    is_duplicate = """exists(runs, other -> other.run_pos < n AND other.status = run.status
        AND runs[other.run_pos + 1].status = runs[n + 1].status)"""
    pair = struct(
        from_status="run.status",
        to_status="runs[n + 1].status",
        days="run.run_days",
        first_at_site=f"NOT {is_duplicate}",
    )
    pairs = (
        f"transform(filter(runs, run -> run.run_days IS NOT NULL), (run, n) -> {pair})"
    )
    return timeline.selectExpr(
        *map(quote_identifier, keep_cols), f"inline({let(pairs, runs='_runs')})"
    )


def finished_phases(timeline: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the total ``days`` for each site and ``phase`` with at least one completed run."""
    phases = array(
        struct(phase=literal(phase), days=_days_in_phase(phase)) for phase in PHASES
    )
    return timeline.selectExpr(
        *map(quote_identifier, keep_cols), f"inline({phases})"
    ).filter("days IS NOT NULL")


def status_paths(timeline: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``status_path``, the run statuses joined by `` > ``, for each non-empty timeline."""
    path = "if(_entries > 0, array(concat_ws(' > ', _runs.status)), NULL)"
    return timeline.selectExpr(
        *map(quote_identifier, keep_cols), f"explode({path}) AS status_path"
    )
