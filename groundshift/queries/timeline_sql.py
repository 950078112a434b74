"""DuckDB statements for the queries in ``timeline``."""

from groundshift.queries.common_sql import (
    COLOUR_INDICES,
    STATUS_PHASE_EXPR,
    TAG_CTES,
    TIMELINE_CTES,
    strip_whitespace_sql,
)
from groundshift.vocabulary import (
    BANDS,
    GEOGRAPHY_TAGS,
    PHASES,
    SLOTS,
    STATUS_RANKS,
    STATUSES,
    URBAN_TAGS,
    slug,
)


def _aggregate_by_site(
    source: str, agg_exprs: dict[str, str], ctes: str = TIMELINE_CTES
) -> str:
    """Build a query that aggregates ``source`` to one row for every training site."""
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    return f"""WITH {ctes}
SELECT site_id, {select_list}
FROM (SELECT site_id, urban_type, geography_type FROM train_sites)
LEFT JOIN {source} USING (site_id)
GROUP BY site_id"""


def _value_at_position(expr: str, position: int | str) -> str:
    return f"any_value({expr}) FILTER (place = {position})"


def _coalesce_int(expr: str, default: int = 0) -> str:
    return f"coalesce({expr}, {default})::INT"


def _first_status_position(status: str) -> str:
    return f"min(place) FILTER (status = '{status}')"


_STATUS_RANK_EXPR = "CASE written {} ELSE 0 END".format(
    " ".join(f"WHEN '{status}' THEN {rank}" for status, rank in STATUS_RANKS.items())
)
_ZERO_FILLED_TIMELINE = "(SELECT * REPLACE ({}) FROM timeline)".format(
    ", ".join(
        f"if({band} IS NULL OR isnan({band}), 0, {band}) AS {band}" for band in BANDS
    )
)

PARSE_SLOT_DATES = _aggregate_by_site(
    "slots",
    {f"date{k}": f"any_value(day) FILTER (slot = {k})" for k in SLOTS}
    | {"unparsed_count": _coalesce_int("count(date_text) - count(day)")},
)

SORT_SLOTS = _aggregate_by_site(
    "placed",
    {f"date{k}": _value_at_position("day", k) for k in SLOTS}
    | {f"change_status_date{k}": _value_at_position("raw_status", k) for k in SLOTS}
    | {
        f"img_{band}_date{k}": _value_at_position(band, k)
        for k in SLOTS
        for band in BANDS
    },
)

FORWARD_FILL_STATUS = _aggregate_by_site(
    "placed",
    {f"change_status_date{k}": _value_at_position("written", k) for k in SLOTS}
    | {"filled_count": _coalesce_int("count(written) - count(raw_status)")},
)

SITE_OBSERVATIONS = f"""WITH {TIMELINE_CTES}
SELECT site_id, place AS obs_pos, slot, day AS observed_on, status, {", ".join(BANDS)}
FROM timeline"""

STATUS_RUNS = f"""WITH {TIMELINE_CTES}
SELECT site_id, run_pos, status, started_on, observation_count, run_days FROM runs"""

STATUS_ONE_HOT = _aggregate_by_site(
    f"(SELECT *, {strip_whitespace_sql('written')} AS status FROM placed)",
    {
        f"status_{slug(s)}_date{k}": f"count(*) FILTER (place = {k} AND status = '{s}')::TINYINT"
        for k in SLOTS
        for s in STATUSES
    },
)

RUN_DURATIONS = _aggregate_by_site(
    "runs",
    {
        "timeline_len": _coalesce_int("count(run_pos)"),
        "total_duration_days": _coalesce_int("max(started_on) - min(started_on)"),
    }
    | {
        f"delta_days_{k}": _coalesce_int(f"sum(run_days) FILTER (run_pos = {k - 1})")
        for k in SLOTS[1:]
    },
)

STATUS_CHANGES = _aggregate_by_site(
    "(SELECT * FROM timeline WHERE status <> next_status)",
    {"change_status_frequency": _coalesce_int("count(place)")}
    | {
        f"days_if_change_{k}_{k + 1}": _coalesce_int(
            _value_at_position("next_day - day", k)
        )
        for k in SLOTS[:-1]
    },
)

DAYS_TO_STATUS = _aggregate_by_site(
    "timeline",
    {
        f"days_to_{slug(s)}": _coalesce_int(
            f"min(day) FILTER (status = '{s}') - min(day)", default=-1
        )
        for s in STATUSES
    },
)

PRIOR_CONSTRUCTION_FLAGS = _aggregate_by_site(
    "timeline",
    {
        "prior_construction_present": f"({_first_status_position('Prior Construction')} IS NOT NULL)::INT",
        "prior_construction_before_cleared": _coalesce_int(
            f"({_first_status_position('Prior Construction')} < {_first_status_position('Land Cleared')})::INT"
        ),
    },
)

TRANSITION_COUNTS = _aggregate_by_site(
    "runs",
    {
        "transitions": "[{}]::INT[]".format(
            ", ".join(
                f"count(*) FILTER (status = '{from_status}' AND next_status = '{to_status}')"
                for from_status in STATUSES
                for to_status in STATUSES
            )
        )
    },
)

PHASE_DURATIONS = _aggregate_by_site(
    f"(SELECT *, {STATUS_PHASE_EXPR} AS phase FROM runs)",
    {
        f"phase_days_{p}": _coalesce_int(f"sum(run_days) FILTER (phase = '{p}')")
        for p in PHASES
    },
)

STATUS_PROGRESS = _aggregate_by_site(
    f"(SELECT *, {_STATUS_RANK_EXPR} AS progress, progress >= 30 AND progress < 90 AS busy FROM timeline)",
    {
        "work_duration_days": _coalesce_int(
            "max(day) FILTER (busy) - min(day) FILTER (busy)"
        ),
        "status_rank_max": _coalesce_int("max(progress)"),
        "status_progression_delta": _coalesce_int(
            "arg_max(progress, place) - arg_min(progress, place)"
        ),
    },
)

OBSERVATION_SPREAD = _aggregate_by_site(
    "(SELECT *, coalesce(written, 'Unknown') AS untrimmed FROM timeline)",
    {
        "unique_status_count": _coalesce_int("count(DISTINCT untrimmed)"),
        "avg_days_between_status": "coalesce(avg(next_day - day), 0)",
    },
)

BAND_SERIES = _aggregate_by_site(
    _ZERO_FILLED_TIMELINE,
    {
        f"img_{band}_t{k + 1}": f"coalesce({_value_at_position(band, k)}, 0)"
        for k in SLOTS
        for band in BANDS
    },
)

SPECTRAL_INDICES = _aggregate_by_site(
    _ZERO_FILLED_TIMELINE,
    {
        f"{index}_t{k + 1}": f"if(count(place) > {k}, {_value_at_position(expr, k)}, 0)"
        for k in SLOTS
        for index, expr in COLOUR_INDICES.items()
    },
)

SPECTRAL_DELTAS = _aggregate_by_site(
    _ZERO_FILLED_TIMELINE,
    {
        f"delta_{index}": f"if(count(place) > 1, {_value_at_position(expr, 'entries - 1')} - {_value_at_position(expr, 0)}, 0)"
        for index, expr in COLOUR_INDICES.items()
    },
)

SPLIT_TAGS = f"WITH {TAG_CTES} SELECT site_id, tag_source, tag_pos, tag FROM tags"

MULTI_HOT_TAGS = _aggregate_by_site(
    "tags",
    {
        f"{prefix}_{slug(tag)}": (
            f"(count(*) FILTER (tag_source = '{source}' AND tag = '{tag}') > 0)::TINYINT"
        )
        for prefix, source, known_tags in (
            ("urban", "urban_type", URBAN_TAGS),
            ("geo", "geography_type", GEOGRAPHY_TAGS),
        )
        for tag in known_tags
    },
    TAG_CTES,
)

NEIGHBOURHOOD_FEATURES = _aggregate_by_site(
    "tags",
    {
        "urban_density_score": """coalesce(max(CASE tag
            WHEN 'Rural' THEN 0 WHEN 'Urban Slum' THEN 2 WHEN 'Sparse Urban' THEN 3
            WHEN 'Dense Urban' THEN 4 WHEN 'Industrial' THEN 4 ELSE 1
        END) FILTER (tag_source = 'urban_type'), 1)::TINYINT""",
        "n_urban_tags": "count(*) FILTER (tag_source = 'urban_type' AND tag <> 'N,A')::INT",
        "n_geo_tags": "count(*) FILTER (tag_source = 'geography_type' AND tag <> 'N,A')::INT",
    }
    | {
        flag: f"coalesce(regexp_matches(any_value({column}), '{pattern}'), false)::TINYINT"
        for flag, column, pattern in (
            ("has_water", "geography_type", "River|Lakes|Coastal"),
            ("has_dense_forest", "geography_type", "Dense Forest"),
            ("has_farms", "geography_type", "Farms"),
            ("is_rural", "urban_type", "Rural"),
        )
    },
    TAG_CTES,
)
