"""DuckDB SQL for the ``reports`` queries."""

from groundshift.queries.common_sql import (
    CLASS_LIST,
    COLOUR_INDICES,
    STATUS_PHASE_EXPR,
    VALID_BANDS_PREDICATE,
    READING_CTES,
    STATUS_LIST,
    TAG_CTES,
    TIMELINE_CTES,
)
from groundshift.vocabulary import BANDS, SLOTS

TRANSITIONS_BY_CLASS = f"""WITH {TIMELINE_CTES}
SELECT change_type, status AS from_status, next_status AS to_status, count(*) AS transition_count,
    count(DISTINCT site_id) AS site_count, avg(run_days) AS mean_days
FROM runs
WHERE change_type IN {CLASS_LIST} AND next_status IS NOT NULL
GROUP BY ALL"""

PHASE_DAYS_BY_CLASS = f"""WITH {TIMELINE_CTES},
totals AS (
    SELECT site_id, change_type, {STATUS_PHASE_EXPR} AS phase, sum(run_days)::DOUBLE AS days
    FROM runs
    WHERE change_type IN {CLASS_LIST} AND run_days IS NOT NULL
    GROUP BY ALL
)
SELECT change_type, phase, count(*) AS site_count, avg(days) AS mean_days,
    median(days) AS median_days
FROM totals
WHERE phase IS NOT NULL
GROUP BY ALL"""

TOP_STATUS_PATHS = f"""WITH {TIMELINE_CTES},
paths AS (
    SELECT site_id, change_type, string_agg(status, ' > ' ORDER BY run_pos) AS status_path
    FROM runs
    WHERE change_type IN {CLASS_LIST}
    GROUP BY ALL
)
SELECT change_type,
    row_number() OVER (PARTITION BY change_type ORDER BY site_count DESC, status_path)::INT
        AS path_rank,
    status_path, site_count, site_count / sum(site_count) OVER (PARTITION BY change_type) AS share
FROM (SELECT change_type, status_path, count(*) AS site_count FROM paths GROUP BY ALL)
QUALIFY path_rank <= 10"""

SPECTRAL_SIGNATURE_BY_STATUS = f"""WITH {TIMELINE_CTES}
SELECT status, count(*) AS observation_count,
    {", ".join(f"avg({expr}) AS mean_{index}" for index, expr in COLOUR_INDICES.items())}
FROM timeline
WHERE {VALID_BANDS_PREDICATE}
GROUP BY status"""

STATUS_FORECAST = f"""WITH RECURSIVE {TIMELINE_CTES},
listed AS (SELECT unnest({STATUS_LIST}) AS status),
moves AS (
    SELECT status AS here, next_status, count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
    FROM runs
    WHERE status IN {STATUS_LIST} AND next_status IN {STATUS_LIST} AND status <> 'Operational'
    GROUP BY status, next_status
),
walk AS (
    SELECT status, 0 AS step_count, status AS here, 1::DOUBLE AS chance FROM listed
    UNION ALL
    SELECT status, step_count + 1, coalesce(next_status, here), sum(chance * coalesce(share, 1))
    FROM walk LEFT JOIN moves USING (here)
    WHERE step_count < 20
    GROUP BY ALL
)
SELECT status, step_count,
    coalesce(sum(chance) FILTER (here = 'Operational'), 0) AS operational_chance
FROM walk
WHERE step_count > 0
GROUP BY ALL"""

TAG_CLASS_SHARES = f"""WITH {TAG_CTES}
SELECT *, site_count / sum(site_count) OVER (PARTITION BY tag_source, tag) AS share
FROM (
    SELECT tag_source, tag, change_type, count(DISTINCT site_id) AS site_count
    FROM tags
    WHERE change_type IN {CLASS_LIST}
    GROUP BY ALL
)"""

_SLOT_PIVOT_COLUMNS = [
    *((f"date{slot}", "strftime(observed_at, '%d-%m-%Y')", slot) for slot in SLOTS),
    *((f"change_status_date{slot}", "change_status", slot) for slot in SLOTS),
    *((f"img_{band}_date{slot + 1}", band, slot) for slot in SLOTS for band in BANDS),
]

FEED_TO_SLOTS = f"""WITH days AS (
    SELECT * FROM observation_feed
    WHERE site_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, observed_at::DATE ORDER BY observed_at DESC, observation_id DESC
    ) = 1
),
slotted AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY observed_at) - 1
        - greatest(count(*) OVER (PARTITION BY site_id) - 5, 0) AS slot
    FROM days
)
SELECT site_id, count(*) AS observed_days,
    {", ".join(f"any_value({expr}) FILTER (slot = {slot}) AS {name}" for name, expr, slot in _SLOT_PIVOT_COLUMNS)}
FROM slotted
GROUP BY site_id"""

FEED_STATUS_RUNS = f"""WITH {READING_CTES},
numbered AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM last_status) OVER (
        PARTITION BY site_id ORDER BY observed_at, observation_id
    ) - 1 AS run_pos
    FROM readings
)
SELECT *,
    (lead(started_on) OVER (PARTITION BY site_id ORDER BY run_pos) - started_on)::INT AS run_days
FROM (
    SELECT site_id, run_pos, status, min(observed_at)::DATE AS started_on,
        count(*) AS observation_count
    FROM numbered
    GROUP BY ALL
)"""

MONTHLY_STATUS_STOCK = f"""WITH {READING_CTES},
known AS (
    SELECT *, date_trunc('month', observed_at) AS read_in
    FROM readings
    WHERE change_status IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(read_in), max(read_in), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM known
),
standing AS (
    SELECT site_id, month_start, arg_max(status, (observed_at, observation_id)) AS status
    FROM known JOIN months ON read_in <= month_start
    GROUP BY ALL
)
SELECT month_start, status, count(*) AS site_count,
    count(*) FILTER (status IS DISTINCT FROM earlier) AS entered_count
FROM (
    SELECT *, lag(status) OVER (PARTITION BY site_id ORDER BY month_start) AS earlier FROM standing
)
GROUP BY ALL"""

# The exact distinct counts that ``approx_active_sites`` estimates.
EXACT_ACTIVE_SITES = f"""WITH {READING_CTES}
SELECT phase, coalesce(month, 'all') AS period, count(DISTINCT site_id) AS sites
FROM (
    SELECT site_id, {STATUS_PHASE_EXPR} AS phase, strftime(observed_at, '%Y-%m') AS month
    FROM readings
    WHERE change_status IS NOT NULL
)
WHERE phase IS NOT NULL
GROUP BY GROUPING SETS ((phase, month), (phase))"""
