"""Shared DuckDB SQL fragments, based on long-format tables and window functions."""

from groundshift.vocabulary import BANDS, CLASSES, PHASES, SLOTS, STATUSES


def strip_whitespace_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


STATUS_LIST = str(list(STATUSES))
CLASS_LIST = str(list(CLASSES))

STATUS_PHASE_EXPR = "CASE {} END".format(
    " ".join(
        f"WHEN status IN {list(statuses)} THEN '{phase}'"
        for phase, statuses in PHASES.items()
    )
)

COLOUR_INDICES = {
    "brightness": "0.299 * red_mean + 0.587 * green_mean + 0.114 * blue_mean",
    "texture": "(red_std + green_std + blue_std) / 3",
    "exg": "2 * green_mean - red_mean - blue_mean",
    "saturation": """(greatest(red_mean, green_mean, blue_mean)
        - least(red_mean, green_mean, blue_mean))
        / nullif(greatest(red_mean, green_mean, blue_mean) + 1e-6, 0)""",
    "exr": "1.4::DOUBLE * red_mean - green_mean",
}

# Check for NaN explicitly: DuckDB can optimize away a range predicate based on Parquet min/max
# statistics, which exclude NaN.
VALID_BANDS_PREDICATE = " AND ".join(
    f"{band} BETWEEN 0 AND 255 AND NOT isnan({band})" for band in BANDS
)

_UNPIVOT_SLOTS_SQL = " UNION ALL ".join(
    f"""SELECT site_id, change_type, {slot} AS slot, date{slot} AS date_text,
        change_status_date{slot} AS raw_status,
        {", ".join(f"img_{band}_date{slot + 1} AS {band}" for band in BANDS)}
    FROM train_sites""" for slot in SLOTS
)

# `placed` ranks each site's slots by date, `timeline` keeps those with a valid date, and `runs`
# keeps the first row of each run of consecutive equal statuses.
TIMELINE_CTES = f"""
slots AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_text, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
            AND right(date_text, 4) BETWEEN '1678' AND '2261'
        THEN try_strptime(date_text, '%d-%m-%Y')::DATE
    END AS day
    FROM ({_UNPIVOT_SLOTS_SQL})
),
placed AS (
    SELECT *, (row_number() OVER by_date - 1)::INT AS place, CASE
        WHEN count(day) OVER (PARTITION BY site_id) = 0 THEN raw_status
        ELSE last_value(raw_status IGNORE NULLS) OVER by_date
    END AS written
    FROM slots
    WINDOW by_date AS (PARTITION BY site_id ORDER BY day NULLS LAST, slot)
),
timeline AS (
    SELECT *, lead(status) OVER in_order AS next_status, lead(day) OVER in_order AS next_day,
        lag(status) OVER in_order AS last_status, count(*) OVER (PARTITION BY site_id) AS entries
    FROM (SELECT *, {strip_whitespace_sql("coalesce(written, 'Unknown')")} AS status FROM placed)
    WHERE day IS NOT NULL
    WINDOW in_order AS (PARTITION BY site_id ORDER BY place)
),
runs AS (
    SELECT site_id, change_type, status, day AS started_on,
        (row_number() OVER in_order - 1)::INT AS run_pos,
        (coalesce(lead(place) OVER in_order, entries) - place)::INT AS observation_count,
        (lead(day) OVER in_order - day)::INT AS run_days,
        lead(status) OVER in_order AS next_status
    FROM timeline
    WHERE status IS DISTINCT FROM last_status
    WINDOW in_order AS (PARTITION BY site_id ORDER BY place)
)"""

TAG_CTES = f"""
tag_lists AS (
    SELECT site_id, change_type, 'urban_type' AS tag_source, urban_type AS tags FROM train_sites
    UNION ALL
    SELECT site_id, change_type, 'geography_type', geography_type FROM train_sites
),
pieces AS (
    SELECT site_id, change_type, tag_source, unnest(parts) AS piece,
        generate_subscripts(parts, 1) AS piece_pos
    FROM (
        SELECT *, if({strip_whitespace_sql("tags")} = 'N,A', ['N,A'], string_split(tags, ',')) AS parts
        FROM tag_lists
    )
),
tags AS (
    SELECT site_id, change_type, tag_source, {strip_whitespace_sql("piece")} AS tag,
        (row_number() OVER (PARTITION BY site_id, tag_source ORDER BY piece_pos) - 1)::INT
            AS tag_pos
    FROM pieces
    WHERE {strip_whitespace_sql("piece")} <> ''
)"""

# Deduplicate observations and forward-fill missing statuses per site.
READING_CTES = f"""
readings AS (
    SELECT *, lag(status) OVER (PARTITION BY site_id ORDER BY observed_at, observation_id)
        AS last_status
    FROM (
        SELECT *, coalesce(last_value({strip_whitespace_sql("change_status")} IGNORE NULLS) OVER (
            PARTITION BY site_id ORDER BY observed_at, observation_id
        ), 'Unknown') AS status
        FROM (
            SELECT DISTINCT observation_id, site_id, observed_at, change_status
            FROM observation_feed
            WHERE site_id IS NOT NULL AND observed_at IS NOT NULL
        )
    )
)"""

VERTEX_COUNT_EXPR = "coalesce(len(flatten(flatten(geom.coordinates))), 0)::INT"

PREDICTION_CTES = """
predictions AS (
    SELECT *, CASE
        WHEN len(probabilities) = 6 AND len([p FOR p IN probabilities IF isfinite(p)]) = 6
        THEN (list_position(probabilities, list_max(probabilities)) - 1)::INT
    END AS predicted_class
    FROM class_scores
),
judged AS (
    SELECT * FROM predictions
    WHERE fold IS NOT NULL AND true_class BETWEEN 0 AND 5 AND predicted_class IS NOT NULL
)"""


def build_metric_ctes(group_keys: str) -> str:
    """Build the ``per_class`` and ``metrics`` CTEs, grouped by ``group_keys``."""
    return f"""{PREDICTION_CTES},
per_class AS (
    SELECT {group_keys}, class_code::INT AS class_code,
        count(*) FILTER (true_class = class_code) AS support,
        count(*) FILTER (predicted_class = class_code) AS predicted,
        count(*) FILTER (true_class = class_code AND predicted_class = class_code) AS correct,
        coalesce(correct / nullif(predicted, 0), 0) AS class_precision,
        coalesce(correct / nullif(support, 0), 0) AS class_recall,
        coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1
    FROM (SELECT *, unnest(range(6)) AS class_code FROM judged)
    GROUP BY {group_keys}, class_code
),
metrics AS (
    SELECT {group_keys}, sum(support)::BIGINT AS row_count,
        sum(correct) / sum(support) AS accuracy,
        avg(class_recall) FILTER (support > 0) AS balanced_accuracy,
        sum(f1 * support) / sum(support) AS weighted_f1,
        avg(f1) FILTER (support > 0 OR predicted > 0) AS macro_f1
    FROM per_class
    GROUP BY {group_keys}
)"""
