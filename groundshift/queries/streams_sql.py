"""DuckDB statements for the results of the ``streams`` queries once all input is processed."""

from groundshift.queries.common_sql import (
    COLOUR_INDICES,
    VALID_BANDS_PREDICATE,
    READING_CTES,
    STATUS_LIST,
    build_metric_ctes,
)

STREAM_CURRENT_STATUS = f"""WITH {READING_CTES}
SELECT site_id, arg_max(status, (observed_at, observation_id)) AS status,
    max(observed_at::DATE) FILTER (change_status IS NOT NULL) AS status_on,
    min(observed_at)::DATE AS first_seen_on, max(observed_at)::DATE AS last_seen_on,
    count(*) AS observation_count
FROM readings
GROUP BY site_id"""

STREAM_STATUS_TRANSITIONS = f"""WITH {READING_CTES}
SELECT last_status AS from_status, status AS to_status, count(*) AS transition_count,
    count(DISTINCT site_id) AS site_count
FROM readings
WHERE status <> last_status AND status IN {STATUS_LIST} AND last_status IN {STATUS_LIST}
GROUP BY ALL"""

STREAM_MONTHLY_SPECTRAL = f"""WITH areas AS (
    SELECT site_id, area_id FROM train_sites
    UNION ALL
    SELECT site_id, area_id FROM test_sites ANTI JOIN train_sites USING (site_id)
)
SELECT area_id, date_trunc('month', observed_at)::DATE AS month_start,
    count(*) AS observation_count,
    avg({COLOUR_INDICES["brightness"]}) AS mean_brightness,
    avg({COLOUR_INDICES["texture"]}) AS mean_texture,
    avg({COLOUR_INDICES["exg"]}) AS mean_exg
FROM (SELECT DISTINCT * FROM observation_feed) JOIN areas USING (site_id)
WHERE area_id IS NOT NULL AND observed_at IS NOT NULL AND {VALID_BANDS_PREDICATE}
GROUP BY ALL"""

STREAM_RUN_METRICS = f"WITH {build_metric_ctes('run_name')} SELECT * FROM metrics"
