"""DuckDB SQL for the ``learning`` queries that need neither geometry operations nor a model."""

from groundshift.queries.common_sql import CLASS_LIST, VERTEX_COUNT_EXPR
from groundshift.schema import INPUT_BAND_COLUMNS

ENCODE_LABEL = f"""
SELECT site_id, change_type,
    (list_position({CLASS_LIST}, change_type) - 1)::BIGINT AS target_change_type
FROM train_sites"""

CLASS_COUNT = f"""WITH counts AS (
    SELECT class_code, class_name, count(site_id) AS site_count
    FROM (SELECT unnest(range(6))::INT AS class_code, unnest({CLASS_LIST}) AS class_name)
    LEFT JOIN train_sites ON change_type = class_name AND {VERTEX_COUNT_EXPR} > 0
    GROUP BY ALL
)
SELECT *, coalesce(site_count / nullif(sum(site_count) OVER (), 0), 0) AS share,
    max(class_code) FILTER (site_count > 0) OVER () + 1 AS num_classes
FROM counts"""

PREDICTION_IDS = f"""
SELECT site_id, if(kept, count(*) FILTER (kept) OVER (ORDER BY site_id) - 1, NULL) AS id
FROM (SELECT site_id, {VERTEX_COUNT_EXPR} > 0 AS kept FROM test_sites)"""

_SANITIZED_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN greatest(least({name}, 1e12), -1e12) ELSE 0 END AS {name}"
    for name in INPUT_BAND_COLUMNS
)

SANITIZE_FEATURES = f"""
SELECT 'train' AS dataset, site_id, {_SANITIZED_COLUMNS} FROM train_sites
UNION ALL
SELECT 'test', site_id, {_SANITIZED_COLUMNS} FROM test_sites"""
