"""DuckDB SQL for the ``geometry`` queries that do not require a geometry validity check."""

from groundshift.queries.common_sql import VERTEX_COUNT_EXPR

DROP_EMPTY_GEOMETRY = f"""
SELECT site_id, area_id, change_type, geom.kind AS kind,
    len(geom.coordinates)::INT AS polygon_count,
    len(flatten(geom.coordinates))::INT AS ring_count,
    {VERTEX_COUNT_EXPR} AS stored_vertices
FROM train_sites
WHERE {VERTEX_COUNT_EXPR} > 0"""

ADJACENT_SITE_GROUPS = """WITH RECURSIVE boxes AS (
    SELECT site_id, min(v.x) AS west, min(v.y) AS south, max(v.x) AS east, max(v.y) AS north
    FROM (SELECT site_id, unnest(flatten(flatten(geom.coordinates))) AS v FROM train_sites)
    GROUP BY site_id
    HAVING bool_and(coalesce(abs(v.x) <= 180 AND abs(v.y) <= 90, false))
),
touching AS MATERIALIZED (
    SELECT a.site_id, b.site_id AS neighbour
    FROM boxes a JOIN boxes b
        ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
),
reached AS (
    SELECT site_id, site_id AS origin FROM boxes
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (site_id) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT site_id, min(origin) AS group_id FROM reached GROUP BY site_id)"""
