"""DuckDB SQL for the current site snapshot after merging all revisions."""

from groundshift.queries.common_sql import VERTEX_COUNT_EXPR
from groundshift.schema import SITE_PROPERTIES

MERGE_SITE_REVISIONS = f"""
SELECT site_id, revision_id, area_id, {VERTEX_COUNT_EXPR} AS stored_vertices,
    {", ".join(SITE_PROPERTIES)}, change_type
FROM (
    SELECT * FROM (SELECT * FROM site_revisions UNION ALL BY NAME SELECT * FROM train_sites)
    QUALIFY row_number() OVER (
        PARTITION BY site_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
WHERE withdrawn IS NOT TRUE"""
