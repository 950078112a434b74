"""Clean site outlines: drop empty ones, validate the rest, and repair or replace invalid ones.

Outlines are validated in planar lon/lat coordinates after closing open rings. Spark expressions
find edge intersections and classify problems for outlines of any size. Python only rebuilds those
that need repair or have touching edges, in the same task, so cleaning is one scan with no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.functions import contacts, outline, topology, validity
from groundshift.functions.sql import (
    aggregate,
    append,
    append_with_barrier,
    lookup,
    replace,
    struct,
)
from groundshift.schema import require_columns

COORDINATES = "geom.coordinates"

# Screening compares edges pairwise unless the outline is a single star-shaped ring, so larger
# outlines fall back to the intersection search in ``contacts``.
MAX_SCREENED_VERTICES = 32

# Cleaning outcome for each problem type.
OUTCOMES = {
    "none": "kept",
    "topology": "repaired",
    "degenerate": "replaced",
    "coordinates": "replaced",
}

_PLACEHOLDER = struct(kind="'Point'", coordinates=outline.PLACEHOLDER_GEOMETRY)
_WORKING_COLUMNS = ("_closed", "_screened", "_found", "_traced")


def drop_empty_geometry(sites: DataFrame) -> DataFrame:
    """Keep the sites whose outline has at least one vertex entry, even an invalid one."""
    return require_columns(sites, ["geom"]).filter(outline.has_vertex(COORDINATES))


def screen_outlines(
    sites: DataFrame, max_vertices: int = MAX_SCREENED_VERTICES
) -> DataFrame:
    """Return non-empty sites with their ``_closed`` outline and its problem type in ``_screened``.

    ``_screened`` is null when a full edge intersection search is needed.
    """
    closed = append(
        drop_empty_geometry(sites), {"_closed": outline.close_rings(COORDINATES)}
    )
    problem = f"""CASE
        WHEN {validity.is_star_shaped_ring("_closed")} THEN 'none'
        WHEN NOT {outline.in_degree_range("_closed")} THEN 'coordinates'
        WHEN {validity.has_short_ring("_closed")} THEN 'degenerate'
        WHEN {validity.is_provably_valid("_closed", max_vertices)} THEN 'none'
    END"""
    return append_with_barrier(closed, {"_screened": problem})


def find_contacts(sites: DataFrame) -> DataFrame:
    """Run ``screen_outlines``, then ``contacts.validate_geometry`` on the unresolved outlines.

    The result goes in ``_found``. ``_screened`` stays null only where edges touch or nearly touch.
    """
    validation = f"if(_screened IS NULL, {contacts.validate_geometry('_closed')}, NULL)"
    validated = append_with_barrier(screen_outlines(sites), {"_found": validation})
    return replace(validated, {"_screened": "coalesce(_screened, _found.problem)"})


def _diagnose_outlines(sites: DataFrame, condition: str) -> DataFrame:
    """Add each outline's ``problem``, and the repair result ``_traced`` if ``condition`` holds."""
    repair_args = (
        F.expr(f"if({condition}, {col}, NULL)")
        for col in ("_closed", "_found.contacts")
    )
    with_repairs = find_contacts(sites).withColumn(
        "_traced", topology.repair_geometry(*repair_args)
    )
    return append(with_repairs, {"problem": "coalesce(_traced.problem, _screened)"})


def flag_outlines(sites: DataFrame) -> DataFrame:
    """Add ``problem``, the first failed check, to non-empty sites without repairing them."""
    return _diagnose_outlines(sites, "_screened IS NULL").drop(*_WORKING_COLUMNS)


def replace_bad_geometry(sites: DataFrame) -> DataFrame:
    """Replace unrepairable outlines with the point (0, 0), leaving the others unchanged.

    Unrepairable means a missing, non-finite or out-of-range ordinate, a ring with fewer than three
    distinct vertices, or two overlapping collinear edges. Sites without a vertex are dropped.
    Adds the flags ``nonfinite`` and ``replaced``.
    """
    is_unrepairable = "problem IN ('coordinates', 'degenerate')"
    columns = {
        "geom": f"if({is_unrepairable}, {_PLACEHOLDER}, geom)",
        "nonfinite": outline.has_nonfinite(outline.vertices(COORDINATES)),
        "replaced": is_unrepairable,
    }
    return replace(flag_outlines(sites), columns, drop=["problem"])


def clean_outlines(sites: DataFrame) -> DataFrame:
    """Make every ``geom`` a valid multipolygon with closed rings, or else the point (0, 0).

    Sites without a vertex are dropped. Repair applies the even-odd rule to the site's rings, so a
    bow-tie becomes two triangles. Adds ``problem``, the first failed check, and ``outcome``; see
    ``OUTCOMES``.
    """
    diagnosed = _diagnose_outlines(sites, "_screened IS NULL OR _screened = 'topology'")
    geom = f"""CASE problem
        WHEN 'none' THEN {struct(kind="geom.kind", coordinates="_closed")}
        WHEN 'topology' THEN {struct(kind="'MultiPolygon'", coordinates="_traced.repaired")}
        ELSE {_PLACEHOLDER}
    END"""
    columns = {"geom": geom, "outcome": lookup("problem", OUTCOMES)}
    return replace(diagnosed, columns, drop=_WORKING_COLUMNS)


def count_outcomes(sites: DataFrame, *keys: str) -> DataFrame:
    """Count the outlines that cleaning drops, replaces, repairs and keeps, grouped by ``keys``."""
    empty = sites.filter(f"NOT {outline.has_vertex(COORDINATES)}")
    outcomes = (
        clean_outlines(sites)
        .select(*keys, "outcome")
        .unionByName(empty.select(*keys, F.lit("dropped").alias("outcome")))
    )
    counts = {
        "site_count": "count(*)",
        "dropped_count": "count_if(outcome = 'dropped')",
        "replaced_count": "count_if(outcome = 'replaced')",
        "repaired_count": "count_if(outcome = 'repaired')",
        "valid_count": "count_if(outcome = 'kept')",
    }
    return aggregate(outcomes, keys, counts)


def explode_vertices(sites: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per stored ``vertex``, with its polygon, ring and vertex indices."""
    return (
        sites.selectExpr(
            *keep_cols, f"posexplode_outer({COORDINATES}) AS (polygon_pos, polygon)"
        )
        .selectExpr(
            *keep_cols, "polygon_pos", "posexplode(polygon) AS (ring_pos, ring)"
        )
        .selectExpr(
            *keep_cols,
            "polygon_pos",
            "ring_pos",
            "posexplode(ring) AS (vertex_pos, vertex)",
        )
    )
