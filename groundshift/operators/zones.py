"""Choosing the UTM zone in which a table of sites is measured, and converting coordinates."""

import logging

from pyspark.sql import DataFrame

from groundshift.functions import outline, projection
from groundshift.functions.sql import (
    Columns,
    aggregate,
    append,
    append_with_barrier,
    to_select_exprs,
    replace,
    struct,
)
from groundshift.operators.outlines import (
    COORDINATES,
    replace_bad_geometry,
    screen_outlines,
    explode_vertices,
)

log = logging.getLogger(__name__)

BOUND_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

# The zone of the placeholder point, which also serves a table that has nothing to measure.
_ORIGIN_ZONE_EPSG = 32631


def site_extents(sites: DataFrame, *keep: str) -> DataFrame:
    """The bounds of each non-empty site, all 0 where the outline is ``replaced``."""
    swapped = replace_bad_geometry(sites.select(*keep, "geom"))
    points = append(swapped, {"_points": outline.vertices(COORDINATES)})
    return points.selectExpr(
        *keep, "replaced", *to_select_exprs(outline.bounds("_points"))
    )


def _total_bounds(counted: str = "true", as_origin: str = "false") -> Columns:
    """Aggregates over the bounds of the ``counted`` sites, and over (0, 0) for some others."""
    return {
        name: f"{extreme}(CASE WHEN {counted} THEN {name} WHEN {as_origin} THEN 0D END)"
        for name, extreme in zip(BOUND_COLUMNS, ("min", "min", "max", "max"))
    }


def estimate_utm_zone(extents: DataFrame, *keys: str) -> DataFrame:
    """Total bounds of ``site_extents`` per group of ``keys``, and the zone at their centre.

    Placeholder points count towards the bounds, so one bad outline can move a whole table's zone.
    ``epsg_without_placeholders`` shows whether that happened.
    """
    epsg = projection.utm_epsg(**_total_bounds())
    columns = {
        **_total_bounds(),
        "zone": f"{epsg} % 100",
        "epsg": epsg,
        "epsg_without_placeholders": projection.utm_epsg(
            **_total_bounds("NOT replaced")
        ),
        "replaced_count": "count_if(replaced)",
    }
    return aggregate(extents, keys, columns)


def log_replaced_count(count: int) -> None:
    """Log how many outlines gave way to the placeholder."""
    level = logging.WARNING if count else logging.INFO
    log.log(
        level, "Replaced %d outlines that are beyond repair by the point (0, 0)", count
    )


def utm_epsg_from_extents(extents: DataFrame) -> int:
    """The EPSG code for a table of ``site_extents``. Runs a job, and reports replaced outlines."""
    ((epsg, replaced),) = (
        estimate_utm_zone(extents).select("epsg", "replaced_count").collect()
    )
    log_replaced_count(replaced)
    return epsg or _ORIGIN_ZONE_EPSG


def utm_epsg_from_sites(sites: DataFrame) -> int:
    """The EPSG code of the one zone for a table of sites. Runs a job that reads only the outlines.

    Only the simplest outlines are judged at first. Each of the others counts either as it is or as
    the placeholder, which puts the centre of the bounds between two corners. Nearly always both lie
    in one zone; if not, all outlines are judged.
    """
    screened = screen_outlines(sites, max_vertices=5)
    points = screened.selectExpr("_screened", "flatten(flatten(_closed)) AS _points")
    boxes = points.selectExpr("_screened", *to_select_exprs(outline.bounds("_points")))
    # A site in doubt takes part twice: as it is, and as the placeholder.
    fates = "if(_screened IS NULL, array(false, true), array(_screened != 'none'))"
    cases = boxes.selectExpr(
        "*", "_screened IS NOT NULL AS sure", f"explode({fates}) AS replaced"
    )
    inner = list(_total_bounds("sure AND NOT replaced", "sure AND replaced").values())
    outer = list(_total_bounds("NOT replaced", "replaced").values())
    ((south_west, north_east),) = cases.selectExpr(
        projection.utm_epsg(*outer[:2], *inner[2:]),
        projection.utm_epsg(*inner[:2], *outer[2:]),
    ).collect()
    if south_west is not None and south_west == north_east:
        return south_west
    return utm_epsg_from_extents(site_extents(sites))


def project_vertices(sites: DataFrame, epsg: int, *keep: str) -> DataFrame:
    """One row per stored vertex with its easting and northing. Replaced outlines give none."""
    points = explode_vertices(replace_bad_geometry(sites).filter("NOT replaced"), *keep)
    places = [name for name in points.columns if name != "vertex"]
    for name, step in projection.utm_steps("vertex", str(epsg)).items():
        points = append(points, {name: step})
    return points.selectExpr(*places, f"{epsg} AS epsg", "easting", "northing")


def to_wgs84(sites: DataFrame, epsg_column: str = "epsg") -> DataFrame:
    """Convert each ``geom`` to degrees from the system that its row names.

    Vertices in an unsupported system become null, so cleaning replaces those outlines.
    """
    ring = f"transform(ring, v -> {projection.to_degrees('v', epsg_column)})"
    geom = struct(kind="geom.kind", coordinates=outline.map_rings(COORDINATES, ring))
    converted = append_with_barrier(sites, {"_degrees": geom})
    return replace(converted, {"geom": "_degrees"}, drop=["_degrees"])
