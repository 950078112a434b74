"""Size and shape of cleaned outlines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.functions import outline, projection
from groundshift.functions.hull import convex_hull_metrics
from groundshift.functions.sql import append, append_with_barrier, struct
from groundshift.operators.outlines import COORDINATES, clean_outlines
from groundshift.operators.zones import utm_epsg_from_sites
from groundshift.workspace import observe_count

# A placeholder is measured as an outline without polygons, for which every measure is 0.
_SHAPE = f"if(outcome = 'replaced', array(), {COORDINATES})"

_CENTRE = struct(x=outline.centroid("_rings", "x"), y=outline.centroid("_rings", "y"))
_FEATURES = {
    "area_sqm": "_area",
    "perimeter_m": "_perimeter",
    "compactness": "coalesce(try_divide(4 * pi() * _area, _perimeter * _perimeter), 0D)",
    "length_m": "_hull.length",
    "width_m": "_hull.width",
    "aspect_ratio": "coalesce(try_divide(_hull.length, _hull.width), 0D)",
    "centroid_lon": outline.centroid("_degree_rings", "x"),
    "centroid_lat": outline.centroid("_degree_rings", "y"),
    "convex_area": "_hull.area",
    "bbox_height": outline.extent("_corners", "y"),
    "bbox_width": outline.extent("_corners", "x"),
    "num_vertices": outline.shell_vertex_count("_shape"),
    "max_radius": outline.farthest_distance("_corners", _CENTRE),
}

GEOMETRY_COLUMNS = tuple(_FEATURES)


def _project_to_metres(shape: str, epsg: str) -> str:
    """The projected shape, with open rings so that no vertex is converted twice."""
    corners = "slice(ring, 1, size(ring) - 1)"
    return outline.map_rings(
        shape, f"transform({corners}, v -> {projection.to_utm('v', epsg)})"
    )


def add_shape_features(cleaned: DataFrame, epsg: int | str) -> DataFrame:
    """Add the 13 ``GEOMETRY_COLUMNS`` to the output of ``clean_outlines``.

    ``epsg`` is the code of a UTM zone, or a column that holds one. The centroid stays in degrees;
    all else is measured in that zone's metres. Measures that are not selected later cost nothing.
    """
    shaped = append(cleaned, {"_shape": _SHAPE})
    projected = append_with_barrier(
        shaped, {"_metres": _project_to_metres("_shape", str(epsg))}
    )
    parts = {
        "_corners": "flatten(flatten(_metres))",
        "_rings": outline.ring_metrics("_metres"),
        "_degree_rings": outline.ring_metrics("_shape"),
    }
    totals = {
        "_area": outline.area("_rings"),
        "_perimeter": outline.perimeter("_rings"),
    }
    staged = append(append(projected, parts), totals)
    staged = staged.withColumn("_hull", convex_hull_metrics(F.col("_corners")))
    return append(staged, _FEATURES).drop("_shape", "_metres", "_hull", *parts, *totals)


def add_planar_measures(cleaned: DataFrame) -> DataFrame:
    """Add what can be said of the output of ``clean_outlines`` without projecting it."""
    shaped = append(cleaned, {"_shape": _SHAPE})
    staged = append(shaped, {"_degree_rings": outline.ring_metrics("_shape")})
    measures = {
        "polygon_count": "size(_shape)",
        "hole_count": "size(flatten(_shape)) - size(_shape)",
        "area_deg2": outline.area("_degree_rings"),
        "boundary_deg": outline.perimeter("_degree_rings"),
        **{
            name: _FEATURES[name]
            for name in ("centroid_lon", "centroid_lat", "num_vertices")
        },
    }
    return append(staged, measures).drop("_shape", "_degree_rings")


def add_local_zone(cleaned: DataFrame) -> DataFrame:
    """Add ``local_epsg``, the UTM zone at the centre of a site's own bounds; null if replaced."""
    own_zone = projection.utm_epsg(**outline.bounds("_points"))
    points = append(cleaned, {"_points": f"flatten(flatten({_SHAPE}))"})
    return append_with_barrier(points, {"local_epsg": own_zone}).drop("_points")


def add_zone_distortion(cleaned: DataFrame, table_epsg: int) -> DataFrame:
    """Add each site's area and perimeter in its own zone, and ``area_ratio``.

    The ratio is the area in the zone ``table_epsg`` over the local one. It grows with the square
    of a site's distance from that zone.
    """
    shaped = append(add_local_zone(cleaned), {"_shape": _SHAPE})
    rings = {
        "_local": outline.ring_metrics(_project_to_metres("_shape", "local_epsg")),
        "_table": outline.ring_metrics(_project_to_metres("_shape", str(table_epsg))),
    }
    measures = {
        "local_area_sqm": outline.area("_local"),
        "local_perimeter_m": outline.perimeter("_local"),
        "area_ratio": f"try_divide({outline.area('_table')}, {outline.area('_local')})",
    }
    return append(append(shaped, rings), measures).drop("_shape", *rings)


def measure_sites(sites: DataFrame, epsg: int | None = None) -> DataFrame:
    """Clean the outlines and add the shape features, by default in the table's own zone."""
    return add_shape_features(clean_outlines(sites), epsg or utm_epsg_from_sites(sites))


def observe_replaced(measured: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``observe_count`` for the placeholders among measured sites, which alone have no vertex."""
    return observe_count(measured, "num_vertices = 0")
