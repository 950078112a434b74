"""Expressions for geometries stored as nested arrays of polygons, rings and vertices.

Each expression runs in linear time in the number of vertices.
"""

from groundshift.functions.numbers import is_finite
from groundshift.functions.sql import Columns, let, struct

PLACEHOLDER_GEOMETRY = f"array(array(array({struct(x='0D', y='0D')})))"
"""The point (0, 0), used as a placeholder for geometries that cannot be repaired."""


def rings(polygons: str) -> str:
    """Flatten a geometry into its rings, skipping null polygons."""
    return f"flatten(filter({polygons}, polygon -> polygon IS NOT NULL))"


def vertices(polygons: str) -> str:
    """Flatten a geometry into its vertices, skipping null polygons and rings."""
    return f"flatten(filter({rings(polygons)}, ring -> ring IS NOT NULL))"


def vertex_total(polygons: str) -> str:
    """Count the vertices as stored; 0 for a null geometry."""
    return f"coalesce(array_size({vertices(polygons)}), 0)"


def has_vertex(polygons: str) -> str:
    """Check whether any ring contains a vertex, valid or not. Never null."""
    condition = (
        f"exists({polygons}, polygon -> exists(polygon, ring -> size(ring) > 0))"
    )
    return f"coalesce({condition}, false)"


def has_nonfinite(points: str) -> str:
    """Check whether any vertex or coordinate is null, NaN or infinite."""
    return f"exists({points}, v -> NOT ({is_finite('v.x')} AND {is_finite('v.y')}))"


def in_degree_range(polygons: str) -> str:
    """Check whether every vertex has a valid longitude and latitude. Never null."""
    valid = "coalesce(abs(v.x) <= 180 AND abs(v.y) <= 90, false)"
    all_valid = f"forall({polygons}, polygon -> forall(polygon, ring -> forall(ring, v -> {valid})))"
    return f"coalesce({all_valid}, true)"


def bounds(points: str) -> Columns:
    """Return the longitude/latitude bounding box of the vertices."""
    return {
        "min_lon": f"array_min({points}.x)",
        "min_lat": f"array_min({points}.y)",
        "max_lon": f"array_max({points}.x)",
        "max_lat": f"array_max({points}.y)",
    }


def map_rings(polygons: str, ring_expr: str) -> str:
    """Replace each ``ring`` of a geometry with the result of ``ring_expr``."""
    return f"transform({polygons}, polygon -> transform(polygon, ring -> {ring_expr}))"


def close_rings(polygons: str) -> str:
    """Close open rings by appending their first vertex, and drop polygons with no rings."""
    closed = "if(get(ring, 0) = try_element_at(ring, -1), ring, concat(ring, slice(ring, 1, 1)))"
    return map_rings(f"filter({polygons}, polygon -> size(polygon) > 0)", closed)


def ring_metrics(polygons: str) -> str:
    """Compute area, length and centroid per ring of a valid geometry. Holes have negative area.

    Rings may be open or closed, in either winding order. Vertices are offset by the ring's first
    vertex to avoid catastrophic cancellation in the shoelace sums, since coordinates are very
    large relative to the size of a building.
    """
    initial = struct(
        x="0D", y="0D", twice_area="0D", moment_x="0D", moment_y="0D", length="0D"
    )
    sums = struct(
        x="x",
        y="y",
        twice_area="s.twice_area + swept",
        moment_x="s.moment_x + (s.x + x) * swept",
        moment_y="s.moment_y + (s.y + y) * swept",
        length="s.length + hypot(x - s.x, y - s.y)",
    )
    merge = let(sums, x="v.x - x0", y="v.y - y0", swept="s.x * y - x * s.y")
    finish = struct(
        area="abs(s.twice_area) * if(ring_pos = 0, 0.5D, -0.5D)",
        length="s.length + hypot(s.x, s.y)",
        x="x0 + coalesce(try_divide(s.moment_x, 3 * s.twice_area), 0D)",
        y="y0 + coalesce(try_divide(s.moment_y, 3 * s.twice_area), 0D)",
    )
    agg_expr = f"aggregate(slice(ring, 2, size(ring)), {initial}, (s, v) -> {merge}, s -> {finish})"
    metrics = let(agg_expr, x0="ring[0].x", y0="ring[0].y")
    return f"""flatten(transform({polygons},
        polygon -> transform(polygon, (ring, ring_pos) -> {metrics})))"""


def _sum_over_rings(metrics: str, term: str) -> str:
    return f"aggregate({metrics}, 0D, (total, r) -> total + {term})"


def area(metrics: str) -> str:
    """Compute the total area (shells minus holes) from ``ring_metrics``."""
    return _sum_over_rings(metrics, "r.area")


def perimeter(metrics: str) -> str:
    """Compute the total boundary length, including holes, from ``ring_metrics``."""
    return _sum_over_rings(metrics, "r.length")


def centroid(metrics: str, axis: str) -> str:
    """Compute the centroid's ``x`` or ``y`` from ``ring_metrics``; 0 if there are no rings."""
    origin = f"get({metrics}, 0).{axis}"
    moment = let(_sum_over_rings(metrics, f"r.area * (r.{axis} - base)"), base=origin)
    return (
        f"coalesce({origin} + coalesce(try_divide({moment}, {area(metrics)}), 0D), 0D)"
    )


def farthest_distance(points: str, origin: str) -> str:
    """Return the maximum distance from ``origin`` to any point; 0 if there are no points."""
    distances = f"transform({points}, v -> hypot(v.x - origin.x, v.y - origin.y))"
    return f"coalesce({let(f'array_max({distances})', origin=origin)}, 0D)"


def extent(points: str, axis: str) -> str:
    """Return the range (max minus min) of ``x`` or ``y``; 0 if there are no points."""
    return f"coalesce(array_max({points}.{axis}) - array_min({points}.{axis}), 0D)"


def shell_vertex_count(polygons: str) -> str:
    """Count the vertices in the exterior rings."""
    return f"aggregate({polygons}, 0, (total, polygon) -> total + size(polygon[0]))"
