"""Conservative SQL validity checks for outlines with well-separated edges.

Edges count as disjoint only if separated by a margin far above rounding error. A true result is
always correct; false only means the outline needs the intersection search in ``contacts``.
"""

from groundshift.functions.outline import bounds, extent
from groundshift.functions.sql import let, struct

EDGES_ARE_ADJACENT = (
    "e.ring = f.ring AND e.polygon = f.polygon AND f.at - e.at IN (1, e.sides - 1)"
)
"""Whether the edge ``e`` and the later edge ``f`` follow each other in a ring."""


def has_short_ring(polygons: str) -> str:
    """Check whether any closed ring is null or has too few vertices to enclose an area."""
    return f"exists({polygons}, polygon -> exists(polygon, ring -> ring IS NULL OR size(ring) < 4))"


def edge_list(polygons: str) -> str:
    """List all edges in order, with their endpoints, polygon, ring, index and ring edge count."""
    edge = struct(
        x="ring[at].x",
        y="ring[at].y",
        to_x="v.x",
        to_y="v.y",
        polygon="polygon_pos",
        ring="ring_pos",
        at="at",
        sides="size(ring) - 1",
    )
    ring_edges = f"transform(slice(ring, 2, size(ring)), (v, at) -> {edge})"
    return f"""flatten(flatten(transform({polygons},
        (polygon, polygon_pos) -> transform(polygon, (ring, ring_pos) -> {ring_edges}))))"""


def side_of_edge(edge: str, x: str, y: str) -> str:
    """Positive if the point lies left of the edge's line, negative if right."""
    e = edge
    return f"(({e}.to_x - {e}.x) * ({y} - {e}.y) - ({e}.to_y - {e}.y) * ({x} - {e}.x))"


def _is_strictly_on_one_side(edge: str, other: str) -> str:
    """Check whether ``other`` lies entirely on one side of the edge's line, beyond ``margin``."""
    start_side = side_of_edge(edge, f"{other}.x", f"{other}.y")
    end_side = side_of_edge(edge, f"{other}.to_x", f"{other}.to_y")
    return f"{start_side} * {end_side} > margin"


def _has_no_self_intersections() -> str:
    """Check that ``edges`` intersect only at vertices shared by adjacent edges of a ring.

    A ring that backtracks also touches itself elsewhere, unless it is a collinear triangle. Most
    pairs are ruled out by their bounding boxes alone.
    """
    orientation = side_of_edge("e", "f.to_x", "f.to_y")
    non_degenerate = f"e.sides > 3 OR f.at = 2 OR pow({orientation}, 2) > margin"
    no_intersection = f"if({EDGES_ARE_ADJACENT}, {non_degenerate}, {_is_strictly_on_one_side('e', 'f')} OR {_is_strictly_on_one_side('f', 'e')})"
    bbox = struct(
        west="least(e.x, e.to_x)",
        east="greatest(e.x, e.to_x) + slack",
        south="least(e.y, e.to_y)",
        north="greatest(e.y, e.to_y) + slack",
        edge="e",
    )
    bboxes_disjoint = (
        "b.west > a.east OR a.west > b.east OR b.south > a.north OR a.south > b.north"
    )
    is_valid_pair = (
        f"{bboxes_disjoint} OR {let(no_intersection, e='a.edge', f='b.edge')}"
    )
    remaining_bboxes = "slice(boxes, n + 2, size(boxes))"
    return let(
        f"array_min(transform(boxes, (a, n) -> forall({remaining_bboxes}, b -> {is_valid_pair})))",
        boxes=f"transform(edges, e -> {bbox})",
    )


def rings_nest_properly() -> str:
    """Check that each hole, but no shell, is inside its own polygon, and no ring is inside another.

    Casts a ray from each ring's first vertex and counts crossings with the other rings. Bit 1 is
    the crossing parity for the ring's own polygon, and bit 2 for all other polygons.
    """
    crosses_ray = f"""(e.y > f.y) != (e.to_y > f.y) AND (e.ring != f.ring OR e.polygon != f.polygon)
        AND ({side_of_edge("e", "f.x", "f.y")} > 0) = (e.to_y > e.y)"""
    toggled_parity = "parity ^ if(e.polygon = f.polygon, 1, 2)"
    parity = f"aggregate(edges, 0, (parity, e) -> if({crosses_ray}, {toggled_parity}, parity))"
    is_single_ring = "edges[0].sides = size(edges)"
    return f"({is_single_ring} OR forall(edges, f -> f.at > 0 OR {parity} = least(f.ring, 1)))"


def is_star_shaped_ring(polygons: str) -> str:
    """Check for a single closed ring of valid coordinates, star-shaped about its bounding box centre.

    If all edges wind in the same direction around a point, for one revolution in total, only
    adjacent edges can meet. This validates most outlines without pairwise edge comparisons. Treat
    a null result as false.
    """
    first_ring = f"get(get({polygons}, 0), 0)"
    cross_product = "(ring[at].x - x0) * (v.y - y0) - (ring[at].y - y0) * (v.x - x0)"
    # A missing ordinate puts a null in `sweeps`, so `array_contains` returns null instead of false.
    has_consistent_winding = """(array_min(sweeps) > margin OR array_max(sweeps) < -margin)
        AND NOT array_contains(sweeps, 0D)"""
    winds_once = "size(filter(ends, (v, at) -> v.y > y0 AND ring[at].y <= y0)) = 1"
    in_range = (
        "greatest(-box.min_lon, box.max_lon, -2 * box.min_lat, 2 * box.max_lat) <= 180"
    )
    is_star_shaped = let(
        f"{in_range} AND {has_consistent_winding} AND {winds_once}",
        ring=first_ring,
        box=struct(**bounds("ring")),
        x0="(box.min_lon + box.max_lon) / 2",
        y0="(box.min_lat + box.max_lat) / 2",
        margin="1e-9D * pow(box.max_lon - box.min_lon + (box.max_lat - box.min_lat), 2) + 1e-100D",
        ends="slice(ring, 2, size(ring))",
        sweeps=f"transform(ends, (v, at) -> {cross_product})",
    )
    is_single_ring = f"size({polygons}) = 1 AND size(get({polygons}, 0)) = 1 AND size({first_ring}) > 3"
    return f"if({is_single_ring}, {is_star_shaped}, false)"


def is_provably_valid(polygons: str, max_vertices: int) -> str:
    """Check that an outline has at most ``max_vertices`` vertices and is provably valid.

    Assumes finite vertices and closed rings.
    """
    is_valid = let(
        f"{_has_no_self_intersections()} AND {rings_nest_properly()}",
        span=f"{extent('points', 'x')} + {extent('points', 'y')}",
        margin="1e-12D * pow(span, 4) + 1e-200D",
        slack="1e-9D * span + 1e-50D",
        edges=edge_list(polygons),
    )
    within_vertex_limit = f"size(points) <= {max_vertices}"
    return let(
        f"{within_vertex_limit} AND {is_valid}", points=f"flatten(flatten({polygons}))"
    )
