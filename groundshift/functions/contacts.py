"""Spark SQL expressions that detect edge intersections within a geometry of any size.

Each geometry is already a single row, so its edges are self-joined within that row without a
shuffle. Bounding boxes over consecutive edges form a bounding volume hierarchy. Each edge traverses
it to find the few nearby edges with a higher index, which takes O(n log n) time and O(n) memory.

Rounding errors can only cause edges to be classified as ``close``. All other results are exact.
"""

from groundshift.functions.outline import extent, map_rings
from groundshift.functions.sql import let, struct
from groundshift.functions.validity import (
    EDGES_ARE_ADJACENT,
    edge_list,
    rings_nest_properly,
    side_of_edge,
)

_FAN_OUT = 4

_EDGE_VECTOR = {"dx": "e.to_x - e.x", "dy": "e.to_y - e.y"}


def _edge_bounding_boxes() -> str:
    """Build a bounding box for each of the ``edges``; ``last`` is the box's highest edge index.

    Boxes are rotated to the dominant edge direction. Axis-aligned boxes would all overlap for
    closely spaced diagonal edges.
    """

    def sum_over_edges(term: str) -> str:
        return (
            f"aggregate(edges, 0D, (total, e) -> total + {let(term, **_EDGE_VECTOR)})"
        )

    def rotate(x: str, y: str) -> tuple[str, str]:
        dx = f"({x} - edges[0].x)"
        dy = f"({y} - edges[0].y)"
        return f"cosine * {dx} + sine * {dy}", f"cosine * {dy} - sine * {dx}"

    bounds = {}
    for axis, start, end in zip("uv", rotate("e.x", "e.y"), rotate("e.to_x", "e.to_y")):
        bounds[f"min_{axis}"] = f"least({start}, {end}) - slack"
        bounds[f"max_{axis}"] = f"greatest({start}, {end}) + slack"
    tan_2theta = f"try_divide({sum_over_edges('2 * dx * dy')}, {sum_over_edges('dx * dx - dy * dy')})"
    return let(
        f"transform(edges, (e, n) -> {struct(**bounds, last='n', place='n')})",
        angle=f"coalesce(atan({tan_2theta}), pi() / 2) / 2",
        cosine="cos(angle)",
        sine="sin(angle)",
        slack=f"1e-12D * ({extent('edges', 'x')} + {extent('edges', 'y')}) + 1e-300D",
    )


def _bbox_tree_levels() -> str:
    """Build the tree levels, ordered from the top-level boxes down to the per-edge leaves."""
    bounds = {
        f"{agg}_{axis}": f"array_{agg}(run.{agg}_{axis})"
        for axis in "uv"
        for agg in ("min", "max")
    }
    parent_box = let(
        struct(**bounds, last="array_max(run.last)", place="place"),
        run=f"slice(levels[0], first, {_FAN_OUT})",
    )
    parents = f"transform(sequence(1, size(levels[0]), {_FAN_OUT}), (first, place) -> {parent_box})"
    height = f"int(log({_FAN_OUT}, size(edges)))"
    return f"""aggregate(array_repeat(0, {height}), array({_edge_bounding_boxes()}),
        (levels, nothing) -> concat(array({parents}), levels))"""


def _later_overlapping_boxes(query_box: str) -> str:
    """Find the leaf boxes that overlap ``query_box`` and have a higher edge index."""
    overlap = (
        f"b.min_{a} <= {query_box}.max_{a} AND {query_box}.min_{a} <= b.max_{a}"
        for a in "uv"
    )
    children = f"slice(level, parent.place * {_FAN_OUT} + 1, {_FAN_OUT})"
    candidates = f"filter({children}, b -> b.last > {query_box}.last AND {' AND '.join(overlap)})"
    return f"""aggregate(levels, slice(levels[0], 1, 1),
        (parents, level) -> flatten(transform(parents, parent -> {candidates})))"""


def _edges_trivially_overlap() -> str:
    """Check, using only comparisons, if ``e`` and ``f`` coincide or overlap parallel to an axis."""

    def overlap_along(axis: str, other_axis: str) -> str:
        collinear = " AND ".join(
            f"e.{other_axis} = {end}{other_axis}" for end in ("e.to_", "f.", "f.to_")
        )
        low, high = (
            ", ".join(f"{func}({edge}.{axis}, {edge}.to_{axis})" for edge in "ef")
            for func in ("least", "greatest")
        )
        return f"({collinear} AND greatest({low}) < least({high}))"

    def endpoints_match(start: str, end: str) -> str:
        conditions = (
            f"e.{axis} = {start}{axis} AND e.to_{axis} = {end}{axis}" for axis in "xy"
        )
        return f"({' AND '.join(conditions)})"

    coincident = endpoints_match("f.", "f.to_"), endpoints_match("f.to_", "f.")
    return " OR ".join([overlap_along("x", "y"), overlap_along("y", "x"), *coincident])


def _intersection_type() -> str:
    """Classify the intersection of edges ``e`` and ``f``.

    The result is null for disjoint edges and for adjacent edges that only share their endpoint.
    """

    def orientation_sign(edge: str, point: str) -> str:
        orientation = side_of_edge(edge, f"{point}x", f"{point}y")
        return let("if(abs(turn) > margin, signum(turn), 0)", turn=orientation)

    scale = " + ".join(
        f"abs({edge}.to_{axis} - {edge}.{axis})" for edge in "ef" for axis in "xy"
    )
    same_direction = (
        "(e.to_x - e.x) * (f.to_x - f.x) + (e.to_y - e.y) * (f.to_y - f.y) > 0"
    )
    type_expr = f"""CASE
        WHEN f_start * f_end > 0 OR e_start * e_end > 0 THEN NULL
        WHEN {EDGES_ARE_ADJACENT} AND (f_start != 0 OR f_end != 0 OR {same_direction}) THEN NULL
        WHEN f_start * f_end < 0 AND e_start * e_end < 0 THEN 'crossing'
        WHEN {_edges_trivially_overlap()} THEN 'stretch'
        ELSE 'close'
    END"""
    return let(
        type_expr,
        margin=f"1e-12D * pow({scale}, 2) + 1e-300D",
        f_start=orientation_sign("e", "f."),
        f_end=orientation_sign("e", "f.to_"),
        e_start=orientation_sign("f", "e."),
        e_end=orientation_sign("f", "e.to_"),
    )


def _find_intersections() -> str:
    intersection = struct(a="own.place", b="near.place", kind=_intersection_type())
    edge_pair = let(intersection, e="edges[own.place]", f="edges[near.place]")
    pairs = f"transform({_later_overlapping_boxes('own')}, near -> {edge_pair})"
    by_edge = f"transform(element_at(levels, -1), own -> filter({pairs}, c -> c.kind IS NOT NULL))"
    return let(f"flatten({by_edge})", levels=_bbox_tree_levels())


def validate_geometry(polygons: str) -> str:
    """Return ``contacts`` and ``problem`` for a geometry with finite vertices and closed rings.

    Each contact holds two zero-based edge indices ``a`` and ``b`` (skipping zero-length edges) and
    a ``kind``: ``crossing`` for a proper intersection, ``stretch`` for a collinear overlap, or
    ``close`` if exact arithmetic is needed to decide. ``problem`` is null when the result depends
    on a ``close`` pair.
    """
    deduplicated = map_rings(
        polygons, "filter(ring, (v, at) -> at = 0 OR v != ring[at - 1])"
    )
    problem = f"""CASE
        WHEN collapsed OR array_contains(contacts.kind, 'stretch') THEN 'degenerate'
        WHEN array_contains(contacts.kind, 'close') THEN NULL
        WHEN size(contacts) = 0 AND {rings_nest_properly()} THEN 'none'
        ELSE 'topology'
    END"""
    return let(
        struct(problem=problem, contacts="contacts"),
        rings=deduplicated,
        collapsed="exists(flatten(rings), ring -> size(ring) < 4)",
        edges=edge_list("rings"),
        contacts=f"if(collapsed, NULL, {_find_intersections()})",
    )
