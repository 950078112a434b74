"""Topology repair for the few outlines Spark flags as self-intersecting or incorrectly nested.

Tracing a boundary through its intersections requires a loop, which SQL expressions do not support.
Doubles are scaled to integers and intersections are stored as fractions, so all predicates are exact.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cmp_to_key
from itertools import count
from numbers import Rational
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from groundshift.schema import POLYGONS_TYPE
from groundshift.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Point = tuple[Rational, Rational]
Edge = tuple[Point, Point]
Pair = tuple[int, int]
Ring = list[Point]
Polygons = list[list[Ring]]

# Number of attempts that round a repair to the nearest doubles. Later attempts snap to a grid that
# starts at double precision at 180 degrees and gets coarser each time, guaranteeing termination.
_FINE_ROUNDING_ATTEMPTS = 4
_INITIAL_GRID_SIZE = Fraction(1, 2**45)

# Integers widened by up to this many bits are still faster than fractions.
_MAX_FACTOR_BITS = 2048


def _orientation(a: Point, b: Point, c: Point) -> Rational:
    """Positive if ``c`` lies left of the line from ``a`` to ``b``, negative if right, else 0."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _edges(ring: Ring) -> Iterator[Edge]:
    return zip(ring, ring[1:] + ring[:1])


def _twice_area(ring: Ring) -> Rational:
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in _edges(ring))


def _count_ray_crossings(point: Point, edges: Iterable[Edge]) -> int:
    """Count the edges crossed by a ray from ``point``. An odd count means it is inside."""
    ray_y = point[1]
    return sum(
        _orientation(a, b, point) * (b[1] - a[1]) < 0
        for a, b in edges
        if (a[1] > ray_y) != (b[1] > ray_y)
    )


def _to_integer_coords(outline: list) -> tuple[Polygons, int]:
    """Return open integer rings without consecutive duplicate vertices, and the scale factor."""
    ordinates = {
        v[axis]
        for polygon in outline
        for ring in polygon
        for v in ring
        for axis in "xy"
    }
    ratios = {value: value.as_integer_ratio() for value in ordinates}
    scale = max(denominator for _, denominator in ratios.values())
    scaled = {value: num * scale // denom for value, (num, denom) in ratios.items()}

    def convert(ring: list) -> Ring:
        return [
            a
            for a, b in _edges([(scaled[v["x"]], scaled[v["y"]]) for v in ring])
            if a != b
        ]

    return [[convert(ring) for ring in polygon] for polygon in outline], scale


def _all_edges(polygons: Polygons) -> list[Edge]:
    return [edge for polygon in polygons for ring in polygon for edge in _edges(ring)]


def _split_at_intersections(
    polygons: Polygons, pairs: Iterable[Pair]
) -> tuple[Polygons, bool]:
    """Insert a vertex wherever the edge pairs intersect, and flag any collinear overlap."""
    edges = _all_edges(polygons)
    split_points = defaultdict(set)
    degenerate = False
    for pair in pairs:
        (a, b), (c, d) = (sorted(edges[i]) for i in pair)
        side_a, side_b = _orientation(c, d, a), _orientation(c, d, b)
        if side_a == side_b == 0:
            intersections = {max(a, c), min(b, d)} if max(a, c) < min(b, d) else set()
            degenerate |= bool(intersections)
        elif side_a * side_b > 0 or _orientation(a, b, c) * _orientation(a, b, d) > 0:
            continue
        elif side_a == 0 or side_b == 0:
            intersections = {b if side_a else a}
        else:
            intersections = {
                tuple(
                    Fraction(side_a * q - side_b * p, side_a - side_b)
                    for p, q in zip(a, b)
                )
            }
        for endpoints in ((a, b), (b, a), (c, d), (d, c)):
            split_points[endpoints] |= intersections.difference(endpoints)

    def split(ring: Ring) -> Ring:
        return [
            p
            for a, b in _edges(ring)
            for p in (a, *sorted(split_points[a, b], reverse=a > b))
        ]

    return [[split(ring) for ring in polygon] for polygon in polygons], degenerate


def _clear_denominators(polygons: Polygons) -> tuple[Polygons, int]:
    """Scale fractional coordinates to integers, returning the polygons and the scale factor.

    Scaling is skipped (factor 1) if the denominators total more than ``_MAX_FACTOR_BITS`` bits.
    """
    rings = (ring for polygon in polygons for ring in polygon)
    denominators = {
        value.denominator for ring in rings for point in ring for value in point
    }
    if sum(denom.bit_length() for denom in denominators) > _MAX_FACTOR_BITS:
        return polygons, 1
    factor = math.lcm(*denominators)

    def scale_ring(ring: Ring) -> Ring:
        return [(int(x * factor), int(y * factor)) for x, y in ring]

    return [[scale_ring(ring) for ring in polygon] for polygon in polygons], factor


def _sort_counter_clockwise(hub: Point, ends: list[Point]) -> list[Point]:
    """Sort edge endpoints counter-clockwise around ``hub``, starting just past due south."""

    def compare(p: Point, q: Point) -> Rational:
        return (p < hub) - (q < hub) or _orientation(hub, q, p)

    return sorted(ends, key=cmp_to_key(compare))


def _split_into_simple_loops(walk: Ring) -> Iterator[Ring]:
    """Split a closed walk into simple loops at each repeated vertex."""
    path, on_path = [], set()
    for point in walk + walk[:1]:
        if point in on_path:
            start = path.index(point)
            yield path[start:]
            on_path.difference_update(path[start:])
            del path[start:]
        path.append(point)
        on_path.add(point)


def _boundary_loops(edges: list[Edge]) -> Iterator[Ring]:
    """Trace the edges into simple loops, oriented with the interior on their left.

    Boundary edges alternate between outgoing and incoming around a vertex, so orienting one edge
    at the westernmost vertex determines the orientation of its entire connected component.
    """
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    ccw_neighbours = {
        vertex: _sort_counter_clockwise(vertex, ends)
        for vertex, ends in neighbours.items()
    }

    visited_edges, visited_vertices = set(), set()
    for start in sorted(ccw_neighbours):
        if start in visited_vertices:
            continue
        is_inside = _count_ray_crossings(start, edges) % 2
        pending_edges = [(start, ccw_neighbours[start][is_inside])]
        while pending_edges:
            (a, b), walk = pending_edges.pop(), []
            while (a, b) not in visited_edges:
                visited_edges.add((a, b))
                walk.append(a)
                ends, incoming_idx = ccw_neighbours[b], ccw_neighbours[b].index(a)
                pending_edges.append((b, ends[(incoming_idx + 1) % len(ends)]))
                a, b = b, ends[incoming_idx - 1]
            visited_vertices.update(walk)
            yield from _split_into_simple_loops(walk)


def _even_odd_polygons(rings: list[Ring]) -> Polygons:
    """Build polygons by the even-odd rule, assigning each hole to its smallest enclosing shell.

    Edges that occur an even number of times cancel out.
    """
    edge_counts = Counter(
        min(edge, edge[::-1]) for ring in rings for edge in _edges(ring)
    )
    boundary = [edge for edge, occurrences in edge_counts.items() if occurrences % 2]
    loops = sorted((_twice_area(loop), loop) for loop in _boundary_loops(boundary))
    polygons = [[loop] for area, loop in loops if area > 0]
    for hole in (loop for area, loop in loops if area < 0):
        enclosing = polygons
        if len(polygons) > 1:
            midpoint = tuple(Fraction(p + q, 2) for p, q in zip(hole[0], hole[1]))
            enclosing = [
                polygon
                for polygon in polygons
                if _count_ray_crossings(midpoint, _edges(polygon[0])) % 2
            ]
        enclosing[0].append(hole)
    return polygons


def _canonical_form(polygons: Polygons) -> list:
    """Normalize polygons for comparison, ignoring ring orientation, starting vertex and order."""
    normalized = [
        [sorted(map(sorted, _edges(ring))) for ring in polygon] for polygon in polygons
    ]
    return sorted((shell, sorted(holes)) for shell, *holes in normalized)


def _retraced(polygons: Polygons) -> Polygons | None:
    """Rebuild an outline as a valid multipolygon, or return ``None`` if it is already valid.

    The input must be split at its intersections. A region has a unique valid multipolygon
    representation, so an outline is valid if and only if tracing its region yields the same rings.
    """
    rings = [ring for polygon in polygons for ring in polygon]
    if len(rings) == 1 and len(set(rings[0])) == len(rings[0]) >= 3:
        return None
    traced = _even_odd_polygons(rings)
    return None if _canonical_form(traced) == _canonical_form(polygons) else traced


def _to_doubles(polygons: Polygons, scale: int, grid: Fraction | None) -> list:
    def to_double(value: Rational) -> float:
        return float(
            round(Fraction(value, scale) / grid) * grid if grid else value / scale
        )

    return [
        [
            [{"x": to_double(x), "y": to_double(y)} for x, y in ring + ring[:1]]
            for ring in polygon
        ]
        for polygon in polygons
    ]


def _exactly_representable_edges(polygons: Polygons, scale: int) -> set[tuple]:
    """Return the edges whose endpoints convert to doubles without rounding, as doubles."""

    def is_exact_double(value: Rational) -> bool:
        num, denom = float(value / scale).as_integer_ratio()
        return num * scale == value * denom

    edge_coords = (a + b for a, b in _all_edges(polygons))
    return {
        tuple(float(v / scale) for v in edge)
        for edge in edge_coords
        if all(map(is_exact_double, edge))
    }


def _candidate_pairs_after_rounding(
    rounded: Polygons, scale: int, exact_edges: set[tuple]
) -> Iterator[Pair]:
    """Pair each edge not in ``exact_edges`` with the edges whose bounding boxes overlap its own."""
    edge_coords = [
        tuple(value / scale for value in a + b) for a, b in _all_edges(rounded)
    ]
    endpoints = np.reshape(edge_coords, (-1, 2, 2))
    bbox_min = endpoints.min(axis=1)
    bbox_max = endpoints.max(axis=1)
    is_candidate = np.ones(len(endpoints), bool)
    for moved_idx in (
        i for i, edge in enumerate(edge_coords) if edge not in exact_edges
    ):
        is_candidate[moved_idx] = False
        overlaps = is_candidate & (
            (bbox_min <= bbox_max[moved_idx]) & (bbox_max >= bbox_min[moved_idx])
        ).all(axis=1)
        yield from (
            (moved_idx, other_idx) for other_idx in np.flatnonzero(overlaps).tolist()
        )


def _repair(outline: list, pairs: Iterable[Pair]) -> dict:
    """Classify the outline's ``problem`` and, for ``topology``, include the ``repaired`` outline.

    Rounding intersections to doubles can collapse a sliver or create new intersections, so the
    repair repeats until the rounded result is valid. An outline with no area left is degenerate.
    """
    scaled, scale = _to_integer_coords(outline)
    for attempt in count():
        polygons, degenerate = _split_at_intersections(scaled, pairs)
        polygons, factor = _clear_denominators(polygons)
        traced = [] if degenerate and not attempt else _retraced(polygons)
        if traced is None and not attempt:
            return {"problem": "none"}
        if traced is None:
            return {"problem": "topology", "repaired": _to_doubles(scaled, scale, None)}
        if not traced:
            return {"problem": "degenerate"}
        exact_edges = _exactly_representable_edges(traced, scale * factor)
        grid_level = attempt - _FINE_ROUNDING_ATTEMPTS
        grid = _INITIAL_GRID_SIZE * 4**grid_level if grid_level >= 0 else None
        scaled, scale = _to_integer_coords(_to_doubles(traced, scale * factor, grid))
        pairs = _candidate_pairs_after_rounding(scaled, scale, exact_edges)


def repair_geometry(outline: Column, contacts: Column) -> Column:
    """Repair an outline given its ``contacts`` (candidate pairs of intersecting edges).

    Returns ``struct<problem, repaired>``, or null for a null outline.
    """
    vertex_type = pa.struct({"x": pa.float64(), "y": pa.float64()})
    result_type = pa.struct(
        {"problem": pa.string(), "repaired": pa.list_(pa.list_(pa.list_(vertex_type)))}
    )

    @F.arrow_udf(f"struct<problem: string, repaired: {POLYGONS_TYPE}>")
    def repair_outlines(outlines: pa.Array, edge_pairs: pa.Array) -> pa.Array:
        rows = zip(outlines.to_pylist(), edge_pairs.to_pylist())
        return pa.array(
            [
                geom and _repair(geom, map(itemgetter("a", "b"), pairs))
                for geom, pairs in rows
            ],
            result_type,
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into every expression using it.
    return repair_outlines.asNondeterministic()(outline, contacts)
