"""Brute-force reference geometry that shares no algorithms with the library."""

import math
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np

_FLATTENING = 1 / 298.257223563
_ECCENTRICITY_SQUARED = _FLATTENING * (2 - _FLATTENING)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def to_utm(points, epsg):
    """Project with exact transverse Mercator by integrating the meridian arc to a complex latitude."""
    lon, lat = np.radians(np.array(points, dtype=float) - [epsg % 100 * 6 - 183, 0]).T
    e = math.sqrt(_ECCENTRICITY_SQUARED)
    isometric = np.arcsinh(np.tan(lat)) - e * np.arctanh(e * np.sin(lat)) + 1j * lon
    latitude = lat.astype(complex)
    for _ in range(14):
        latitude = 2 * np.arctan(
            np.tanh((isometric + e * np.arctanh(e * np.sin(latitude))) / 2)
        )
    curvature = (
        1 - _ECCENTRICITY_SQUARED * np.sin(np.outer(latitude, (_NODES + 1) / 2)) ** 2
    ) ** -1.5
    arc = (
        0.9996
        * 6378137
        * (1 - _ECCENTRICITY_SQUARED)
        * latitude
        * (curvature @ _WEIGHTS)
        / 2
    )
    return list(
        zip((arc.imag + 500_000).tolist(), (arc.real + 1e7 * (epsg > 32700)).tolist())
    )


def bounds(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def utm_epsg(points):
    west, south, east, north = bounds(points)
    zone = min(math.floor(((west + east) / 2 + 180) / 6) + 1, 60)
    return zone + (32600 if south + north >= 0 else 32700)


def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def edges(ring):
    return [(a, b) for a, b in pairwise(ring + ring[:1]) if a != b]


def _edge_intersection(edge_a, edge_b):
    """Return an empty set, the intersection point, or the endpoints of a collinear overlap."""
    (a, b), (c, d) = edge_a, edge_b
    for axis in (0, 1):
        if max(a[axis], b[axis]) < min(c[axis], d[axis]):
            return set()
        if max(c[axis], d[axis]) < min(a[axis], b[axis]):
            return set()
    a, b, c, d = (tuple(map(Fraction, point)) for point in (a, b, c, d))
    if _cross(a, b, c) * _cross(a, b, d) < 0 and _cross(c, d, a) * _cross(c, d, b) < 0:
        t = _cross(c, d, a) / (_cross(c, d, a) - _cross(c, d, b))
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    candidates = ((a, c, d), (b, c, d), (c, a, b), (d, a, b))
    return {
        p
        for p, q, r in candidates
        if _cross(q, r, p) == 0 and min(q, r) <= p <= max(q, r)
    }


def _containment_flags(ring, other):
    """Return the set of flags for the segments of ``ring``: True inside ``other``, False outside."""
    boundary = [
        [tuple(map(Fraction, endpoint)) for endpoint in edge] for edge in edges(other)
    ]
    flags = set()
    for edge in edges(ring):
        split_points = {tuple(map(Fraction, endpoint)) for endpoint in edge}
        split_points = split_points.union(
            *(_edge_intersection(edge, other_edge) for other_edge in edges(other))
        )
        for p, q in pairwise(sorted(split_points)):
            x, y = (p[0] + q[0]) / 2, (p[1] + q[1]) / 2
            crossings = [
                _edge_y_at(e, x) < y
                for e in boundary
                if (e[0][0] <= x) != (e[1][0] <= x)
            ]
            flags.add(sum(crossings) % 2 == 1)
    return flags


def _edge_y_at(edge, x):
    (x1, y1), (x2, y2) = edge
    return y1 + (y2 - y1) * (x - x1) / (x2 - x1)


def _has_disconnected_interior(polygon):
    """Return whether the graph of rings and their touch points contains a cycle."""
    touch_points = {
        (ring_index, point)
        for (i, a), (j, b) in combinations(enumerate(polygon), 2)
        for edge_a in edges(a)
        for edge_b in edges(b)
        for point in _edge_intersection(edge_a, edge_b)
        for ring_index in (i, j)
    }
    components = {}
    for ring, point in touch_points:
        ring_component = components.get(ring, {ring})
        point_component = components.get(point, {point})
        if ring_component == point_component:
            return True
        components |= dict.fromkeys(
            ring_component | point_component, ring_component | point_component
        )
    return False


def problem(polygons):
    rings = [ring for polygon in polygons for ring in polygon]
    for x, y in (point for ring in rings for point in ring):
        if x is None or y is None or not (abs(x) <= 180 and abs(y) <= 90):
            return "coordinates"
    if any(len(set(ring)) < 3 for ring in rings):
        return "degenerate"
    all_edges = [edge for ring in rings for edge in edges(ring)]
    if any(len(_edge_intersection(a, b)) > 1 for a, b in combinations(all_edges, 2)):
        return "degenerate"
    for ring in map(edges, rings):
        if sum(bool(_edge_intersection(a, b)) for a, b in combinations(ring, 2)) > len(
            ring
        ):
            return "topology"
    if any(len(_containment_flags(a, b)) > 1 for a, b in combinations(rings, 2)):
        return "topology"
    for shell, *holes in polygons:
        has_hole_outside_shell = any(
            _containment_flags(hole, shell) != {True} for hole in holes
        )
        has_nested_holes = any(
            True in _containment_flags(a, b) for a, b in permutations(holes, 2)
        )
        if (
            has_hole_outside_shell
            or has_nested_holes
            or _has_disconnected_interior([shell, *holes])
        ):
            return "topology"
    for (shell, *holes), (other, *_) in permutations(polygons, 2):
        if True in _containment_flags(other, shell) and not any(
            True in _containment_flags(other, h) for h in holes
        ):
            return "topology"
    return "none"


def area_and_centroid(rings):
    """Compute the area and centroid under the even-odd rule by integrating over vertical strips."""
    x0, y0 = rings[0][0]
    shifted_edges = [
        edge for ring in rings for edge in edges([(x - x0, y - y0) for x, y in ring])
    ]
    x_breaks = {
        float(p[0])
        for a, b in combinations(shifted_edges, 2)
        for p in _edge_intersection(a, b)
    }
    area = moment_x = moment_y = 0
    for left, right in pairwise(sorted(x_breaks)):
        middle = (left + right) / 2
        active_edges = [
            e for e in shifted_edges if min(e)[0] <= left and max(e)[0] >= right
        ]
        active_edges.sort(key=lambda edge, mid_x=middle: _edge_y_at(edge, mid_x))
        for lower_edge, upper_edge in zip(active_edges[::2], active_edges[1::2]):
            for x, weight in ((left, 1), (middle, 4), (right, 1)):
                low = _edge_y_at(lower_edge, x)
                high = _edge_y_at(upper_edge, x)
                area_term = (high - low) * (right - left) * weight / 6
                area = area + area_term
                moment_x = moment_x + area_term * x
                moment_y += area_term * (low + high) / 2
    return area, (x0 + moment_x / area, y0 + moment_y / area) if area else None


def boundary_length(rings):
    return sum(math.dist(a, b) for ring in rings for a, b in edges(ring))


def hull_measures(points):
    """Return the convex hull area and the length and width of the minimum bounding rectangle.

    Builds the hull by gift wrapping, then tries a rectangle aligned with each hull edge.
    """
    x0, y0 = min(points)
    points = sorted({(x - x0, y - y0) for x, y in points})
    hull = points[:1]
    while len(hull) == 1 or hull[-1] != hull[0]:
        current, best = hull[-1], hull[-1]
        for point in points:
            turn = _cross(current, best, point)
            if turn < 0 or (
                turn == 0 and math.dist(current, point) > math.dist(current, best)
            ):
                best = point
        hull.append(best)
    rectangles = []
    for a, b in pairwise(hull):
        projections = [
            (p[0] * (b[0] - a[0]) + p[1] * (b[1] - a[1])) / math.dist(a, b)
            for p in hull
        ]
        height = max(_cross(a, b, p) for p in hull) / math.dist(a, b)
        rectangles.append(
            sorted([max(projections) - min(projections), height], reverse=True)
        )
    min_area = min(length * width for length, width in rectangles)
    length, width = min(r for r in rectangles if r[0] * r[1] <= min_area * (1 + 1e-9))
    return sum(_cross((0, 0), a, b) for a, b in pairwise(hull)) / 2, length, width


def shape_features(polygons, epsg):
    """Compute all shape features except vertex count, for a geometry that needs no replacement."""
    rings = [ring for polygon in polygons for ring in polygon]
    utm_rings = [to_utm(ring, epsg) for ring in rings]
    vertices = [point for ring in utm_rings for point in ring]
    (area, centroid), perimeter = area_and_centroid(utm_rings), boundary_length(
        utm_rings
    )
    convex_area, length, width = hull_measures(vertices)
    west, south, east, north = bounds(vertices)
    _, (lon, lat) = area_and_centroid(rings)
    return {
        "area_sqm": area,
        "perimeter_m": perimeter,
        "compactness": 4 * math.pi * area / perimeter**2,
        "length_m": length,
        "width_m": width,
        "aspect_ratio": length / width,
        "centroid_lon": lon,
        "centroid_lat": lat,
        "convex_area": convex_area,
        "bbox_height": north - south,
        "bbox_width": east - west,
        "max_radius": max(math.dist(centroid, vertex) for vertex in vertices),
    }
