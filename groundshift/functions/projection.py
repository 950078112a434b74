"""Map projections on the WGS84 ellipsoid, as expressions over ``struct<x, y>`` vertices.

Transverse Mercator follows Karney, "Transverse Mercator with an accuracy of a few nanometers"
(2011). Four terms of Krüger's series are accurate to 0.1 mm within 40 degrees of the central
meridian.
"""

import math
from collections.abc import Sequence

from groundshift.functions.sql import Columns, let, literal, is_in, struct

# WGS84 ellipsoid and UTM grid parameters.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
FALSE_EASTING = 500_000.0
FALSE_NORTHING_SOUTH = 10_000_000.0

# EPSG codes. A UTM code is its hemisphere's base plus the zone, 1 to 60.
WGS84 = 4326
UTM_NORTH_BASE = 32600
UTM_SOUTH_BASE = 32700
WORLD_MERCATOR = 3395
WEB_MERCATOR_CODES = (3857, 3785, 900913)
# Geographic CRSs: WGS84, plus ETRS89, NAD83, GDA94 and SIRGAS 2000, all within 2 m of WGS84.
DEGREE_CODES = (WGS84, 4258, 4269, 4283, 4674)

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_N = FLATTENING / (2 - FLATTENING)
_GRID_RADIUS = (
    UTM_SCALE * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
)


def _series_coefficients(*rows: Sequence[float]) -> tuple[float, ...]:
    """Evaluate each row as a polynomial in the third flattening; row j starts at power j."""
    return tuple(
        sum(factor * _N**power for power, factor in enumerate(row, start=order))
        for order, row in enumerate(rows, start=1)
    )


# Published series expansions: conformal to geodetic latitude, sphere to grid, and grid to sphere.
_FROM_CONFORMAL = _series_coefficients(
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (56 / 15, -136 / 35, -1262 / 105),
    (4279 / 630, -332 / 35),
    (4174 / 315,),
)
_TO_GRID = _series_coefficients(
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (61 / 240, -103 / 140, 15061 / 26880),
    (49561 / 161280, -179 / 168),
)
_FROM_GRID = _series_coefficients(
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105),
    (-17 / 480, 37 / 840, 209 / 4480),
    (-4397 / 161280, 11 / 504),
)


def _geodetic_latitude(conformal_lat: str) -> str:
    terms = (
        f"{literal(c)} * sin({2 * j}D * chi)"
        for j, c in enumerate(_FROM_CONFORMAL, start=1)
    )
    return let(f"chi + ({' + '.join(terms)})", chi=conformal_lat)


def _apply_kruger_series(coefficients: Sequence[float]) -> tuple[str, str]:
    """Apply Krüger's complex sine series to ``eta`` (east) and ``xi`` (north), in radians."""
    terms = [(literal(c), f"{2 * j}D") for j, c in enumerate(coefficients, start=1)]
    east = " + ".join(f"{c} * cos({k} * xi) * sinh({k} * eta)" for c, k in terms)
    north = " + ".join(f"{c} * sin({k} * xi) * cosh({k} * eta)" for c, k in terms)
    return f"(eta + ({east}))", f"(xi + ({north}))"


def _central_meridian(epsg: str) -> str:
    return f"double(({epsg}) % 100 * 6 - 183)"


def _false_northing(epsg: str) -> str:
    return f"if({epsg} > {UTM_SOUTH_BASE}, {literal(FALSE_NORTHING_SOUTH)}, 0D)"


def utm_epsg(min_lon: str, min_lat: str, max_lon: str, max_lat: str) -> str:
    """Return the EPSG code of the UTM zone at the bounding box centre; null for null bounds.

    A centre on a zone boundary is assigned to the zone east or north, except at 180 degrees east.
    """
    zone_idx = f"int(floor((({min_lon} + {max_lon}) / 2 + 180) / 6))"
    zone = f"if({zone_idx} = 60, 60, {zone_idx} + 1)"
    return (
        f"(if({min_lat} + {max_lat} >= 0, {UTM_NORTH_BASE}, {UTM_SOUTH_BASE}) + {zone})"
    )


def utm_steps(vertex: str, epsg: str) -> Columns:
    """Return the ordered expressions that convert degrees to ``easting`` and ``northing``.

    Each expression may reference earlier ones.
    """
    e = literal(_ECCENTRICITY)
    radius = literal(_GRID_RADIUS)
    east, north = _apply_kruger_series(_TO_GRID)
    return {
        "lon": f"radians({vertex}.x - {_central_meridian(epsg)})",
        "sine": f"sin(radians({vertex}.y))",
        "isometric": f"atanh(sine) - {e} * atanh({e} * sine)",
        "eta": "atanh(sin(lon) / cosh(isometric))",
        "xi": "atan2(sinh(isometric), cos(lon))",
        "easting": f"{literal(FALSE_EASTING)} + {radius} * {east}",
        "northing": f"{_false_northing(epsg)} + {radius} * {north}",
    }


def to_utm(vertex: str, epsg: str) -> str:
    """Project longitude and latitude to easting and northing in the UTM zone ``epsg``."""
    return let(struct(x="easting", y="northing"), **utm_steps(vertex, epsg))


def from_utm(vertex: str, epsg: str) -> str:
    """Convert easting and northing in the UTM zone ``epsg`` to longitude and latitude."""
    radius = literal(_GRID_RADIUS)
    east, north = _apply_kruger_series(_FROM_GRID)
    longitude = f"{_central_meridian(epsg)} + degrees(atan2(sinh(east), cos(north)))"
    latitude = _geodetic_latitude("asin(sin(north) / cosh(east))")
    return let(
        struct(x=f"pmod({longitude} + 180, 360) - 180", y=f"degrees({latitude})"),
        eta=f"({vertex}.x - {literal(FALSE_EASTING)}) / {radius}",
        xi=f"({vertex}.y - {_false_northing(epsg)}) / {radius}",
        east=east,
        north=north,
    )


def _from_mercator(vertex: str, on_ellipsoid: bool) -> str:
    latitude = f"atan(sinh({vertex}.y / {literal(SEMI_MAJOR_AXIS)}))"
    if on_ellipsoid:
        latitude = _geodetic_latitude(latitude)
    metres_per_degree = literal(math.radians(SEMI_MAJOR_AXIS))
    return struct(x=f"{vertex}.x / {metres_per_degree}", y=f"degrees({latitude})")


def _crs_conversions(vertex: str, epsg: str) -> dict[str, str]:
    """Map each supported CRS family's predicate to an expression for the vertex in degrees."""
    is_utm = " OR ".join(
        f"({epsg} > {base} AND {epsg} <= {base + 60})"
        for base in (UTM_NORTH_BASE, UTM_SOUTH_BASE)
    )
    return {
        is_in(epsg, DEGREE_CODES): vertex,
        is_in(epsg, WEB_MERCATOR_CODES): _from_mercator(vertex, on_ellipsoid=False),
        f"{epsg} = {WORLD_MERCATOR}": _from_mercator(vertex, on_ellipsoid=True),
        is_utm: from_utm(vertex, epsg),
    }


def is_supported_crs(epsg: str) -> str:
    """Check whether ``to_degrees`` supports the CRS. Never null."""
    return f"coalesce({' OR '.join(_crs_conversions('v', epsg))}, false)"


def to_degrees(vertex: str, epsg: str) -> str:
    """Reproject a vertex from the CRS ``epsg`` to WGS84 degrees; null if the CRS is unsupported."""
    cases = (
        f"WHEN {cond} THEN {expr}"
        for cond, expr in _crs_conversions(vertex, epsg).items()
    )
    return f"CASE {' '.join(cases)} END"
