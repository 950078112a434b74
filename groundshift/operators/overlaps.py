"""Find overlapping outlines and their intersection areas, entirely in Spark SQL.

Candidate pairs come from a spatial join on a multi-resolution grid. Each site is indexed at the
finest level whose cells are at least as large as its bounding box, and also probes the coarser
levels in use, so it covers at most four cells per level.

The intersection area needs no polygon clipping. A shape is the signed sum of the trapezoids below
its edges, and two trapezoids overlap up to the lower edge. Summed over closed rings, this reduces
to minus half the signed area between each pair of edges. Touching and coincident edges need no
special handling.
"""

from pyspark.sql import DataFrame

from groundshift.functions import outline
from groundshift.functions.sql import (
    aggregate,
    append,
    array,
    let,
    literal,
    to_select_exprs,
    struct,
)
from groundshift.operators.measures import add_planar_measures
from groundshift.operators.outlines import COORDINATES, clean_outlines
from groundshift.operators.skew import join_salted
from groundshift.workspace import checkpoint_to_parquet

# Overlaps below this fraction of the smaller outline are rounding error from touching outlines.
MIN_OVERLAP_RATIO = 1e-9

# Cells at grid level n are 2 ** n degrees wide, or about a centimetre at the finest level.
_FINEST_GRID = -23

# Edges are sorted west to east and bundled, so bundle pairs with disjoint x ranges can be pruned.
_EDGES_PER_BUNDLE = 32

_AXES = ("lon", "lat")


def _edge_bundles(polygons: str) -> str:
    """Bundle non-vertical edges from west to east; ``sign`` marks upper versus lower edges."""
    area_term = "(v.x - ring[at].x) * ((v.y - ring[0].y) + (ring[at].y - ring[0].y))"
    area_terms = f"transform(slice(ring, 2, size(ring)), (v, at) -> {area_term})"
    winding = f"signum(aggregate({area_terms}, 0D, (total, part) -> total + part))"
    edge = struct(
        west="least(ring[at], v)",
        east="greatest(ring[at], v)",
        sign="turn * signum(v.x - ring[at].x) * if(ring_pos = 0, 1, -1)",
    )
    ring_edges = let(
        f"transform(slice(ring, 2, size(ring)), (v, at) -> {edge})", turn=winding
    )
    nested = f"transform({polygons}, polygon -> transform(polygon, (ring, ring_pos) -> {ring_edges}))"
    bundle = let(
        struct(west="part[0].west.x", east="array_max(part.east.x)", edges="part"),
        part=f"slice(edges, first, {_EDGES_PER_BUNDLE})",
    )
    bundles = (
        f"transform(sequence(1, size(edges), {_EDGES_PER_BUNDLE}), first -> {bundle})"
    )
    return let(
        bundles,
        edges=f"sort_array(filter(flatten(flatten({nested})), e -> e.sign != 0))",
    )


def _materialize_shapes(sites: DataFrame, keep_cols: tuple[str, ...]) -> DataFrame:
    cleaned = add_planar_measures(clean_outlines(sites.select(*keep_cols, "geom")))
    with_points = append(
        cleaned.filter("area_deg2 > 0"), {"_points": outline.vertices(COORDINATES)}
    )
    max_extent = (
        f"greatest({outline.extent('_points', 'x')}, {outline.extent('_points', 'y')})"
    )
    columns = {
        "shape": "monotonically_increasing_id()",
        "site": f"struct({', '.join(keep_cols)})",
        "area": "area_deg2",
        "box": struct(**outline.bounds("_points")),
        "grid": f"int(greatest(ceil(log2({max_extent})), {_FINEST_GRID}))",
        "polygons": COORDINATES,
    }
    return checkpoint_to_parquet(with_points.selectExpr(*to_select_exprs(columns)))


def _grid_index(ordinate: str) -> str:
    return f"floor({ordinate} / pow(2, scale))"


def _explode_to_cells(shapes: DataFrame, levels: str) -> DataFrame:
    """Return one row per shape and ``cell`` its bounding box covers, at each of the ``levels``."""
    exploded = shapes.selectExpr("shape", "box", "grid", f"explode({levels}) AS scale")
    for axis in _AXES:
        indices = f"sequence({_grid_index(f'box.min_{axis}')}, {_grid_index(f'box.max_{axis}')})"
        exploded = exploded.selectExpr("*", f"explode({indices}) AS {axis}")
    return exploded.selectExpr(
        "shape", "box", "grid", "struct(scale, lon, lat) AS cell"
    )


def _join_skewed(skewed_df: DataFrame, other_df: DataFrame, join_key: str) -> DataFrame:
    key_counts = checkpoint_to_parquet(
        aggregate(skewed_df, [join_key], {"rows": "count(*)"}).filter("rows > 1")
    )
    return join_salted(skewed_df, other_df, join_key, key_counts)


def _find_candidate_pairs(shapes: DataFrame) -> DataFrame:
    """Find ``shape`` and ``host`` pairs whose bounding boxes overlap.

    ``host`` is at the same or a coarser grid level. To avoid duplicates, each pair is emitted only
    from the first cell of its overlap.
    """
    levels = array(
        str(level) for (level,) in shapes.select("grid").distinct().collect()
    )
    probes = _explode_to_cells(
        shapes, f"filter(CAST({levels} AS ARRAY<INT>), other -> other >= grid)"
    )
    indexed = _explode_to_cells(shapes, "array(grid)").toDF(
        "host", "host_box", "scale", "cell"
    )
    pairs = _join_skewed(probes, indexed, "cell").filter("grid < scale OR shape < host")
    for axis in _AXES:
        start = f"greatest(box.min_{axis}, host_box.min_{axis})"
        end = f"least(box.max_{axis}, host_box.max_{axis})"
        pairs = pairs.filter(f"{start} < {end} AND {_grid_index(start)} = cell.{axis}")
    return checkpoint_to_parquet(pairs.select("shape", "host"))


def _add_area_between_edges(edge_pairs: DataFrame) -> DataFrame:
    """Add ``between``: the area between the edges ``e`` and ``f``, from ``x0`` to ``x1``."""

    def interpolate_dy(edge: str, x: str) -> str:
        west, east = f"{edge}.west", f"{edge}.east"
        return f"({east}.y - {west}.y) * (({x} - {west}.x) / ({east}.x - {west}.x))"

    gaps = {
        f"gap{n}": f"(e.west.y - f.west.y) + ({interpolate_dy('e', f'x{n}')} - {interpolate_dy('f', f'x{n}')})"
        for n in (0, 1)
    }
    crossing_term = "(gap0 * gap0 + gap1 * gap1) / (abs(gap0) + abs(gap1))"
    area_between = (
        f"(x1 - x0) / 2 * if(gap0 * gap1 < 0, {crossing_term}, abs(gap0 + gap1))"
    )
    return append(append(edge_pairs, gaps), {"between": area_between})


def overlapping_pairs(sites: DataFrame, *keep_cols: str) -> DataFrame:
    """Return every pair of sites whose cleaned outlines overlap in planar lon/lat coordinates.

    The structs ``a`` and ``b`` hold each site's ``keep_cols``, ordered so that ``a`` sorts first.
    ``share_a``, ``share_b`` and ``union_share`` are the intersection area divided by the area of
    each site and of their union. Sites with a missing or unrepairable outline are excluded.
    """
    shapes = _materialize_shapes(sites, keep_cols)
    pairs = _find_candidate_pairs(shapes)
    candidate_ids = pairs.selectExpr("explode(array(shape, host)) AS shape")
    bundled = shapes.join(candidate_ids.distinct(), "shape").selectExpr(
        "shape", "struct(site, area) AS own", f"{_edge_bundles('polygons')} AS bundles"
    )
    bundled = checkpoint_to_parquet(bundled)
    # A host can be large and appear in many pairs, so join it last to avoid shuffling its copies.
    with_smaller = _join_skewed(pairs, bundled, "shape")
    with_both = _join_skewed(
        with_smaller, bundled.toDF("host", "other", "host_bundles"), "host"
    )
    edge_pairs = (
        with_both.selectExpr(
            "shape", "host", "own", "other", "host_bundles", "explode(bundles) AS p"
        )
        .selectExpr("*", "explode(host_bundles) AS q")
        .filter("p.west < q.east AND q.west < p.east")
        .selectExpr("*", "explode(p.edges) AS e")
        .selectExpr("*", "explode(q.edges) AS f")
        .selectExpr(
            "*", "greatest(e.west.x, f.west.x) AS x0", "least(e.east.x, f.east.x) AS x1"
        )
        .filter("x0 < x1")
    )
    area_agg = {
        "shared": "least(-sum(e.sign * f.sign * between) / 2, own.area, other.area)"
    }
    areas = aggregate(
        _add_area_between_edges(edge_pairs), ["shape", "host", "own", "other"], area_agg
    )
    overlaps = areas.filter(
        f"shared > {literal(MIN_OVERLAP_RATIO)} * least(own.area, other.area)"
    )
    return append(
        overlaps, {"a": "least(own, other)", "b": "greatest(own, other)"}
    ).selectExpr(
        "a.site AS a",
        "b.site AS b",
        "shared / a.area AS share_a",
        "shared / b.area AS share_b",
        "least(shared / (a.area + b.area - shared), 1D) AS union_share",
    )
