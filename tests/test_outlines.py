"""Tests for geometry validation and repair, using known cases and random degenerate inputs."""

import math
import random

import numpy as np
import pytest

from groundshift.functions import contacts, topology
from groundshift.functions.sql import let
from groundshift.functions.validity import edge_list
from groundshift.operators.measures import add_planar_measures, measure_sites
from groundshift.operators.outlines import (
    clean_outlines,
    find_contacts,
    flag_outlines,
    replace_bad_geometry,
    screen_outlines,
)
from tests import brute_geometry as brute
from tests.support import (
    to_coordinate_pairs,
    box,
    index_by_key,
    create_dataframe,
    geom,
    make_site_row,
)

SHELL = box(0, 0, 10, 10)

# Each case lists the input polygons and expected problem, then the polygon count, hole count,
# area and exterior vertex count after cleaning.
CASES = {
    "rectangle": ([[box(0, 0, 4, 3)]], "none", 1, 0, 12, 5),
    "open and clockwise": ([[box(0, 0, 4, 3)[:0:-1]]], "none", 1, 0, 12, 5),
    "repeated vertex": (
        [[[(0, 0), (4, 0), (4, 0), (0, 3), (0, 0)]]],
        "none",
        1,
        0,
        6,
        5,
    ),
    "concave": (
        [[[(0, 0), (6, 0), (6, 2), (2, 2), (2, 4), (0, 4)]]],
        "none",
        1,
        0,
        16,
        7,
    ),
    "hole": ([[SHELL, box(1, 1, 3, 3)]], "none", 1, 1, 96, 5),
    "hole touching the shell": (
        [[SHELL, [(5, 0), (6, 2), (4, 2)]]],
        "none",
        1,
        1,
        98,
        5,
    ),
    "parts touching": ([[box(0, 0, 2, 2)], [box(2, 2, 4, 4)]], "none", 2, 0, 8, 10),
    "island in a hole": (
        [[SHELL, box(1, 1, 9, 9)], [box(2, 2, 3, 3)]],
        "none",
        2,
        1,
        37,
        10,
    ),
    "bow-tie": ([[[(0, 0), (4, 2), (4, 0), (0, 2)]]], "topology", 2, 0, 4, 8),
    "ring touching itself": (
        [[[(0, 0), (5, 0), (4, 2), (6, 2), (5, 0), (10, 0), (10, 10), (0, 10)]]],
        *("topology", 1, 1, 98, 6),
    ),
    "stray hole": ([[SHELL, box(11, 0, 12, 1)]], "topology", 2, 0, 101, 10),
    "hole across the shell": ([[SHELL, box(9, 1, 11, 2)]], "topology", 2, 0, 100, 14),
    "hole in a hole": (
        [[SHELL, box(1, 1, 9, 9), box(2, 2, 3, 3)]],
        "topology",
        2,
        1,
        37,
        10,
    ),
    "hole cutting apart": (
        [[SHELL, [(5, 0), (6, 5), (5, 10), (4, 5)]]],
        "topology",
        2,
        0,
        90,
        12,
    ),
    "overlapping parts": (
        [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]],
        "topology",
        2,
        0,
        6,
        14,
    ),
    "nested parts": ([[SHELL], [box(1, 1, 3, 3)]], "topology", 1, 1, 96, 5),
    "four nested parts": (
        [[box(k, k, 10 - k, 10 - k)] for k in range(4)],
        *("topology", 2, 2, 56, 10),
    ),
    "spike": ([[[(0, 0), (4, 0), (6, 0), (4, 0), (4, 3)]]], "degenerate", 0, 0, 0, 0),
    "shared edge": ([[box(0, 0, 2, 2)], [box(2, 1, 4, 3)]], "degenerate", 0, 0, 0, 0),
    "ring run twice": ([[box(0, 0, 4, 3)[:-1] * 2]], "degenerate", 0, 0, 0, 0),
    "flat ring": ([[[(0, 0), (1, 1), (3, 3)]]], "degenerate", 0, 0, 0, 0),
    "two vertices": ([[SHELL, [(1, 1), (2, 2), (1, 1)]]], "degenerate", 0, 0, 0, 0),
    "not a number": ([[[(0, 0), (math.nan, 0), (1, 1)]]], "coordinates", 0, 0, 0, 0),
    "out of range": ([[box(0, 0, 1, 90.5)]], "coordinates", 0, 0, 0, 0),
}


def _sites(spark, outlines):
    rows = [
        make_site_row(n, geom=geom(*polygons)) for n, polygons in enumerate(outlines)
    ]
    return create_dataframe(spark, "train_sites", rows).select("site_id", "geom")


def _clean_and_measure_outlines(spark, outlines):
    return index_by_key(add_planar_measures(clean_outlines(_sites(spark, outlines))))


@pytest.fixture(scope="module")
def worked(spark):
    cleaned = _clean_and_measure_outlines(spark, [case[0] for case in CASES.values()])
    return {name: cleaned[n] for n, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_known_case_has_expected_problem_and_measures(worked, name):
    columns = ("problem", "polygon_count", "hole_count", "area_deg2", "num_vertices")
    assert tuple(worked[name][column] for column in columns) == pytest.approx(
        CASES[name][1:]
    )


def _random_outline(rng):
    """Generate polygons on a coarse grid so rings often touch, overlap and cross at vertices."""

    def make_ring():
        size = rng.choice([2, 3, 8])
        x = rng.randint(0, 8 - size)
        y = rng.randint(0, 8 - size)
        num_vertices = rng.choice([3, 3, 3, 4, 5, 7])
        return [
            (x + rng.randint(0, size), y + rng.randint(0, size))
            for _ in range(num_vertices)
        ]

    polygons = [
        [make_ring() for _ in range(rng.choice([1, 1, 2]))]
        for _ in range(rng.randint(1, 2))
    ]
    if rng.random() < 0.4:
        polygons[0].insert(0, box(0, 0, 8, 8))
    return polygons


def test_cleaning_random_outlines_matches_brute_force(spark):
    rng = random.Random(7)
    outlines = [_random_outline(rng) for _ in range(1200)]
    cleaned = _clean_and_measure_outlines(spark, outlines)
    flagged = index_by_key(replace_bad_geometry(_sites(spark, outlines)))
    repaired = []
    for n, polygons in enumerate(outlines):
        row = cleaned[n]
        assert row["problem"] == brute.problem(polygons), polygons
        assert flagged[n]["replaced"] == (row["outcome"] == "replaced")
        if row["outcome"] != "replaced":
            rings = [ring for polygon in polygons for ring in polygon]
            area, centroid = brute.area_and_centroid(rings)
            assert row["area_deg2"] == pytest.approx(area)
            assert row["boundary_deg"] == pytest.approx(brute.boundary_length(rings))
            assert (row["centroid_lon"], row["centroid_lat"]) == pytest.approx(centroid)
        if row["outcome"] == "repaired":
            repaired.append(to_coordinate_pairs(row["geom"]))
            assert brute.problem(repaired[-1]) == "none", polygons
    assert len(repaired) > 200

    second_pass = _clean_and_measure_outlines(spark, repaired)
    assert [
        to_coordinate_pairs(second_pass[n]["geom"]) for n in range(len(repaired))
    ] == repaired
    assert {row["outcome"] for row in second_pass.values()} == {"kept"}


def test_repairs_stay_valid_when_intersections_are_rounded(spark):
    """Decimal coordinates are inexact as doubles, so seemingly collinear vertices leave slivers."""
    rng = random.Random(3)
    outlines = [
        [[[(10.0004, 1.0003), (10.0003, 1.0003), (10.0002, 1.0002), (10.0006, 1.0006)]]]
    ]
    for _ in range(4000):
        lon, lat = rng.choice([(10, 1), (-122, 37), (0, 0), (179, -65)])
        outlines.append(
            [
                [
                    np.round(np.divide(ring, 1e4) + (lon, lat), 4).tolist()
                    for ring in polygon
                ]
                for polygon in _random_outline(rng)
            ]
        )
    repaired_rows = {
        n: row
        for n, row in _clean_and_measure_outlines(spark, outlines).items()
        if row["outcome"] == "repaired"
    }
    assert len(repaired_rows) > 1000
    assert (repaired_rows[0]["polygon_count"], repaired_rows[0]["num_vertices"]) == (
        1,
        4,
    )
    for n, row in repaired_rows.items():
        area, _ = brute.area_and_centroid(
            [list(map(tuple, r)) for polygon in outlines[n] for r in polygon]
        )
        assert row["area_deg2"] == pytest.approx(area, rel=1e-6, abs=1e-15)

    repaired = [to_coordinate_pairs(row["geom"]) for row in repaired_rows.values()]
    assert all(brute.problem(polygons) == "none" for polygons in repaired)
    second_pass = _clean_and_measure_outlines(spark, repaired)
    assert [
        to_coordinate_pairs(second_pass[n]["geom"]) for n in range(len(repaired))
    ] == repaired
    assert {row["outcome"] for row in second_pass.values()} == {"kept"}


@pytest.mark.parametrize("angle", [0, 0.7])
def test_long_zigzag_needs_linear_comparisons_and_no_exact_check(spark, angle):
    zigzag = np.array([*(k % 2 + 1j * k / 8000 for k in range(8001)), -1 + 1j, -1])
    vertices = 10 + 45j + 0.01 * np.exp(1j * angle) * zigzag
    ring = np.column_stack([vertices.real, vertices.imag])
    contacts_df = find_contacts(_sites(spark, [[[ring.tolist()]]]))
    candidates_expr = f"flatten(transform(element_at(levels, -1), o -> {contacts._later_overlapping_boxes('o')}))"
    pair_count_expr = let(
        f"size({candidates_expr})",
        edges=edge_list("_closed"),
        levels=contacts._bbox_tree_levels(),
    )
    pair_count, (problem, touching_edges) = contacts_df.selectExpr(
        pair_count_expr, "_found"
    ).first()
    assert pair_count < 3 * len(ring) and (problem, touching_edges) == ("none", [])
    assert (
        _clean_and_measure_outlines(spark, [[[ring.tolist()]]])[0]["outcome"] == "kept"
    )


def _wavy_ring(rng, x, radius):
    """Generate a ring with many vertices, including duplicates, that may self-intersect."""
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(rng.randint(17, 70)))
    ring = [
        (x + radius * math.cos(t), radius * math.sin(t) * rng.uniform(0.9, 1))
        for t in angles
    ]
    i, j = rng.sample(range(len(ring)), 2)
    defect = rng.choice(["none"] * 5 + ["swap", "spike"])
    if defect == "swap":
        ring[i], ring[j] = ring[j], ring[i]
    return ring[: i + 1] + [(x, 0.1)] * (defect == "spike") + ring[i:]


def test_spark_sql_classifies_large_outlines_without_touching_edges(spark):
    rng = random.Random(5)
    ring_specs = [(0, 8), (0, 5), (0, 2), (6, 4), (20, 3)]
    outlines = []
    for _ in range(120):
        rings = [_wavy_ring(rng, *spec) for spec in ring_specs if rng.random() < 0.45]
        rings = rings or [_wavy_ring(rng, 0, 1)]
        split = rng.randint(1, len(rings))
        outlines.append(
            [polygon for polygon in (rings[:split], rings[split:]) if polygon]
        )
    screened = index_by_key(
        find_contacts(_sites(spark, outlines)).select("site_id", "_screened")
    )
    problems = [screened[n]["_screened"] for n in range(len(outlines))]
    assert problems == [brute.problem(polygons) for polygons in outlines]
    assert all(
        problems.count(problem) > 10 for problem in ("none", "topology", "degenerate")
    )


def test_screening_is_correct_or_inconclusive_for_coincident_geometry(spark):
    rng = random.Random(9)
    outlines = [_random_outline(rng) for _ in range(1200)]
    sites_df = _sites(spark, outlines)
    screened = index_by_key(find_contacts(sites_df))
    flagged = index_by_key(flag_outlines(sites_df))
    for n, polygons in enumerate(outlines):
        assert flagged[n]["problem"] == brute.problem(polygons), polygons
        assert screened[n]["_screened"] in (None, flagged[n]["problem"])


def test_screening_distinguishes_valid_from_invalid_nesting(spark):
    """Check non-intersecting rings assigned to polygons in random order."""
    rng = random.Random(11)

    def make_triangle(x, size):
        return [(x - size, -size), (x + size, -size / 2), (x, size)]

    rings = [
        make_triangle(0, 40),
        make_triangle(-5, 6),
        make_triangle(-5, 3),
        make_triangle(-5, 1),
        make_triangle(9, 2),
    ]
    outlines = []
    for _ in range(500):
        polygons = []
        for ring in rng.sample(rings, rng.randint(1, 5)):
            if not polygons or rng.random() < 0.4:
                polygons.append([])
            polygons[-1].append(ring[:: rng.choice([1, -1])])
        outlines.append(polygons)
    screened = index_by_key(
        screen_outlines(_sites(spark, outlines)).select("site_id", "_screened")
    )
    for n, polygons in enumerate(outlines):
        assert (screened[n]["_screened"] or "topology") == brute.problem(
            polygons
        ), polygons


def test_screening_accepts_large_simple_rings_and_collinear_edges(spark):
    def make_star(num_vertices, stride=1):
        angles = [2 * math.pi * stride * k / num_vertices for k in range(num_vertices)]
        return [(3 + math.cos(angle), math.sin(angle)) for angle in angles]

    horseshoe = [(0, 0), (6, 0), (6, 6), (4, 6), (4, 1), (2, 1), (2, 6), (0, 6)]
    cases = [
        *((ring, "none") for ring in (make_star(200), make_star(200)[::-1], horseshoe)),
        *((ring, None) for ring in (make_star(5, stride=2), make_star(201, stride=2))),
        *(
            ([*make_star(8), (x, 0), (4, -0.1)], "coordinates")
            for x in (None, math.nan, math.inf)
        ),
        (box(-180.5, 0, -179, 1), "coordinates"),
        (box(0, -90.5, 1, -89), "coordinates"),
    ]
    sites_df = _sites(spark, [[[ring]] for ring, _ in cases])
    screened = index_by_key(screen_outlines(sites_df).select("site_id", "_screened"))
    assert [screened[n]["_screened"] for n in range(len(cases))] == [
        case[1] for case in cases
    ]


def test_repair_with_few_intersections_uses_integers_and_matches_fallback(monkeypatch):
    vertices = [(0.1, 0.1), (4.3, 2.2), (4.1, 0.3), (0.2, 1.7), (0.1, 0.1)]
    bow_tie = [[[{"x": x, "y": y} for x, y in vertices]]]
    coord_types = set()
    original_retraced = topology._retraced

    def retraced_spy(polygons):
        coord_types.update(
            type(v)
            for rings in polygons
            for ring in rings
            for point in ring
            for v in point
        )
        return original_retraced(polygons)

    monkeypatch.setattr(topology, "_retraced", retraced_spy)
    repaired = topology._repair(bow_tie, [(0, 2)])
    assert coord_types == {int} and len(repaired["repaired"]) == 2
    monkeypatch.setattr(topology, "_MAX_FACTOR_BITS", 0)
    assert topology._repair(bow_tie, [(0, 2)]) == repaired and coord_types != {int}


def test_large_outlines_avoid_quadratic_runtime(spark):
    def make_circle(radius, num_vertices=60_000):
        angles = [2 * math.pi * k / num_vertices for k in range(num_vertices)]
        return [
            (3 + radius * math.cos(angle), radius * math.sin(angle)) for angle in angles
        ]

    outlines = [[[make_circle(0.02)]], [[make_circle(0.02), make_circle(0.01)]]]
    measures = index_by_key(measure_sites(_sites(spark, outlines)).drop("geom"))
    assert [measures[n]["outcome"] for n in (0, 1)] == ["kept", "kept"]
    assert measures[0]["compactness"] == pytest.approx(1, abs=1e-4)
    assert measures[1]["area_sqm"] == pytest.approx(0.75 * measures[1]["convex_area"])
    assert measures[1]["max_radius"] == pytest.approx(measures[1]["bbox_width"] / 2)
