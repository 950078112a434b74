"""Compare the geometry queries with a brute-force reference on the full sample tables."""

import math
from collections import Counter, defaultdict

import pytest

from groundshift.operators.measures import GEOMETRY_COLUMNS
from groundshift.operators.outlines import OUTCOMES
from groundshift.queries import geometry, reports
from groundshift.vocabulary import CLASSES
from tests import brute_geometry as brute
from tests.support import (
    to_coordinate_pairs,
    assert_same_rows,
    index_by_key,
    collect_rows,
    values_match,
)

BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")


class ReferenceSite:
    """A site row with the brute-force validation result for its geometry."""

    def __init__(self, row):
        self.row, self.site_id = row, row["site_id"]
        self.polygons = to_coordinate_pairs(row.get("geom"))
        self.rings = [ring for polygon in self.polygons for ring in polygon]
        self.stored = [point for ring in self.rings for point in ring]
        self.problem = brute.problem(self.polygons) if self.stored else None
        self.outcome = OUTCOMES.get(self.problem, "dropped")
        self.replaced = self.outcome == "replaced"
        self.points = [(0.0, 0.0)] if self.replaced else self.stored


@pytest.fixture(scope="module")
def judged(rows):
    return {
        name: [ReferenceSite(row) for row in rows[f"{name}_sites"]]
        for name in ("train", "test")
    }


@pytest.fixture(scope="module")
def sites(judged):
    return [site for site in judged["train"] if site.stored]


@pytest.fixture(scope="module")
def epsg(sites):
    return brute.utm_epsg([point for site in sites for point in site.points])


@pytest.fixture(scope="module")
def measured(spark, tables):
    return index_by_key(geometry.geometry_features(spark, tables))


def test_flag_invalid_geometry(spark, tables, sites):
    assert {site.problem for site in sites} == set(OUTCOMES)
    expected = [
        {"site_id": s.site_id, "is_valid": s.problem == "none", "problem": s.problem}
        for s in sites
    ]
    assert_same_rows(geometry.flag_invalid_geometry(spark, tables), expected)


def test_repair_geometry(spark, tables, sites):
    expected = [
        {
            "site_id": site.site_id,
            "outcome": site.outcome,
            "area_deg2": (
                0.0 if site.replaced else brute.area_and_centroid(site.rings)[0]
            ),
            "boundary_deg": 0.0 if site.replaced else brute.boundary_length(site.rings),
        }
        for site in sites
    ]
    actual = geometry.repair_geometry(spark, tables).select(*expected[0])
    assert_same_rows(actual, expected, rel=1e-8, tolerance=0)


def test_replace_bad_geometry(spark, tables, sites):
    expected = [
        {
            "site_id": site.site_id,
            "nonfinite": any(
                v is None or not math.isfinite(v) for p in site.stored for v in p
            ),
            "replaced": site.replaced,
            "stored_vertices": len(site.points),
            **dict(zip(BBOX_COLUMNS, brute.bounds(site.points))),
        }
        for site in sites
    ]
    assert_same_rows(
        geometry.replace_bad_geometry(spark, tables), expected, rel=0, tolerance=0
    )


def test_bad_geometry_count(spark, tables, judged):
    counts_by_area = defaultdict(Counter)
    for dataset, dataset_sites in judged.items():
        for site in dataset_sites:
            counts_by_area[dataset, site.row.get("area_id")][site.outcome] += 1
    expected = [
        {
            "dataset": dataset,
            "area_id": area_id,
            "site_count": counts.total(),
            **{
                f"{name}_count": counts[name]
                for name in ("dropped", "replaced", "repaired")
            },
            "valid_count": counts["kept"],
        }
        for (dataset, area_id), counts in counts_by_area.items()
    ]
    assert_same_rows(geometry.bad_geometry_count(spark, tables), expected)


def test_estimate_utm_zone(spark, tables, judged):
    expected = []
    for dataset, dataset_sites in judged.items():
        points = [point for site in dataset_sites for point in site.points]
        non_placeholder_points = [
            point
            for site in dataset_sites
            if not site.replaced
            for point in site.points
        ]
        zone_fields = {
            "zone": brute.utm_epsg(points) % 100,
            "epsg": brute.utm_epsg(points),
        }
        row = {
            "dataset": dataset,
            **dict(zip(BBOX_COLUMNS, brute.bounds(points))),
            **zone_fields,
        }
        expected.append(
            row | {"epsg_without_placeholders": brute.utm_epsg(non_placeholder_points)}
        )
    assert_same_rows(geometry.estimate_utm_zone(spark, tables), expected)


def test_project_to_utm(spark, tables, sites, epsg):
    keyed_vertices = [
        (
            {"site_id": site.site_id, "polygon_pos": p, "ring_pos": r, "vertex_pos": v},
            vertex,
        )
        for site in sites
        if not site.replaced
        for p, polygon in enumerate(site.row["geom"]["coordinates"])
        for r, ring in enumerate(polygon or [])
        for v, vertex in enumerate(ring)
    ]
    utm_points = brute.to_utm(
        [(vertex["x"], vertex["y"]) for _, vertex in keyed_vertices], epsg
    )
    expected = [
        vertex_key | {"epsg": epsg, "easting": x, "northing": y}
        for (vertex_key, _), (x, y) in zip(keyed_vertices, utm_points)
    ]
    assert_same_rows(
        geometry.project_to_utm(spark, tables), expected, rel=0, tolerance=1e-6
    )


def test_geometry_features(sites, epsg, measured):
    assert set(measured) == {site.site_id for site in sites}
    for site in sites:
        row = measured[site.site_id]
        if site.replaced:
            assert [row[name] for name in GEOMETRY_COLUMNS] == [0] * 13
            continue
        # The reference computes intersections after projection and the library before it,
        # so repaired geometries need a looser tolerance.
        rel_tol = 1e-5 if site.outcome == "repaired" else 1e-7
        expected = brute.shape_features(site.polygons, epsg)
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=rel_tol
        )
        if site.outcome == "kept":
            shells = [polygon[0] for polygon in site.polygons]
            assert row["num_vertices"] == sum(len(s) + (s[0] != s[-1]) for s in shells)


@pytest.mark.parametrize(
    "query",
    [
        geometry.polygon_area_perimeter,
        geometry.rotated_rectangle,
        geometry.centroid,
        geometry.convex_area,
        geometry.bbox_extent,
        geometry.vertex_count,
        geometry.max_radius,
    ],
)
def test_individual_measures_match_geometry_features(spark, tables, measured, query):
    result = query(spark, tables)
    columns = result.columns
    assert_same_rows(
        result, [{name: row[name] for name in columns} for row in measured.values()]
    )


def test_local_zone_measures(spark, tables, sites, measured):
    actual = index_by_key(geometry.local_zone_measures(spark, tables))
    assert len(actual) == len(sites)
    for site in sites:
        expected = [None, 0, 0, None]
        if not site.replaced:
            local_epsg = brute.utm_epsg(site.points)
            rings = [brute.to_utm(ring, local_epsg) for ring in site.rings]
            area, _ = brute.area_and_centroid(rings)
            ratio = measured[site.site_id]["area_sqm"] / area
            expected = [local_epsg, area, brute.boundary_length(rings), ratio]
        assert values_match(
            list(actual[site.site_id].values())[1:], expected, rel=1e-5
        ), site.site_id


def _sizes(sites, measures_by_site, key_func):
    areas_by_group = defaultdict(list)
    for site in sites:
        if site.row.get("change_type") in CLASSES:
            areas_by_group[key_func(site.row)].append(
                measures_by_site[site.site_id]["area_sqm"]
            )
    return areas_by_group


def test_land_change_by_area(spark, tables, rows, sites, measured):
    area_names = {row["area_id"]: row["area_name"] for row in rows["survey_areas"]}
    groups = _sizes(
        sites, measured, lambda row: (row.get("area_id"), row["change_type"])
    )
    expected = [
        {
            "area_id": area_id,
            "change_type": change_type,
            "area_name": area_names.get(area_id),
            "site_count": len(areas_sqm),
            "total_sqm": sum(areas_sqm),
            "largest_sqm": max(areas_sqm),
        }
        for (area_id, change_type), areas_sqm in groups.items()
    ]
    assert_same_rows(reports.land_change_by_area(spark, tables), expected)


def test_approx_area_quantiles(spark, tables, sites, measured):
    groups = _sizes(sites, measured, lambda row: row["change_type"])
    result = collect_rows(reports.approx_area_quantiles(spark, tables))
    assert len(result) == 6 * len(groups)
    for row in result:
        areas_sqm = [area for area in groups[row["change_type"]] if area > 0]
        quantile = row["percentile"] / 100
        count = len(areas_sqm)
        assert row["site_count"] == count
        assert row["area_sqm"] in areas_sqm
        assert (
            sum(area < row["area_sqm"] for area in areas_sqm)
            <= (quantile + 0.001) * count + 1
        )
        assert (
            sum(area <= row["area_sqm"] for area in areas_sqm)
            >= (quantile - 0.001) * count - 1
        )
