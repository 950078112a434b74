"""Test overlaps and nearest neighbours against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from groundshift.operators.neighbours import EARTH_RADIUS_M, nearest_neighbours
from groundshift.operators.overlaps import overlapping_pairs
from groundshift.queries import geometry
from groundshift.schema import DATASETS
from groundshift.vocabulary import CLASSES
from tests import brute_geometry as brute
from tests.support import (
    to_coordinate_pairs,
    box,
    create_dataframe,
    geom,
    make_site_row,
)


def _flatten_rings(polygons):
    return [ring for polygon in polygons for ring in polygon]


def _is_usable_outline(polygons):
    return any(_flatten_rings(polygons)) and brute.problem(polygons) in (
        "none",
        "topology",
    )


@pytest.fixture(scope="module")
def shapes(spark, tables, rows):
    """Return the rings and class code of each usable site, training sites first."""
    shapes_by_site = {}
    for dataset in DATASETS:
        for row in sorted(rows[f"{dataset}_sites"], key=lambda row: row["site_id"]):
            label = row.get("change_type")
            polygons = to_coordinate_pairs(row.get("geom"))
            if _is_usable_outline(polygons):
                code = CLASSES.index(label) if label in CLASSES else None
                shapes_by_site[dataset, row["site_id"]] = _flatten_rings(polygons), code
    return shapes_by_site


def _brute_force_overlaps(outlines):
    """Yield both overlap ratios and the IoU for each pair with overlapping bounding boxes.

    The combined rings of two shapes enclose their symmetric difference (XOR).
    """
    keys = list(outlines)
    boxes = np.array([brute.bounds(sum(r, [])) for r in outlines.values()])
    min_lt_max = (boxes[:, None, :2] < boxes[:, 2:]).all(axis=2)
    for i, j in np.argwhere(np.triu(min_lt_max & min_lt_max.T, 1)):
        a, b = outlines[keys[i]], outlines[keys[j]]
        area_a, area_b, xor_area = (
            brute.area_and_centroid(rings)[0] for rings in (a, b, a + b)
        )
        overlap = (area_a + area_b - xor_area) / 2
        yield (keys[i], keys[j]), (
            overlap / area_a,
            overlap / area_b,
            overlap / (overlap + xor_area),
        )


def _assert_same_overlaps(actual, expected):
    assert sum(max(ratios) > 1e-7 for ratios in expected.values()) > 20
    for pair in actual.keys() | expected.keys():
        assert actual.get(pair, (0, 0, 0)) == pytest.approx(
            expected[pair], abs=1e-7
        ), pair


def test_overlaps_match_brute_force_with_coincident_edges_and_vertices(spark):
    rng = random.Random(4)

    def make_random_ring():
        size = rng.choice([1, 2, 3, 8, 20])
        x = rng.randint(-10, 10 - size)
        y = rng.randint(-10, 10 - size)
        vertices = [
            (x + rng.randint(0, size), y + rng.randint(0, size)) for _ in range(4)
        ]
        return rng.choice(
            [vertices, box(x, y, x + size, y + size)[:: rng.choice([1, -1])]]
        )

    outlines = [
        [[make_random_ring() for _ in range(rng.randint(1, 2))]] for _ in range(150)
    ]
    circle = [
        (5 * np.cos(angle), 5 * np.sin(angle)) for angle in np.arange(0, 6.2, 0.05)
    ]
    outlines += [[[circle]], [[circle[::-1]]], [[box(0, 0, 1e-3, 1e-3)]]]
    sites_df = create_dataframe(
        spark,
        "test_sites",
        [make_site_row(n, geom=geom(*o)) for n, o in enumerate(outlines)],
    )
    pairs = overlapping_pairs(sites_df, "site_id").collect()
    actual = {(row.a.site_id, row.b.site_id): row[2:] for row in pairs}
    usable_outlines = {
        n: _flatten_rings(o) for n, o in enumerate(outlines) if _is_usable_outline(o)
    }
    expected = dict(_brute_force_overlaps(usable_outlines))
    assert len(actual) == len(pairs) and min(map(max, actual.values())) > 1e-7
    _assert_same_overlaps(actual, expected)
    assert overlapping_pairs(sites_df.limit(0), "site_id").collect() == []


def test_overlapping_sites(spark, tables, shapes):
    pairs = geometry.overlapping_sites(spark, tables).collect()
    expected = dict(
        _brute_force_overlaps({key: rings for key, (rings, _) in shapes.items()})
    )
    _assert_same_overlaps({(row[:2], row[2:4]): row[4:7] for row in pairs}, expected)
    for row in pairs:
        codes = shapes[row[:2]][1], shapes[row[2:4]][1]
        assert row.labels_conflict == (None if None in codes else codes[0] != codes[1])


def _haversine_distances(origin, points):
    (lon, lat), (lons, lats) = np.radians(origin), np.radians(points).T
    lon_term = np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lats - lat) / 2) ** 2 + lon_term))
    )


def _assert_nearest_neighbours(actual, points, candidates, k):
    """Check ``(site, rank, neighbour, distance)`` rows against a brute-force k-NN search.

    Return the expected neighbours of each site.
    """
    actual_by_site = {key: [] for key in points}
    expected = {}
    for key, *row in sorted(actual):
        actual_by_site[key].append(row)
    candidate_points = np.reshape([points[key] for key in candidates], (-1, 2))
    index_by_key = {key: n for n, key in enumerate(candidates)}
    for key, point in points.items():
        distances = _haversine_distances(point, candidate_points)
        nearest_indices = np.argsort(distances, kind="stable")[: k + 1]
        top_k = [n for n in nearest_indices if candidates[n] != key][:k]
        assert [rank for rank, *_ in actual_by_site[key]] == list(
            range(1, len(top_k) + 1)
        )
        for (_, neighbour, distance), n in zip(actual_by_site[key], top_k):
            assert neighbour != key
            assert abs(distances[[n, index_by_key[neighbour]]] - distance).max() < 1e-3
        expected[key] = [candidates[n] for n in top_k]
    return expected


@pytest.mark.parametrize(("labelled", "k"), [(2000, 5), (3, 5), (0, 2)])
def test_neighbours_are_exact_for_dense_clusters_and_distant_points(spark, labelled, k):
    rng = np.random.default_rng(1)
    cluster_centres = np.array([(179.999, 10), (-179.999, 10), (5, 89.99), (5, 45)])
    points = (
        cluster_centres[rng.integers(4, size=3000)] + rng.normal(size=(3000, 2)) * 1e-3
    )
    points[::3] = 5, 45
    points[2500:] = rng.uniform((-180, -80), (180, 80), (500, 2))
    points = dict(enumerate(points.tolist()))
    rows = [(key, *point) for key, point in points.items()]
    sites_df = spark.createDataFrame(rows, "id long, lon double, lat double")
    nearest_df = nearest_neighbours(
        sites_df, sites_df.filter(f"id < {labelled}"), k, points_per_cell=200
    )
    columns = "site.id", "neighbour_rank", "neighbour.id", "distance_m"
    actual = sorted(nearest_df.select(*columns).collect())
    expected = _assert_nearest_neighbours(actual, points, list(range(labelled)), k)
    assert [row[2] for row in actual] == sum(expected.values(), [])


def test_nearest_labelled_sites(spark, tables, shapes):
    rows = geometry.nearest_labelled_sites(spark, tables).collect()
    assert all(
        row.neighbour_class == shapes["train", row.neighbour_id][1] for row in rows
    )
    actual = [
        (row[:2], row.neighbour_rank, ("train", row.neighbour_id), row[-1])
        for row in rows
    ]
    centroids = {
        key: brute.area_and_centroid(rings)[1] for key, (rings, _) in shapes.items()
    }
    labelled_keys = [key for key, (_, code) in shapes.items() if code is not None]
    _assert_nearest_neighbours(actual, centroids, labelled_keys, 5)
