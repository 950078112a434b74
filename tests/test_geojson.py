"""Tests for the GeoJSON file queries, using Python's JSON parser as the reference."""

import gzip
import json
import math

import pytest

from groundshift.functions import projection
from groundshift.functions.sql import replace
from groundshift.queries import files as queries
from groundshift.schema import DATASETS
from tests import brute_geometry
from tests.brute_geojson import number
from tests.odd_rows import make_feature_collection, make_feature, make_site_file
from tests.support import box, index_by_key, write_table


def _infer_column_type(entries):
    non_null_values = [value for _, value in entries if value is not None]
    if not non_null_values:
        return "unknown"
    return (
        "double"
        if all(number(value) is not None for value in non_null_values)
        else "string"
    )


VALIDATION_COLUMNS = [
    "readable",
    "feature_count",
    "missing_columns",
    "declared_name",
    "epsg",
    "outcome",
]


def _make_layout_variants():
    """Serialize one feature collection in several JSON layouts.

    Two features are missing a date, and the variant with a CRS declares it as the last key.
    """
    features = [
        make_feature(date0=str(n), note='}]},"\\', img_red_std_date1=math.inf)
        for n in range(40)
    ]
    for feature in features[3:5]:
        del feature["properties"]["date4"]
    collection = {
        "bbox": [0, 0, 1, 1],
        "features": features,
        "links": [{"properties": {"a": 1}}],
    }
    projected = collection | {"crs": {"properties": {"name": "EPSG:3857"}}}
    feature_per_line = (
        '{"features": [\n' + ",\n".join(map(json.dumps, features)) + "\n]}\n"
    )
    return [
        json.dumps(collection),
        json.dumps(collection, indent=2),
        feature_per_line,
        json.dumps(projected, indent=1),
    ]


def _make_parser_fallback_files():
    """Build valid files that exceed Spark's JSON string, key, number and nesting limits."""
    small_feature = make_feature(date0="small")
    template = make_feature_collection(
        make_feature(date0="large", odd="@"), make_feature()
    )
    return [
        make_feature_collection(
            small_feature, make_feature(urban_type="x" * 21_000_000), small_feature
        ),
        make_feature_collection(small_feature, make_feature(**{"k" * 60_000: 1})),
        template.replace('"@"', "0." + "3" * 2000),
        template.replace('"@"', "[" * 1200 + "]" * 1200),
        json.dumps(
            {
                "k" * 60_000: 1,
                **json.loads(make_feature_collection(small_feature, crs="EPSG:3857")),
            }
        ),
        # Unlike the others, this file is intentionally truncated.
        make_feature_collection(small_feature, make_feature(**{"k" * 60_000: 1}))[:-4]
        + "]}",
    ]


def test_align_features_handles_thousands_of_columns(spark, tmp_path):
    body = make_feature_collection(make_feature(**{f"p{n}": n for n in range(6000)}))
    site_files = [
        make_site_file(n, body, dataset) for n, dataset in enumerate(DATASETS)
    ]
    write_table(tmp_path / "site_files.parquet", "site_files", site_files)
    aligned_df = queries.align_features(spark, str(tmp_path)).filter(
        "column_name LIKE 'p%'"
    )
    assert dict(aligned_df.select("column_name", "feature_value").collect()) == {
        f"p{n}": n for n in range(6000)
    }


def test_projection_is_accurate_far_from_central_meridian(spark):
    points = [
        (float(lon), float(lat))
        for lon in range(-37, 44, 8)
        for lat in range(-80, 85, 10)
    ]
    points_df = spark.createDataFrame(points, "x double, y double").selectExpr(
        "struct(x, y) AS v"
    )
    for epsg in ("32631", "32731"):
        projected_df = points_df.selectExpr(f"{projection.to_utm('v', epsg)} AS m")
        result = projected_df.selectExpr("m", projection.from_utm("m", epsg)).collect()
        for point, expected, row in zip(
            points, brute_geometry.to_utm(points, int(epsg)), result
        ):
            assert tuple(row[0]) == pytest.approx(expected, rel=0, abs=1e-4)
            assert tuple(row[1]) == pytest.approx(point, rel=0, abs=1e-9)
    published_utm = (500000.0, 4982950.400)
    assert brute_geometry.to_utm([(3, 45)], 32631)[0] == pytest.approx(
        published_utm, rel=0, abs=1e-3
    )


def test_shape_features_are_independent_of_declared_crs(spark, tmp_path):
    ring = box(14.5, -41.002, 14.503, -41.0)

    def project_to_mercator(eccentricity):
        def isometric_latitude(sin_lat):
            return math.atanh(sin_lat) - eccentricity * math.atanh(
                eccentricity * sin_lat
            )

        radians = [(math.radians(lon), math.radians(lat)) for lon, lat in ring]
        return [
            (6378137 * lon, 6378137 * isometric_latitude(math.sin(lat)))
            for lon, lat in radians
        ]

    rings_by_crs = {
        None: ring,
        "EPSG:4258": ring,
        "urn:ogc:def:crs:EPSG::3857": project_to_mercator(0),
        "EPSG:3395": project_to_mercator(0.0818191908426215),
        "EPSG:32733": brute_geometry.to_utm(ring, 32733),
        "EPSG:32631": brute_geometry.to_utm(ring, 32631),
        "works grid": ring,
    }
    bodies = [
        make_feature_collection(
            make_feature({"type": "Polygon", "coordinates": [points]}), crs=name
        )
        for name, points in rings_by_crs.items()
    ]
    site_files = [make_site_file(n, body) for n, body in enumerate(bodies)]
    write_table(tmp_path / "site_files.parquet", "site_files", site_files)

    result = index_by_key(
        queries.reproject_declared_crs(spark, str(tmp_path)), "file_id"
    )
    unknown_crs_row = result.pop(len(rings_by_crs) - 1)
    assert (unknown_crs_row["outcome"], unknown_crs_row["area_sqm"]) == (
        "unknown_crs",
        None,
    )
    expected = brute_geometry.shape_features([[ring]], 32733) | {"utm_epsg": 32733}
    assert len(result) == len(rings_by_crs) - 1
    for row in result.values():
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-8
        )
