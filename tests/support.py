"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundshift.schema import DATE_COLUMNS, STATUS_COLUMNS, TABLE_SCHEMAS
from groundshift.vocabulary import BANDS

NEW_YEAR = datetime(2022, 1, 1)


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def geom(*polygons):
    """Build a ``geom`` value from polygons (lists of rings of (x, y) pairs), preserving nulls."""

    def convert(item, depth):
        if item is None:
            return None
        return (
            [convert(part, depth - 1) for part in item]
            if depth
            else dict(zip("xy", item))
        )

    return {"kind": "MultiPolygon", "coordinates": convert(polygons, 3)}


def to_coordinate_pairs(geom_value):
    """Return a ``geom`` value's polygons with (x, y) vertices, treating null lists as empty."""
    return [
        [
            [(v["x"], v["y"]) if v else (None, None) for v in ring or []]
            for ring in polygon
        ]
        for polygon in (geom_value or {}).get("coordinates") or []
        if polygon
    ]


def make_site_row(site_id, dates=(), statuses=(), **columns):
    return {
        "site_id": site_id,
        "geom": geom([box(-10.001, -5.001, -10.0, -5.0)]),
        **dict(zip(DATE_COLUMNS, dates)),
        **dict(zip(STATUS_COLUMNS, statuses)),
        **columns,
    }


def make_revision_row(revision_id, site_id, day_offset, withdrawn=False, **columns):
    timestamp = NEW_YEAR + timedelta(days=day_offset)
    payload = {"site_id": site_id} if withdrawn else make_site_row(site_id, **columns)
    metadata = {
        "revision_id": revision_id,
        "revised_at": timestamp,
        "arrived_at": timestamp,
    }
    return {**payload, **metadata, "withdrawn": withdrawn}


def make_observation_row(observation_id, site_id, day_offset, status, band=100.0):
    return {
        "observation_id": observation_id,
        "site_id": site_id,
        "observed_at": (
            None if day_offset is None else NEW_YEAR + timedelta(days=day_offset)
        ),
        "arrived_at": NEW_YEAR,
        "change_status": status,
        **dict.fromkeys(BANDS, band),
    }


def _build_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def write_table(path, table_name, rows):
    """Write rows to Parquet with the schema of ``table_name``. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(table_name, rows), path)


def create_dataframe(spark, table_name, rows):
    """Create a multi-partition DataFrame from rows, using the schema of ``table_name``."""
    return spark.createDataFrame(
        _build_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    ).repartition(4)


def collect_rows(table):
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else table


def index_by_key(table, key="site_id"):
    rows = collect_rows(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def weighted_f1(pairs):
    true_counts = Counter(t for t, _ in pairs)
    pred_counts = Counter(p for _, p in pairs)
    true_positives = Counter(t for t, p in pairs if t == p)
    return sum(
        n * 2 * true_positives[c] / (n + pred_counts[c]) for c, n in true_counts.items()
    ) / len(pairs)


def values_match(actual, expected, rel=1e-9, tolerance=1e-9):
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            values_match(a, e, rel, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=rel, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, rel=1e-9, tolerance=1e-9):
    """Assert that rows and columns match within floating-point tolerance, ignoring row order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    approx_columns = {
        k for row in actual + expected for k in row if isinstance(row[k], float | list)
    }

    def sort_key(row):
        return [
            repr(value) for name, value in row.items() if name not in approx_columns
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for name, value in actual_row.items():
            assert values_match(
                value, expected_row[name], rel, tolerance
            ), f"{name} is {value!r} instead of {expected_row[name]!r} at {sort_key(actual_row)[:3]}"
