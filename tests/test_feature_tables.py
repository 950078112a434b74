"""Tests for stored feature tables, derived tables and incremental refresh."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from groundshift.model import matrix
from groundshift.operators.features import (
    pack_features,
    site_features,
)
from groundshift.operators.labels import encode_label
from groundshift.plans.upkeep import FeatureStore, SiteStore
from groundshift.queries import (
    feature_tables,
)
from groundshift.schema import INPUT_BAND_COLUMNS, STATUS_COLUMNS
from groundshift.sources.tables import read_table
from tests.odd_rows import make_feature
from tests.support import (
    assert_same_rows,
    box,
    create_dataframe,
    geom,
    make_revision_row,
    make_site_row,
)


def _sanitize_value(value):
    return (
        max(-1e12, min(value, 1e12))
        if value is not None and math.isfinite(value)
        else 0.0
    )


def test_encode_label_requires_label_column(spark):
    with pytest.raises(ValueError, match="change_type"):
        encode_label(create_dataframe(spark, "test_sites", []))


def test_status_and_image_columns_are_optional(spark):
    sites_df = create_dataframe(
        spark, "test_sites", [make_site_row(1, ["01-02-2020", "01-01-2020"])]
    )
    minimal_df = sites_df.drop(*STATUS_COLUMNS, *INPUT_BAND_COLUMNS)
    assert_same_rows(
        site_features(minimal_df, False, 32729), site_features(sites_df, False, 32729)
    )


def test_assemble_features_handles_missing_and_string_columns(spark):
    df = spark.sql("SELECT 1 AS site_id, '2.5' AS a, 'many' AS b, 3e38D AS d")
    assert matrix.assemble_features(
        df, ["a", "b", "c", "d"]
    ).first().features == pytest.approx([2.5, 0, 0, 1e12])


def test_require_finite_reports_non_finite_columns(spark):
    check_expr = matrix.require_finite(
        "array(1D, NULL, double('NaN'), double('-inf'))", list("abcd")
    )
    with pytest.raises(SparkRuntimeException, match="remain in: b, c, d"):
        spark.range(1).selectExpr(check_expr).collect()


def test_deciles_stay_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr("id AS rising", "7 AS constant")
    deciles = {
        row[:2]: row[2] for row in matrix.feature_deciles(df, df.columns).collect()
    }
    for decile in range(1, 10):
        assert deciles["rising", decile] == pytest.approx(decile * 100_000, abs=2000)
        assert deciles["constant", decile] == 7


def _apply_revisions(sites, revisions):
    latest_by_site = {row["site_id"]: row for row in sites}
    for row in sorted(
        revisions, key=lambda row: (row["revised_at"], row["revision_id"])
    ):
        latest_by_site[row["site_id"]] = row
    return [row for row in latest_by_site.values() if not row.get("withdrawn")]


def test_merge_handles_out_of_order_and_duplicate_batches(
    spark, tables, rows, tmp_path
):
    revisions = random.Random(1).sample(
        rows["site_revisions"], len(rows["site_revisions"])
    )
    store = SiteStore(spark, str(tmp_path))
    store.create(read_table(spark, tables, "train_sites"))
    for batch in (2, 0, 2, 1, 0):
        store.merge(create_dataframe(spark, "site_revisions", revisions[batch::3]))
    expected = create_dataframe(
        spark, "train_sites", _apply_revisions(rows["train_sites"], revisions)
    )
    actual = store.read().drop("revision_id")
    assert actual.count() == expected.count()
    assert actual.subtract(expected).isEmpty()


def test_refresh_matches_full_rebuild(spark, tables, rows):
    merged_df = create_dataframe(
        spark,
        "train_sites",
        _apply_revisions(rows["train_sites"], rows["site_revisions"]),
    )
    expected = pack_features(site_features(merged_df, labelled=True), "site_id")
    assert_same_rows(feature_tables.refresh_feature_table(spark, tables), expected)


def test_refresh_is_incremental_unless_utm_zone_changes(spark, tmp_path):
    initial_rows = [
        make_site_row(1),
        make_site_row(2),
        make_site_row(3, geom=geom([box(20, -5.001, 20.001, -5)])),
    ]
    update = make_revision_row(1, 2, 1, urban_type="Rural")
    withdrawal = make_revision_row(2, 3, 1, withdrawn=True)
    site_store = SiteStore(spark, str(tmp_path / "sites"))
    feature_store = FeatureStore(spark, str(tmp_path), site_store)
    site_store.create(create_dataframe(spark, "train_sites", initial_rows))
    assert feature_store.refresh().epsg == 32731

    site_store.merge(create_dataframe(spark, "site_revisions", [update]))
    assert not feature_store.refresh().rebuilt
    (changes_path,) = tmp_path.glob("features/*-changes-*")
    assert [row.site_id for row in spark.read.parquet(str(changes_path)).collect()] == [
        2
    ]
    assert feature_store.refresh() is None

    site_store.merge(create_dataframe(spark, "site_revisions", [withdrawal]))
    result = feature_store.refresh()
    assert (result.rebuilt, result.epsg) == (True, 32729)
    merged_df = create_dataframe(
        spark, "train_sites", _apply_revisions(initial_rows, [update, withdrawal])
    )
    assert_same_rows(feature_store.read(), site_features(merged_df, labelled=True))
