"""Tests for train/test feature drift, checked against a NumPy reference."""

import numpy as np
import pytest

from groundshift.model.drift import feature_drift
from groundshift.operators.features import site_features
from groundshift.queries import learning
from groundshift.sources.tables import read_table
from tests.support import index_by_key


def test_drift_matches_numpy_for_every_feature(spark, tables):
    features = [
        site_features(
            read_table(spark, tables, f"{name}_sites"), labelled=False
        ).toArrow()
        for name in ("train", "test")
    ]
    drift_by_column = index_by_key(learning.feature_drift(spark, tables), "column_name")
    assert len(drift_by_column) == 309
    for name, row in drift_by_column.items():
        raw_values = [table[name].to_numpy().astype(float) for table in features]
        train, test = (
            np.sort(np.where(np.isfinite(v), v, 0).clip(-1e12, 1e12))
            for v in raw_values
        )
        ecdfs = [
            np.searchsorted(v, np.append(train, test), "right") / len(v)
            for v in (train, test)
        ]
        out_of_range = (test < train[0]) | (test > train[-1])
        expected_shares = [
            *(np.mean(~np.isfinite(v)) for v in raw_values),
            out_of_range.mean(),
        ]
        shares = [
            row[f"{kind}_share"]
            for kind in ("train_nonfinite", "test_nonfinite", "outside")
        ]
        assert shares == pytest.approx(expected_shares), name
        assert row["distance"] == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.005
        ), name


def test_distances_are_accurate_beyond_sketch_size_and_empty_input_returns_no_rows(
    spark,
):
    train_df = spark.range(200_000).selectExpr(
        "id AS shifted", "id % 2 AS flag", "-0.0D AS zero"
    )
    test_df = spark.range(200_000).selectExpr(
        "id + 50000 AS shifted", "1 AS flag", "0.0D AS zero"
    )
    distances = dict(
        feature_drift(train_df, test_df, train_df.columns)
        .select("column_name", "distance")
        .collect()
    )
    assert distances == pytest.approx(
        {"shifted": 0.25, "flag": 0.5, "zero": 0}, abs=0.005
    )
    assert feature_drift(train_df.limit(0), test_df, train_df.columns).collect() == []
    assert feature_drift(train_df, test_df.limit(0), train_df.columns).collect() == []
