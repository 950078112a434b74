"""Feature drift between a model's training and validation data and the sites to classify."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.numbers import is_finite, sanitize
from groundshift.functions.sql import (
    aggregate,
    append,
    array,
    literal,
    to_select_exprs,
    string_array,
)
from groundshift.model.matrix import approx_feature_quantiles, with_value_array
from groundshift.workspace import checkpoint_to_parquet

# Number of quantiles used to approximate each distribution. Keeps the CDF error below 0.2%.
QUANTILES = 1000


def _to_long_format(df: DataFrame) -> DataFrame:
    exploded_df = df.selectExpr("posexplode_outer(_row) AS (place, raw)")
    return append(
        exploded_df,
        {"value": sanitize("raw"), "nonfinite": f"double(NOT {is_finite('raw')})"},
    )


def _ks_distances(
    train_df: DataFrame, test_df: DataFrame, num_features: int
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for each feature position (``place``)."""
    probabilities = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    train_quantiles_df, test_quantiles_df = (
        append(
            approx_feature_quantiles(df, num_features, probabilities), {"step": step}
        )
        for df, step in ((train_df, "1"), (test_df, "-1"))
    )
    cdf_diff = "sum(step) OVER (PARTITION BY place ORDER BY cut_value)"
    cdf_diff_df = append(train_quantiles_df.union(test_quantiles_df), {"gap": cdf_diff})
    return aggregate(
        cdf_diff_df, ["place"], {"distance": f"max(abs(gap)) / {QUANTILES}"}
    )


def feature_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute drift metrics for each of ``columns``. Return no rows if either input is empty.

    The fractions of missing or infinite values are exact. On the sanitized values, ``distance`` is
    the Kolmogorov-Smirnov statistic, accurate to 0.005, and ``outside_share`` is the exact fraction
    of test values outside the training range.
    """
    train_df, test_df = (
        checkpoint_to_parquet(with_value_array(df, columns).select("_row"))
        for df in (train_df, test_df)
    )
    train_aggs = {
        "nonfinite": "avg(nonfinite)",
        "low": "min(value)",
        "high": "max(value)",
    }
    train_stats = sorted(
        aggregate(_to_long_format(train_df), ["place"], train_aggs).collect()
    )
    train_nonfinite, train_min, train_max = (
        f"double({array(literal(row[name]) for row in train_stats)}[place])"
        for name in train_aggs
    )
    test_aggs = {
        "test_nonfinite_share": "avg(nonfinite)",
        "outside_share": f"avg(double(value NOT BETWEEN {train_min} AND {train_max}))",
    }
    test_stats_df = aggregate(
        _to_long_format(test_df).filter(f"place < {len(train_stats)}"),
        ["place"],
        test_aggs,
    )
    output_exprs = {
        "column_name": f"{string_array(columns)}[place]",
        "train_nonfinite_share": train_nonfinite,
    }
    return test_stats_df.join(
        _ks_distances(train_df, test_df, len(columns)), "place"
    ).selectExpr(
        *to_select_exprs(output_exprs),
        "test_nonfinite_share",
        "distance",
        "outside_share",
    )
