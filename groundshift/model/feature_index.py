"""Feature selection and the mapping from feature columns to vector positions.

A feature is either a top-level column or a key of the ``other_properties`` map. The same selection
and ordering rules apply to both, so results do not depend on where a property is stored.
"""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType, NumericType

from groundshift.functions.sql import append, literal, string_array
from groundshift.operators import features, tags
from groundshift.operators.measures import GEOMETRY_COLUMNS
from groundshift.operators.ordering import number_rows
from groundshift.schema import ID_COLUMNS, OTHER_PROPERTIES, TARGET
from groundshift.workspace import checkpoint_to_parquet

# Feature groups in model order, with their standard columns. The first matching group applies.
FEATURE_GROUPS = {
    "geometry": GEOMETRY_COLUMNS,
    "tag_flags": tags.TAG_FLAG_COLUMNS,
    "neighbourhood": tags.NEIGHBOURHOOD_COLUMNS,
    "spectral": features.SPECTRAL_COLUMNS,
    "time": features.TIME_COLUMNS,
    "status_flags": features.STATUS_FLAG_COLUMNS,
    "other": (),
}

# Columns with these prefixes are treated as tag flags.
TAG_FLAG_PREFIXES = ("urban_", "geo_")

INDEX_SCHEMA = "column_name string, feature_group string, column_pos int"


class FeatureIndex(Sequence[str]):
    """Feature names backed by a materialized ``INDEX_SCHEMA`` table, as their number is unbounded.

    Selection, assembly and saving only join and copy ``rows``. The full list of names is collected
    to the driver only when a caller accesses the index as a list.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self._width = rows, rows.count()

    def __len__(self) -> int:
        return self._width

    def __getitem__(self, place):
        return self._names[place]

    @cached_property
    def _names(self) -> list[str]:
        return self.rows.toArrow().sort_by("column_pos")["column_name"].to_pylist()

    def places(self, names: Sequence[str]) -> dict[str, int]:
        """Map each of ``names`` found in the index to its vector position, ordered by position."""
        matched_df = self.rows.filter(
            f"array_contains({string_array(names)}, column_name)"
        )
        sorted_rows = sorted(matched_df.select("column_pos", "column_name").collect())
        return {name: position for position, name in sorted_rows}


def feature_group(column: str) -> str:
    """Return the group in ``FEATURE_GROUPS`` that a column belongs to."""
    if column.startswith(TAG_FLAG_PREFIXES):
        return "tag_flags"
    return next(
        (group for group, names in FEATURE_GROUPS.items() if column in names), "other"
    )


def build_index_table(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return the feature columns as a DataFrame with ``INDEX_SCHEMA``."""
    if isinstance(columns, FeatureIndex):
        return columns.rows
    index_data = {
        "column_name": list(columns),
        "feature_group": [feature_group(name) for name in columns],
        "column_pos": pa.array(range(len(columns)), pa.int32()),
    }
    return spark.createDataFrame(pa.table(index_data)).coalesce(1)


def has_other_properties(df: DataFrame) -> bool:
    """Return whether a feature table has the ``other_properties`` map column."""
    return OTHER_PROPERTIES in df.columns and isinstance(
        df.schema[OTHER_PROPERTIES].dataType, MapType
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _describe_columns(df: DataFrame) -> DataFrame:
    """List each column and map key with its ``numeric`` flag, group and sort key (``turn``).

    Within a group, standard columns sort in schema order and all other columns tie for last.
    """
    numeric_cols = set(numeric_columns(df))
    last_position = len(df.columns)
    flat_df = df.drop(OTHER_PROPERTIES) if has_other_properties(df) else df
    rows = [
        {
            "column_name": name,
            "numeric": name in numeric_cols,
            "feature_group": feature_group(name),
            "turn": position if name in features.STANDARD_NAMES else last_position,
        }
        for position, name in enumerate(flat_df.columns)
    ]
    columns_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    if flat_df is df:
        return columns_df
    is_flag = " OR ".join(
        f"startswith(key, {literal(prefix)})" for prefix in TAG_FLAG_PREFIXES
    )
    map_keys_df = df.selectExpr(f"explode({OTHER_PROPERTIES})").selectExpr(
        "key",
        "value.inferred_type = 'double'",
        f"if({is_flag}, 'tag_flags', 'other')",
        f"{last_position}L",
    )
    return columns_df.union(map_keys_df.distinct())


def _select_features_by_join(
    train_df: DataFrame, test_df: DataFrame, excluded_cols: Sequence[str]
) -> FeatureIndex:
    is_candidate = (
        f"numeric AND NOT array_contains({string_array(excluded_cols)}, column_name)"
    )
    common_df = (
        _describe_columns(train_df)
        .filter(is_candidate)
        .join(_describe_columns(test_df), "column_name", "left_semi")
    )
    group_order = f"array_position({string_array(FEATURE_GROUPS)}, feature_group)"
    selected_df = checkpoint_to_parquet(append(common_df, {"group_turn": group_order}))
    indexed_df = number_rows(
        selected_df, "place", ["group_turn", "turn", "column_name"]
    )
    columns = "column_name", "feature_group", "int(place) AS column_pos"
    return FeatureIndex(checkpoint_to_parquet(indexed_df.selectExpr(*columns)))


def select_features(
    train_df: DataFrame,
    test_df: DataFrame | None = None,
    id_cols: Sequence[str] = ID_COLUMNS,
) -> Sequence[str]:
    """Select the numeric columns of ``train_df`` also in ``test_df``, ordered by feature group.

    IDs and the target are excluded. If both inputs are flat, only their schemas are read and no
    Spark job is triggered.
    """
    test_df = train_df if test_df is None else test_df
    excluded_cols = [TARGET, *id_cols]
    if has_other_properties(train_df) or has_other_properties(test_df):
        selected = _select_features_by_join(train_df, test_df, excluded_cols)
    else:
        candidate_cols = set(test_df.columns).difference(excluded_cols)
        common_cols = (
            name for name in numeric_columns(train_df) if name in candidate_cols
        )
        selected = sorted(
            common_cols,
            key=lambda name: list(FEATURE_GROUPS).index(feature_group(name)),
        )
    if not selected:
        raise ValueError("No feature was selected: the tables share no numeric column")
    return selected
