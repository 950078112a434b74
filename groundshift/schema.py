"""Column names, table schemas and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from groundshift.vocabulary import BANDS, SLOTS

DATASETS = ("train", "test")

LABEL = "change_type"
TARGET = "target_change_type"

# Identifier columns. These are never used as model features.
ID_COLUMNS = ("site_id", "area_id", "file_id", "feature_pos")

# Map column in a feature table that holds extra properties with no dedicated column.
OTHER_PROPERTIES = "other_properties"

TAG_COLUMNS = ("urban_type", "geography_type")
DATE_COLUMNS = tuple(f"date{slot}" for slot in SLOTS)
STATUS_COLUMNS = tuple(f"change_status_date{slot}" for slot in SLOTS)

# Image columns are 1-based in the input and renumbered to 0-based to match the date columns.
INPUT_BAND_COLUMNS = tuple(
    f"img_{band}_date{slot + 1}" for slot in SLOTS for band in BANDS
)
BAND_COLUMNS = tuple(f"img_{band}_date{slot}" for slot in SLOTS for band in BANDS)

# Nested as polygons, then rings (exterior ring first), then vertices.
POLYGONS_TYPE = "array<array<array<struct<x: double, y: double>>>>"

# Spark types of the site properties, excluding IDs and geometry.
SITE_PROPERTIES = {
    **dict.fromkeys(TAG_COLUMNS + DATE_COLUMNS + STATUS_COLUMNS, "string"),
    **dict.fromkeys(INPUT_BAND_COLUMNS, "double"),
}

_SITE_FIELDS_DDL = ", ".join(
    [
        "area_id bigint",
        f"geom struct<kind: string, coordinates: {POLYGONS_TYPE}>",
        *(f"{name} {data_type}" for name, data_type in SITE_PROPERTIES.items()),
    ]
)

_INPUT_FILE_SCHEMA = "file_id bigint, file_name string, dataset string, arrived_at timestamp_ntz, body string"

TABLE_SCHEMAS = {
    "train_sites": f"site_id bigint, {_SITE_FIELDS_DDL}, {LABEL} string",
    "test_sites": f"site_id bigint, {_SITE_FIELDS_DDL}",
    "site_revisions": (
        "revision_id bigint, site_id bigint, revised_at timestamp_ntz, arrived_at timestamp_ntz, "
        f"withdrawn boolean, {_SITE_FIELDS_DDL}, {LABEL} string"
    ),
    "site_files": _INPUT_FILE_SCHEMA,
    "partner_files": f"{_INPUT_FILE_SCHEMA}, date_format string",
    "observation_feed": (
        "observation_id bigint, site_id bigint, observed_at timestamp_ntz, "
        "arrived_at timestamp_ntz, change_status string, "
        + ", ".join(f"{band} double" for band in BANDS)
    ),
    "class_scores": (
        "score_id bigint, run_name string, fold int, area_id bigint, true_class int, "
        "probabilities array<double>"
    ),
    "survey_areas": "area_id bigint, area_name string, province string",
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing any missing columns. Triggers no Spark job."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")
    return df


def get_key_columns(df: DataFrame, required: bool = True) -> list[str]:
    """Return the key columns that identify and order the sites in ``df``.

    Prefers ``file_id`` and ``feature_pos``, falling back to ``site_id``. In data loaded from
    GeoJSON files, ``site_id`` is an ordinary property that may be missing or duplicated.
    """
    for keys in (["file_id", "feature_pos"], ["site_id"]):
        if set(keys) <= set(df.columns):
            return keys
    if required:
        raise ValueError(
            "The table lacks required columns: site_id, or file_id and feature_pos"
        )
    return []
