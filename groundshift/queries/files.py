"""Queries over the input GeoJSON files."""

from pyspark.sql import DataFrame, SparkSession

from groundshift.functions import outline, projection
from groundshift.functions.sql import append, is_in
from groundshift.operators import measures, properties, zones
from groundshift.operators.outlines import COORDINATES, clean_outlines
from groundshift.schema import DATASETS
from groundshift.sources import geojson
from groundshift.sources.tables import read_table


def _read_site_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "site_files", spread=True)


def _read_dataset_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    files = _read_site_files(spark, sf_dir).filter(is_in("dataset", DATASETS))
    return geojson.parse_files(files).features("true", "dataset")


def geojson_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one typed row per GeoJSON feature, with a geometry summary."""
    features = geojson.scan_features(_read_site_files(spark, sf_dir))
    return append(features, {"points": outline.vertices(COORDINATES)}).selectExpr(
        "file_id",
        "feature_pos",
        "dataset",
        "geom.kind AS geometry_type",
        f"array_size({outline.rings(COORDINATES)}) AS ring_count",
        "array_size(points) AS stored_vertices",
        "get(points, 0).x AS first_x",
        "get(points, 0).y AS first_y",
        *geojson.KNOWN_PROPERTIES,
    )


def require_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file is readable and which required properties are missing."""
    return geojson.parse_files(_read_site_files(spark, sf_dir)).files.select(
        "file_id", "readable", "feature_count", "missing_columns", "accepted"
    )


def default_crs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each readable file's CRS, defaulting to WGS84 if none is declared."""
    readable_files = geojson.parse_files(_read_site_files(spark, sf_dir)).files.filter(
        "readable"
    )
    return readable_files.select("file_id", "declared_name", "epsg", "defaulted")


def infer_property_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the property schema of the training and test GeoJSON features."""
    return properties.infer_property_schema(_read_dataset_features(spark, sf_dir))


def align_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the test properties to the numeric properties of the training schema."""
    return properties.align_test_properties(_read_dataset_features(spark, sf_dir))


def reproject_declared_crs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproject each feature with coordinates from its file's CRS and measure it in metres.

    Files can cover any region, so each site is measured in its local UTM zone. ``outcome`` is the
    geometry cleaning result, or ``unknown_crs`` (with null measures) if the CRS is unsupported.
    """
    parsed = geojson.parse_files(_read_site_files(spark, sf_dir))
    sites = geojson.with_site_outlines(parsed.features("true", "dataset", "epsg"))
    cleaned = measures.add_local_zone(clean_outlines(zones.to_wgs84(sites)))
    site_measures = append(
        measures.add_shape_features(cleaned, "local_epsg"),
        {"supported": projection.is_supported_crs("epsg")},
    )
    return site_measures.selectExpr(
        "file_id",
        "feature_pos",
        "dataset",
        "epsg AS source_epsg",
        "local_epsg AS utm_epsg",
        "if(supported, outcome, 'unknown_crs') AS outcome",
        *(
            f"if(supported, {name}, NULL) AS {name}"
            for name in measures.GEOMETRY_COLUMNS
        ),
    )
