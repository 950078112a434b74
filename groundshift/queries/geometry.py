"""Queries that validate, repair, project and measure site geometries."""

from pyspark.sql import DataFrame, SparkSession

from groundshift.functions import outline
from groundshift.functions.sql import append, to_select_exprs
from groundshift.operators import (
    adjacency,
    measures,
    neighbours,
    outlines,
    overlaps,
    zones,
)
from groundshift.operators.labels import encode_label
from groundshift.operators.outlines import COORDINATES
from groundshift.schema import DATASETS, TARGET
from groundshift.sources.tables import read_all_sites, read_table
from groundshift.workspace import new_folder, store, checkpoint_to_parquet


def _read_geometries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "train_sites", spread=True).select(
        "site_id", "geom"
    )


def _select_measures(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return measures.measure_sites(_read_geometries(spark, sf_dir)).selectExpr(
        "site_id", *columns
    )


def _select_planar_measures(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    cleaned = outlines.clean_outlines(_read_geometries(spark, sf_dir))
    return measures.add_planar_measures(cleaned).selectExpr("site_id", *columns)


def drop_empty_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return training sites with non-empty geometry and their polygon, ring and vertex counts."""
    return outlines.drop_empty_geometry(
        read_table(spark, sf_dir, "train_sites")
    ).selectExpr(
        "site_id",
        "area_id",
        "change_type",
        "geom.kind",
        f"size({COORDINATES}) AS polygon_count",
        f"size({outline.rings(COORDINATES)}) AS ring_count",
        f"{outline.vertex_total(COORDINATES)} AS stored_vertices",
    )


def flag_invalid_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each geometry's validity flag and, if invalid, the reason."""
    flagged = outlines.flag_outlines(_read_geometries(spark, sf_dir))
    return flagged.selectExpr("site_id", "problem = 'none' AS is_valid", "problem")


def repair_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned geometries and return their cleaning outcomes and planar measures."""
    cleaned = outlines.clean_outlines(_read_geometries(spark, sf_dir))
    stored = store(cleaned, new_folder(spark, "clean-outlines"))
    return measures.add_planar_measures(stored).select(
        "site_id", "outcome", "polygon_count", "hole_count", "area_deg2", "boundary_deg"
    )


def replace_bad_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag geometries replaced by the placeholder point and return each site's resulting bounds."""
    sites = outlines.replace_bad_geometry(_read_geometries(spark, sf_dir))
    return append(sites, {"points": outline.vertices(COORDINATES)}).selectExpr(
        "site_id",
        "nonfinite",
        "replaced",
        "size(points) AS stored_vertices",
        *to_select_exprs(outline.bounds("points")),
    )


def bad_geometry_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dropped, replaced, repaired and unchanged geometries per dataset and area."""
    sites = read_all_sites(spark, sf_dir, ["area_id", "geom"], spread=True)
    return outlines.count_outcomes(sites, "dataset", "area_id")


def estimate_utm_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bounds and UTM zone of each site table, with and without placeholder points."""
    extents = zones.site_extents(
        read_all_sites(spark, sf_dir, ["geom"], spread=True), "dataset"
    )
    return zones.estimate_utm_zone(extents, "dataset").drop("replaced_count")


def project_to_utm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project every stored vertex to the table's UTM zone, in metres."""
    sites = _read_geometries(spark, sf_dir)
    return zones.project_vertices(sites, zones.utm_epsg_from_sites(sites), "site_id")


def local_zone_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each site in its local UTM zone and report area distortion in the table's zone."""
    sites = _read_geometries(spark, sf_dir)
    cleaned = outlines.clean_outlines(sites)
    return measures.add_zone_distortion(
        cleaned, zones.utm_epsg_from_sites(sites)
    ).select(
        "site_id", "local_epsg", "local_area_sqm", "local_perimeter_m", "area_ratio"
    )


def polygon_area_perimeter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each site's area, perimeter and compactness."""
    return _select_measures(spark, sf_dir, "area_sqm", "perimeter_m", "compactness")


def rotated_rectangle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the length, width and aspect ratio of each site's minimum rotated rectangle."""
    return _select_measures(spark, sf_dir, "length_m", "width_m", "aspect_ratio")


def centroid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each site's centroid, in degrees."""
    return _select_planar_measures(spark, sf_dir, "centroid_lon", "centroid_lat")


def convex_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the area of each site's convex hull."""
    return _select_measures(spark, sf_dir, "convex_area")


def bbox_extent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the height and width of each site's axis-aligned bounding box."""
    return _select_measures(spark, sf_dir, "bbox_height", "bbox_width")


def vertex_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exterior ring vertices of each cleaned geometry, including closing vertices."""
    return _select_planar_measures(spark, sf_dir, "num_vertices")


def max_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum distance from each site's centroid to its boundary."""
    return _select_measures(spark, sf_dir, "max_radius")


def geometry_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all 13 shape features per site and log the number of replaced geometries."""
    site_measures = _select_measures(spark, sf_dir, *measures.GEOMETRY_COLUMNS)
    observed, get_replaced_count = measures.observe_replaced(site_measures)
    checkpointed = checkpoint_to_parquet(observed)
    zones.log_replaced_count(get_replaced_count())
    return checkpointed


def adjacent_site_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contiguous developments as connected components of intersecting bounding boxes."""
    return adjacency.adjacent_groups(
        adjacency.site_boxes(_read_geometries(spark, sf_dir))
    )


def _read_all_geometries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the train and test geometries. Ordering by ``is_test`` puts training sites first."""
    train, test = (
        read_table(spark, sf_dir, f"{name}_sites", spread=True) for name in DATASETS
    )
    labelled = encode_label(train).selectExpr(
        "false AS is_test", "site_id", f"int({TARGET}) AS class_code", "geom"
    )
    return labelled.union(test.selectExpr("true", "site_id", "NULL", "geom"))


def _dataset_name_expr(site_col: str) -> str:
    return f"if({site_col}.is_test, 'test', 'train')"


def overlapping_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of overlapping sites and flag conflicting labels."""
    sites = _read_all_geometries(spark, sf_dir)
    return overlaps.overlapping_pairs(sites, *sites.drop("geom").columns).selectExpr(
        f"{_dataset_name_expr('a')} AS dataset_a",
        "a.site_id AS site_id_a",
        f"{_dataset_name_expr('b')} AS dataset_b",
        "b.site_id AS site_id_b",
        "share_a",
        "share_b",
        "union_share",
        "a.class_code != b.class_code AS labels_conflict",
    )


def nearest_labelled_sites(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest labelled training sites for every training and test site."""
    sites = _read_all_geometries(spark, sf_dir)
    centres = checkpoint_to_parquet(
        neighbours.site_centres(sites, *sites.drop("geom").columns)
    )
    labelled = centres.filter("class_code IS NOT NULL")
    return neighbours.nearest_neighbours(centres, labelled, k).selectExpr(
        f"{_dataset_name_expr('site')} AS dataset",
        "site.site_id",
        "neighbour_rank",
        "neighbour.site_id AS neighbour_id",
        "neighbour.class_code AS neighbour_class",
        "distance_m",
    )
