"""Queries that build, maintain and read back tables in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from groundshift.functions import outline
from groundshift.model.feature_index import build_index_table, select_features
from groundshift.operators.features import pack_features, site_features
from groundshift.operators.feed import current_site_snapshot
from groundshift.operators.outlines import COORDINATES
from groundshift.operators.zones import utm_epsg_from_sites
from groundshift.plans.feature_tables import (
    FeatureTable,
    InputRules,
    LoadedSites,
    load_sites,
    write_feature_table,
    write_feature_tables,
)
from groundshift.plans.upkeep import FeatureStore, SiteStore
from groundshift.schema import DATASETS, LABEL, SITE_PROPERTIES, TAG_COLUMNS
from groundshift.sources.tables import read_deduplicated_sites, read_table
from groundshift.workspace import new_folder, checkpoint_scope

_FILE_KEY_COLUMNS = ["file_id", "feature_pos"]


def _materialize_features(spark: SparkSession, sf_dir: str, dataset: str) -> DataFrame:
    sites = read_table(spark, sf_dir, f"{dataset}_sites", spread=True)
    path = new_folder(spark, f"{dataset}-features")
    return pack_features(
        write_feature_table(sites, path, dataset == "train").rows, "site_id"
    )


def _write_tables(loaded: LoadedSites) -> dict[str, FeatureTable]:
    spark = loaded.sites.sparkSession
    output_paths = {
        dataset: new_folder(spark, f"{dataset}-features") for dataset in DATASETS
    }
    return write_feature_tables(loaded, output_paths, allow_empty=True)


def _build_tables_from_files(
    spark: SparkSession, sf_dir: str
) -> dict[str, FeatureTable]:
    files = read_table(spark, sf_dir, "site_files", spread=True)
    with checkpoint_scope(spark):
        return _write_tables(load_sites(files, new_folder(spark, "quarantine")))


def _pack_and_union(tables: dict[str, FeatureTable]) -> DataFrame:
    train, test = (
        pack_features(table.rows, *_FILE_KEY_COLUMNS).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name, table in tables.items()
    )
    return train.unionByName(test, allowMissingColumns=True)


def labelled_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training feature table and return the packed features."""
    return _materialize_features(spark, sf_dir, "train")


def unlabelled_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the test feature table in the test set's UTM zone and return the packed features."""
    return _materialize_features(spark, sf_dir, "test")


def watched_site_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build packed features for rescoring each monitored site from its latest observations.

    Geometry is measured in the training set's UTM zone for compatibility with the trained model.
    """
    known_sites = read_deduplicated_sites(
        spark, sf_dir, ["geom", *TAG_COLUMNS], spread=True
    )
    sites = current_site_snapshot(
        read_table(spark, sf_dir, "observation_feed"), known_sites
    )
    epsg = utm_epsg_from_sites(read_table(spark, sf_dir, "train_sites", spread=True))
    return pack_features(site_features(sites, labelled=False, epsg=epsg), "site_id")


def geojson_to_feature_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write train and test feature tables from GeoJSON files and return their packed union."""
    return _pack_and_union(_build_tables_from_files(spark, sf_dir))


def partner_feature_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write train and test feature tables from partner files and return their packed union.

    Each file has its own CRS and date format. ``unparsed_count`` is the number of a site's date
    strings that fail to parse in that format.
    """
    files = read_table(spark, sf_dir, "partner_files", spread=True)
    loaded = load_sites(
        files, new_folder(spark, "quarantine"), InputRules(reproject=True)
    )
    packed = _pack_and_union(_write_tables(loaded))
    joined = packed.join(
        loaded.sites.select(*_FILE_KEY_COLUMNS, "unparsed_count"), _FILE_KEY_COLUMNS
    )
    return joined.select(*packed.columns, "unparsed_count")


def select_model_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the numeric columns common to both GeoJSON feature tables, with group and position.

    Properties named ``site_id`` or ``area_id`` are listed but, like all IDs, are excluded from
    training.
    """
    tables = _build_tables_from_files(spark, sf_dir)
    return build_index_table(
        spark,
        select_features(tables["train"].rows, tables["test"].rows, _FILE_KEY_COLUMNS),
    )


def merge_site_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the training sites, merge the revisions into them, and return the current sites."""
    store = SiteStore(spark, new_folder(spark, "sites"))
    store.create(read_table(spark, sf_dir, "train_sites"))
    store.merge(read_table(spark, sf_dir, "site_revisions"))
    vertex_count_expr = f"{outline.vertex_total(COORDINATES)} AS stored_vertices"
    return store.read().selectExpr(
        "site_id", "revision_id", "area_id", vertex_count_expr, *SITE_PROPERTIES, LABEL
    )


def refresh_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training features, refresh after merging revisions, and return packed features."""
    output_dir = new_folder(spark, "refreshed-features")
    site_store = SiteStore(spark, f"{output_dir}/sites")
    feature_store = FeatureStore(spark, output_dir, site_store)
    site_store.create(read_table(spark, sf_dir, "train_sites", spread=True))
    feature_store.refresh()
    site_store.merge(read_table(spark, sf_dir, "site_revisions"))
    feature_store.refresh()
    return pack_features(feature_store.read(), "site_id")
