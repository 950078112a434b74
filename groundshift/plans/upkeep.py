"""Incrementally update the stored training sites and their features from incoming revisions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from groundshift.functions import outline
from groundshift.functions.sql import append, replace
from groundshift.operators.features import site_features
from groundshift.operators.outlines import COORDINATES
from groundshift.operators.revisions import PRECEDENCE, winning_revisions
from groundshift.operators.zones import site_extents, utm_epsg_from_extents
from groundshift.sources.keyed_table import KeyedTable
from groundshift.workspace import checkpoint

# Metadata columns stored with each site, and their defaults for a site with no revisions.
_METADATA_COLUMNS = {
    "revision_id": "bigint(NULL)",
    "revised_at": "CAST(NULL AS TIMESTAMP_NTZ)",
    "withdrawn": "false",
    "load": "0",
}


class SiteStore:
    """A table of sites that tracks the current revision of each.

    Withdrawn sites are kept as tombstones so that an older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["site_id"])

    def create(self, sites: DataFrame) -> None:
        """Write the initial snapshot of the sites, unless it already exists."""
        self.table.replace(append(sites, _METADATA_COLUMNS), version=0)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert and soft-delete sites from one batch of revisions.

        A revision applies only if it takes precedence over the stored one, so batches can be
        replayed or arrive out of order. Only ids and revision metadata are read from stored sites.
        """
        stored = self.table.read()
        next_version = self.table.version + 1
        revised = stored.filter("revision_id IS NOT NULL")
        newer_revisions = (
            winning_revisions(revisions)
            .join(
                revised.selectExpr("site_id", f"{PRECEDENCE} AS mark"),
                "site_id",
                "left",
            )
            .filter(f"mark IS NULL OR {PRECEDENCE} > mark")
        )
        updates = replace(
            newer_revisions,
            {"withdrawn": "withdrawn IS TRUE", "load": str(next_version)},
        )
        self.table.merge(updates.select(*stored.columns), next_version)

    def read(self) -> DataFrame:
        """Return the active sites with their ``revision_id``, which is null if never revised."""
        return (
            self.table.read()
            .filter("NOT withdrawn")
            .drop("revised_at", "withdrawn", "load")
        )


@dataclass(frozen=True)
class RefreshResult:
    """The sites' UTM zone after a refresh, and whether a full rebuild was required."""

    epsg: int
    rebuilt: bool


class FeatureStore:
    """Materialized training features for a ``SiteStore``.

    Each site's bounding box is also stored, so the table's UTM zone can be checked after a load
    without rereading unchanged outlines.
    """

    def __init__(self, spark: SparkSession, path: str, sites: SiteStore):
        self.sites = sites
        self.features = KeyedTable(spark, f"{path}/features", ["site_id"])
        self.extents = KeyedTable(spark, f"{path}/extents", ["site_id"])

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self.features.read()

    def refresh(self) -> RefreshResult | None:
        """Sync the features with the site store. Return ``None`` if they are already up to date.

        Only sites revised since the last refresh are recomputed, unless the UTM zone has changed,
        which affects every measurement in metres. An interrupted refresh is safe to retry.
        """
        last_synced = self.features.version
        latest = self.sites.table.version
        if last_synced == latest:
            return None
        snapshot = self.sites.table.read(latest)
        changes = snapshot.filter(f"load > {last_synced}")
        if last_synced >= 0:
            changes = checkpoint(changes.hint("rebalance"))
        upserts = changes.filter("NOT withdrawn").drop(*_METADATA_COLUMNS)
        deletes = changes.filter(f"withdrawn OR NOT {outline.has_vertex(COORDINATES)}")

        self.extents.merge(site_extents(upserts, "site_id"), latest, deleted=deletes)
        epsg = utm_epsg_from_extents(self.extents.read(latest))
        needs_rebuild = last_synced < 0 or epsg != utm_epsg_from_extents(
            self.extents.read(last_synced)
        )
        if needs_rebuild:
            active_sites = snapshot.filter("NOT withdrawn").drop(*_METADATA_COLUMNS)
            self.features.replace(site_features(active_sites, True, epsg), latest)
        else:
            self.features.merge(
                site_features(upserts, True, epsg), latest, deleted=deletes
            )
        return RefreshResult(epsg, needs_rebuild)
