"""Queries that aggregate site data and the long-format observation feed."""

from pyspark.sql import DataFrame, SparkSession

from groundshift.operators import feed, histories, reports
from groundshift.operators.measures import measure_sites
from groundshift.operators.timeline import build_timeline
from groundshift.schema import LABEL
from groundshift.sources.tables import read_table
from groundshift.vocabulary import STATUSES

# Monitored sites report additional statuses that are not in the survey vocabulary.
WATCHED_STATUSES = (*STATUSES, "Demolition", "Flooded", "Déblayé")


def _sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "train_sites", spread=True)


def _load_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_timeline(_sites(spark, sf_dir))


def _load_site_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return measure_sites(_sites(spark, sf_dir).select("area_id", LABEL, "geom"))


def transitions_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute status transition counts and mean days to transition per change type."""
    return reports.transitions_by_class(_load_timeline(spark, sf_dir))


def phase_days_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the duration of each construction phase per change type."""
    return reports.phase_days_by_class(_load_timeline(spark, sf_dir))


def top_status_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent status sequences per change type."""
    return reports.top_status_paths(_load_timeline(spark, sf_dir))


def spectral_signature_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean colour indices for each status."""
    return reports.spectral_signatures(_load_timeline(spark, sf_dir))


def status_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability of being operational within 1 to 20 transitions from each status."""
    return reports.status_forecast(_load_timeline(spark, sf_dir))


def tag_class_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change type distribution for each urban and geography tag."""
    return reports.tag_class_shares(_sites(spark, sf_dir))


def land_change_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum site area in square metres by survey area and change type."""
    areas = read_table(spark, sf_dir, "survey_areas")
    return reports.land_change_by_area(_load_site_measures(spark, sf_dir), areas)


def approx_area_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate site area quantiles per change type."""
    return reports.area_quantiles(_load_site_measures(spark, sf_dir))


def feed_to_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each monitored site's latest five observation days into the five-slot input schema."""
    return feed.pivot_latest_days(read_table(spark, sf_dir, "observation_feed"))


def feed_status_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse each monitored site's full history into runs of consecutive equal statuses."""
    return feed.history_runs(read_table(spark, sf_dir, "observation_feed"))


def monthly_status_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monitored sites by status at the end of each month."""
    return feed.monthly_status_counts(read_table(spark, sf_dir, "observation_feed"))


def approx_active_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sites observed per phase, by month and overall."""
    return feed.count_active_sites(read_table(spark, sf_dir, "observation_feed"))


def history_sequence_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build status, sequence and progress features per monitored site, using one slot per day."""
    slots = histories.daily_slots(read_table(spark, sf_dir, "observation_feed"))
    return histories.history_features(slots, WATCHED_STATUSES)
