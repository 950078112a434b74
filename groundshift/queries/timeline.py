"""Per-site queries over the slots, status timeline, imagery and tags of the training sites."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundshift.functions.sql import Columns, array, to_select_exprs
from groundshift.operators import sequence, slots, spectral, tags
from groundshift.operators.timeline import build_timeline, explode_observations
from groundshift.schema import BAND_COLUMNS, DATE_COLUMNS, STATUS_COLUMNS
from groundshift.sources.tables import read_table


def _sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "train_sites", spread=True)


def _select_feature_group(
    spark: SparkSession, sf_dir: str, build_exprs: Callable[[], Columns]
) -> DataFrame:
    return build_timeline(_sites(spark, sf_dir)).selectExpr(
        "site_id", *to_select_exprs(build_exprs())
    )


def parse_slot_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each site's five date strings and count those that fail to parse."""
    parsed_df = slots.parse_slot_dates(_sites(spark, sf_dir))
    return parsed_df.selectExpr("site_id", *DATE_COLUMNS, "unparsed_count")


def sort_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort each site's slots by date, keeping statuses and image values aligned."""
    parsed_df = slots.parse_slot_dates(
        slots.renumber_image_columns(_sites(spark, sf_dir))
    )
    columns = ("site_id", *DATE_COLUMNS, *STATUS_COLUMNS, *BAND_COLUMNS)
    return slots.sort_slots(parsed_df).selectExpr(*columns)


def forward_fill_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort each site's statuses by date and forward-fill missing values."""
    sorted_df = slots.sort_slots(slots.parse_slot_dates(_sites(spark, sf_dir)))
    return slots.forward_fill_status(sorted_df).selectExpr(
        "site_id", *STATUS_COLUMNS, "filled_count"
    )


def site_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per dated observation, in timeline order."""
    return explode_observations(build_timeline(_sites(spark, sf_dir)), "site_id")


def status_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per run of consecutive equal statuses, with its start date and length."""
    return sequence.explode_status_runs(
        build_timeline(_sites(spark, sf_dir)), "site_id"
    )


def status_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the known statuses for each of a site's date-ordered slots."""
    return _select_feature_group(spark, sf_dir, sequence.status_flags)


def run_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's number of status runs and the days between their start dates."""
    return _select_feature_group(spark, sf_dir, sequence.run_durations)


def status_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's number of status changes and the days each change took."""
    return _select_feature_group(spark, sf_dir, sequence.status_changes)


def days_to_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days from each site's first observation until each known status first appears."""
    return _select_feature_group(spark, sf_dir, sequence.days_to_status)


def prior_construction_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each site had prior construction, and whether it preceded land clearing."""
    return _select_feature_group(spark, sf_dir, sequence.prior_construction_flags)


def transition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's 10x10 transition count matrix as a flat, row-major array."""
    counts_df = _select_feature_group(spark, sf_dir, sequence.transition_counts)
    return counts_df.selectExpr(
        "site_id", f"{array(sequence.transition_counts())} AS transitions"
    )


def phase_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of days each site spent in each construction phase."""
    return _select_feature_group(spark, sf_dir, sequence.phase_durations)


def status_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's active work duration, highest progress rank and net progress."""
    return _select_feature_group(spark, sf_dir, sequence.status_progress)


def observation_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's distinct status count and mean gap between observations."""
    return _select_feature_group(spark, sf_dir, sequence.observation_spread)


def band_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's band statistics by timeline position."""
    return _select_feature_group(spark, sf_dir, spectral.band_series)


def spectral_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's colour indices by timeline position."""
    return _select_feature_group(spark, sf_dir, spectral.index_series)


def spectral_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change in each site's colour indices between its first and last observations."""
    return _select_feature_group(spark, sf_dir, spectral.index_deltas)


def split_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each site's urban and geography tags into one row per tag."""
    return tags.explode_tags(_sites(spark, sf_dir), "site_id")


def multi_hot_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multi-hot encode each site's known urban and geography tags."""
    features_df = tags.add_tag_features(_sites(spark, sf_dir))
    return features_df.selectExpr("site_id", *tags.TAG_FLAG_COLUMNS)


def neighbourhood_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each site's urban density, tag counts, and water, forest, farm and rural flags."""
    features_df = tags.add_tag_features(_sites(spark, sf_dir))
    return features_df.selectExpr("site_id", *tags.NEIGHBOURHOOD_COLUMNS)
