"""Streaming jobs over readings, which may arrive late or more than once.

No watermark is set, so late readings are never dropped and their IDs stay in state indefinitely.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundshift.functions.colour import colour_indices, has_plausible_bands
from groundshift.functions.sql import aggregate, literal, to_select_exprs
from groundshift.operators.feed import (
    OBSERVED_DAY,
    OBSERVED_MONTH,
    READING_ORDER,
    valid_readings,
)
from groundshift.shipping import register_pickle_by_value
from groundshift.sources.keyed_table import KeyedTable
from groundshift.streaming.runner import StreamJob, start_foreach_batch
from groundshift.vocabulary import UNKNOWN_STATUS
from groundshift.workspace import checkpoint

register_pickle_by_value(__name__)

CURRENT_STATUS_SCHEMA = (
    "site_id bigint, status string, status_on date, first_seen_on date, last_seen_on date, "
    "observation_count bigint"
)
MONTHLY_SPECTRAL_SCHEMA = (
    "area_id bigint, month_start date, observation_count bigint, "
    "mean_brightness double, mean_texture double, mean_exg double"
)

_TRACKED_INDICES = ("brightness", "texture", "exg")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["observation_id"], return_index=True)[1])


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of readings by ``observation_id``.

    Streaming deduplication shuffles every copy of a row to the same task. Each Arrow batch is
    deduplicated before the shuffle so that a heavily resent reading cannot overload one task.
    """
    return readings_df.mapInArrow(
        _deduplicate_batches, readings_df.schema
    ).dropDuplicates(["observation_id"])


def track_current_status(
    feed_df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert each site's latest known status, first and last seen dates, and observation count."""
    latest_expr = (
        f"max(if(status IS NULL, NULL, struct({', '.join(READING_ORDER)}, status)))"
    )
    agg_exprs = {
        "status": f"coalesce({latest_expr}.status, {literal(UNKNOWN_STATUS)})",
        "status_on": f"date({latest_expr}.observed_at)",
        "first_seen_on": f"min({OBSERVED_DAY})",
        "last_seen_on": f"max({OBSERVED_DAY})",
        "observation_count": "count(*)",
    }
    readings_df = valid_readings(feed_df).select("site_id", *READING_ORDER, "status")
    status_df = aggregate(deduplicate_readings(readings_df), ["site_id"], agg_exprs)
    table = KeyedTable(
        feed_df.sparkSession,
        f"{job_dir}/table",
        ["site_id"],
        CURRENT_STATUS_SCHEMA,
        owned=True,
    )
    return StreamJob(
        start_foreach_batch(status_df, "update", table.merge, job_dir, interval),
        table.read,
    )


def _merge_partial_means(partials_df: DataFrame, *keys: str) -> DataFrame:
    weighted_means = {
        f"mean_{index}": f"sum(mean_{index} * observation_count) / sum(observation_count)"
        for index in _TRACKED_INDICES
    }
    return aggregate(
        partials_df,
        keys,
        {"observation_count": "sum(observation_count)"} | weighted_means,
    )


def track_monthly_spectral(
    feed_df: DataFrame, sites_df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain the mean brightness, texture and excess green per area and month.

    ``sites_df`` maps sites to areas. Each micro-batch is pre-aggregated by site and month, so a
    site with a very large number of readings does not skew the join.
    """
    site_areas_df = checkpoint(
        sites_df.select("site_id", "area_id").filter("area_id IS NOT NULL")
    )
    index_exprs = colour_indices()
    valid_df = valid_readings(feed_df).filter(has_plausible_bands())
    readings_df = deduplicate_readings(
        valid_df.selectExpr(
            "observation_id",
            "site_id",
            f"{OBSERVED_MONTH} AS month_start",
            "1L AS observation_count",
            *to_select_exprs(
                {f"mean_{index}": index_exprs[index] for index in _TRACKED_INDICES}
            ),
        )
    )
    keys = ["area_id", "month_start"]
    table = KeyedTable(
        feed_df.sparkSession,
        f"{job_dir}/table",
        keys,
        MONTHLY_SPECTRAL_SCHEMA,
        owned=True,
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        batch_means_df = _merge_partial_means(batch_df, "site_id", "month_start").join(
            site_areas_df, "site_id"
        )
        partials_df = table.read(version - 1).unionByName(
            batch_means_df.drop("site_id")
        )
        table.replace(_merge_partial_means(partials_df, *keys), version)

    return StreamJob(
        start_foreach_batch(readings_df, "append", merge_batch, job_dir, interval),
        table.read,
    )
