"""Running counts of status transitions that stay exact with late-arriving readings.

A late reading can fall between two earlier ones and invalidate their transition, so all readings
must be retained. They are stored in tables because a very large site would outgrow per-site
streaming state. Each micro-batch is processed incrementally:

1. append its readings to ``history``, which is partitioned by month and site hash bucket;
2. recompute each affected site-month summary and upsert it into ``months``, using the same buckets;
3. subtract the affected sites' old contribution from the counts and add their new one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.functions.sql import aggregate, append, struct
from groundshift.functions.text import status_code, status_name
from groundshift.operators.feed import OBSERVED_MONTH, READING_ORDER, valid_readings
from groundshift.operators.ordering import with_previous_value, sample_chunks
from groundshift.sources.keyed_table import KeyedTable
from groundshift.streaming.runner import StreamJob, start_foreach_batch
from groundshift.workspace import checkpoint, checkpoint_to_parquet

COUNT_SCHEMA = (
    "from_status string, to_status string, transition_count bigint, site_count bigint"
)

SITE_BUCKETS = 8

_TRANSITION_KEYS = ["from_status", "to_status"]
_SITE_MONTH_KEYS = ["site_id", "month"]
_MONTH_SCHEMA = (
    "site_id bigint, month date, first_code int, last_code int, "
    "moves array<struct<source: int, target: int, times: bigint>>, bucket int"
)


def _summarize_months(readings: DataFrame) -> DataFrame:
    """Return each site-month's first and last status and its transition counts (up to 110 pairs)."""
    chunks = sample_chunks(readings, [*_SITE_MONTH_KEYS, *READING_ORDER])
    pair_counts = aggregate(
        with_previous_value(readings, "code", _SITE_MONTH_KEYS, READING_ORDER, chunks),
        [*_SITE_MONTH_KEYS, "previous", "code"],
        {"times": "count(*)", "is_last": "bool_or(position = group_size - 1)"},
    )
    transition = struct(source="previous", target="code", times="times")
    agg_exprs = {
        "first_code": "max(code) FILTER (WHERE previous IS NULL)",
        "last_code": "max(code) FILTER (WHERE is_last)",
        "moves": f"collect_list({transition}) FILTER (WHERE previous != code)",
    }
    return aggregate(pair_counts, _SITE_MONTH_KEYS, agg_exprs)


def _transition_count_deltas(
    summaries: DataFrame, sites: DataFrame, sign: int
) -> DataFrame:
    """Return signed counts of the given sites' transitions, both within and between months."""
    previous_code = "lag(last_code) OVER (PARTITION BY site_id ORDER BY month)"
    boundary_transition = struct(source="earlier_code", target="first_code", times="1L")
    transitions = (
        append(
            summaries.join(sites, "site_id", "left_semi"),
            {"earlier_code": previous_code},
        )
        .selectExpr("site_id", f"inline(concat(moves, array({boundary_transition})))")
        .filter("source >= 0 AND target >= 0 AND source != target")
    )
    return aggregate(
        transitions, ["site_id", "source", "target"], {"times": "sum(times)"}
    ).selectExpr(
        f"{status_name('source')} AS from_status",
        f"{status_name('target')} AS to_status",
        f"{sign} * times AS transition_count",
        f"{sign}L AS site_count",
    )


def track_transitions(
    feed: DataFrame,
    job_dir: str,
    interval: str | None = None,
    buckets: int = SITE_BUCKETS,
) -> StreamJob:
    """Maintain transition and distinct site counts for each pair of known statuses.

    A reading with a null status inherits the previous one, so it can be dropped. More ``buckets``
    reduce the data scanned for small batches; the number must not change for an existing ``job_dir``.
    """
    spark = feed.sparkSession
    history_path = f"{job_dir}/history"
    bucket_column = {"bucket": f"pmod(hash(site_id), {buckets})"}
    months_table = KeyedTable(
        spark,
        f"{job_dir}/months",
        [*_SITE_MONTH_KEYS, "bucket"],
        _MONTH_SCHEMA,
        ["bucket"],
        owned=True,
    )
    counts_table = KeyedTable(
        spark, f"{job_dir}/table", _TRANSITION_KEYS, COUNT_SCHEMA, owned=True
    )
    readings = valid_readings(feed.filter("change_status IS NOT NULL")).selectExpr(
        "site_id",
        *READING_ORDER,
        f"{status_code('status')} AS code",
        f"{OBSERVED_MONTH} AS month",
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = append(batch_df, bucket_column)
        affected_keys = checkpoint_to_parquet(
            batch_df.select(*_SITE_MONTH_KEYS, "bucket").distinct()
        )
        partitions = affected_keys.select("month", "bucket").distinct().collect()
        if not partitions or counts_table.version >= version:
            return
        month_filter = F.col("month").isin({row.month for row in partitions})
        bucket_filter = F.col("bucket").isin({row.bucket for row in partitions})
        # A batch replayed after a restart appends duplicates, which are removed on read.
        writer = batch_df.hint("rebalance", "month", "bucket").write.partitionBy(
            "month", "bucket"
        )
        writer.parquet(history_path, mode="append")
        history_df = spark.read.schema(batch_df.schema).parquet(history_path)
        affected_df = history_df.filter(month_filter & bucket_filter).join(
            affected_keys, _SITE_MONTH_KEYS, "left_semi"
        )
        months_table.merge(
            append(
                _summarize_months(checkpoint(affected_df.distinct())), bucket_column
            ),
            version,
        )

        sites = affected_keys.select("site_id").distinct()
        combined_df = (
            counts_table.read(version - 1)
            .union(
                _transition_count_deltas(
                    months_table.read(version - 1).filter(bucket_filter), sites, -1
                )
            )
            .union(
                _transition_count_deltas(
                    months_table.read(version).filter(bucket_filter), sites, 1
                )
            )
        )
        sums = {name: f"sum({name})" for name in ("transition_count", "site_count")}
        counts_table.replace(
            aggregate(combined_df, _TRANSITION_KEYS, sums).filter(
                "transition_count > 0"
            ),
            version,
        )

    return StreamJob(
        start_foreach_batch(readings, "append", process_batch, job_dir, interval),
        counts_table.read,
    )
