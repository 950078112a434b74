"""Build site histories of any length from the long-format readings feed.

The feed can be heavily skewed towards one site. Rows are therefore pre-aggregated by calendar
day or month, or split into chunks, before any window is partitioned by site.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.functions.sql import (
    aggregate,
    append,
    append_with_barrier,
    array,
    literal,
    to_select_exprs,
    struct,
)
from groundshift.functions.text import status_phase, strip
from groundshift.operators.ordering import with_previous_value, sample_chunks
from groundshift.schema import TAG_COLUMNS
from groundshift.vocabulary import BANDS, SLOT_COUNT, SLOTS, UNKNOWN_STATUS

# Sort key for the readings within a site.
READING_ORDER = ("observed_at", "observation_id")

OBSERVED_DAY = "date(observed_at)"
OBSERVED_MONTH = f"trunc({OBSERVED_DAY}, 'month')"

# A HyperLogLog sketch with 2**14 registers counts distinct sites with a standard error of 0.8%.
SKETCH_BITS = 14

_READING_KEY = f"struct({', '.join(READING_ORDER)})"


def valid_readings(feed: DataFrame) -> DataFrame:
    """Drop readings with a null site ID or timestamp, and add the trimmed ``status``."""
    valid_df = feed.filter("site_id IS NOT NULL AND observed_at IS NOT NULL")
    return append(valid_df, {"status": strip("change_status")})


def pivot_latest_days(feed: DataFrame) -> DataFrame:
    """Pivot each site's five latest observed days into the five-slot input schema, oldest first.

    Each day uses its latest reading. ``observed_days`` counts all of the site's observed days.
    """
    reading = f"struct(change_status, {', '.join(BANDS)})"
    daily = (
        valid_readings(feed)
        .groupBy("site_id", F.expr(f"{OBSERVED_DAY} AS day"))
        .agg(F.expr(f"max_by({reading}, {_READING_KEY}) AS reading"))
    )
    recency_window = "PARTITION BY site_id ORDER BY day DESC"
    ranked = daily.selectExpr("*", f"row_number() OVER ({recency_window}) AS recency")
    entry = "struct(day, reading.*)"
    sites = ranked.groupBy("site_id").agg(
        F.expr("count(*) AS observed_days"),
        F.expr(
            f"sort_array(collect_list(if(recency <= {SLOT_COUNT}, {entry}, NULL))) AS slots"
        ),
    )
    columns = {
        f"date{k}": f"date_format(get(slots, {k}).day, 'dd-MM-yyyy')" for k in SLOTS
    }
    columns |= {
        f"change_status_date{k}": f"get(slots, {k}).change_status" for k in SLOTS
    }
    columns |= {
        f"img_{b}_date{k + 1}": f"get(slots, {k}).{b}" for k in SLOTS for b in BANDS
    }
    return sites.selectExpr("site_id", "observed_days", *to_select_exprs(columns))


def current_site_snapshot(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the ``sites`` that have readings, with slots filled from their latest days."""
    outlines_and_tags = sites.select("site_id", "geom", *TAG_COLUMNS)
    return outlines_and_tags.join(
        pivot_latest_days(feed).drop("observed_days"), "site_id"
    )


def history_runs(feed: DataFrame) -> DataFrame:
    """Return one row per run of consecutive equal statuses in each site's deduplicated readings.

    A reading with a null status extends the previous run, or starts an ``Unknown`` run if there is
    none. It is therefore enough to find each run's first reading and compare it with the next run's.
    """
    readings = valid_readings(feed).select("site_id", *READING_ORDER, "status")
    chunks = sample_chunks(readings, ["site_id", *READING_ORDER])
    unknown = literal(UNKNOWN_STATUS)
    run_starts = (
        with_previous_value(
            readings.distinct(), "status", ["site_id"], READING_ORDER, chunks
        )
        .filter(f"position = 0 OR status != coalesce(previous, {unknown})")
        .selectExpr(
            "* EXCEPT (status, position, group_size, previous)",
            f"coalesce(status, {unknown}) AS status",
            f"{struct(reading='position', day=OBSERVED_DAY)} AS start",
            "group_size AS readings",
        )
    )
    return with_previous_value(
        run_starts, "start", ["site_id"], READING_ORDER, chunks, reverse=True
    ).selectExpr(
        "site_id",
        "group_size - 1 - position AS run_pos",
        "status",
        "start.day AS started_on",
        "coalesce(previous.reading, readings) - start.reading AS observation_count",
        "datediff(previous.day, start.day) AS run_days",
    )


def monthly_status_counts(feed: DataFrame) -> DataFrame:
    """Count the sites in each status at month end, and those that entered it that month.

    Uses a running sum of status transitions to avoid generating a row per site and month.
    """
    readings = append(valid_readings(feed), {"month": OBSERVED_MONTH})
    readings = readings.filter("change_status IS NOT NULL")
    transitions = (
        readings.groupBy("site_id", "month")
        .agg(F.expr(f"max_by(status, {_READING_KEY}) AS status"))
        .selectExpr(
            "*", "lag(status) OVER (PARTITION BY site_id ORDER BY month) AS previous"
        )
        .filter("status IS DISTINCT FROM previous")
    )
    deltas = array(
        [struct(status="status", step="1"), struct(status="previous", step="-1")]
    )
    status_window = "OVER (PARTITION BY status ORDER BY month)"
    running_counts = (
        transitions.selectExpr("month", f"inline({deltas})")
        .filter("status IS NOT NULL")
        .groupBy("status", "month")
        .agg(F.expr("sum(step) AS net"), F.expr("count_if(step = 1) AS entered"))
        .select(
            "*",
            F.expr(f"sum(net) {status_window} AS site_count"),
            F.expr(f"add_months(lead(month) {status_window}, -1) AS steady_until"),
            readings.agg(F.max("month")).scalar().alias("last_month"),
        )
    )
    months = "sequence(month, coalesce(steady_until, last_month), INTERVAL 1 MONTH)"
    return (
        running_counts.filter("site_count > 0")
        .selectExpr("*", f"explode({months}) AS month_start")
        .selectExpr(
            "month_start",
            "status",
            "site_count",
            "if(month_start = month, entered, 0) AS entered_count",
        )
    )


def count_active_sites(feed: DataFrame) -> DataFrame:
    """Estimate distinct sites per construction phase, for each month and for period ``all``."""
    keys = {"phase": status_phase("status"), "month": OBSERVED_MONTH}
    readings = append_with_barrier(valid_readings(feed), keys).filter(
        "phase IS NOT NULL"
    )
    monthly = aggregate(
        readings, keys, {"sites": f"hll_sketch_agg(site_id, {SKETCH_BITS})"}
    )
    periods = "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
    estimate = {"approx_sites": "hll_sketch_estimate(hll_union_agg(sites))"}
    return aggregate(monthly.selectExpr("*", periods), ["phase", "period"], estimate)
