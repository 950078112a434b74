"""Aggregate reports on the characteristics and status progression of each change class.

Every report starts with an aggregation that Spark partially computes before the shuffle, so skew
towards one class or area adds no cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.colour import colour_indices, has_plausible_bands
from groundshift.functions.sql import (
    aggregate,
    append,
    append_with_barrier,
    array,
    literal,
    struct,
)
from groundshift.functions.text import status_code, status_name
from groundshift.operators import sequence
from groundshift.operators.labels import filter_known_classes
from groundshift.operators.tags import explode_tags
from groundshift.operators.timeline import explode_observations
from groundshift.schema import LABEL
from groundshift.vocabulary import STATUSES

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
AREA_QUANTILE_ACCURACY = 10_000


def transitions_by_class(timeline: DataFrame) -> DataFrame:
    """Compute the count, site count and mean duration in days of each transition, per class."""
    transitions = sequence.explode_status_transitions(
        filter_known_classes(timeline), LABEL
    )
    agg_exprs = {
        "transition_count": "count(*)",
        "site_count": "count_if(first_at_site)",
        "mean_days": "avg(days)",
    }
    return aggregate(transitions, [LABEL, "from_status", "to_status"], agg_exprs)


def phase_days_by_class(timeline: DataFrame) -> DataFrame:
    """Compute the mean and exact median days sites spent in completed runs, per class and phase.

    The exact median only needs a count per distinct duration, and the date range bounds that
    cardinality.
    """
    durations = sequence.finished_phases(filter_known_classes(timeline), LABEL)
    agg_exprs = {
        "site_count": "count(*)",
        "mean_days": "avg(days)",
        "median_days": "median(days)",
    }
    return aggregate(durations, [LABEL, "phase"], agg_exprs)


def top_status_paths(timeline: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent status paths per class, with their share of the class's sites."""
    paths = sequence.status_paths(filter_known_classes(timeline), LABEL)
    counts = aggregate(paths, [LABEL, "status_path"], {"site_count": "count(*)"})
    class_totals = aggregate(counts, [LABEL], {"class_sites": "sum(site_count)"})
    rank = f"row_number() OVER (PARTITION BY {LABEL} ORDER BY site_count DESC, status_path)"
    top_paths = append(counts, {"path_rank": rank}).filter(f"path_rank <= {top_n}")
    return top_paths.join(class_totals, LABEL).selectExpr(
        LABEL,
        "path_rank",
        "status_path",
        "site_count",
        "site_count / class_sites AS share",
    )


def spectral_signatures(timeline: DataFrame) -> DataFrame:
    """Compute mean colour indices per status, using observations with plausible band values."""
    means = {
        f"mean_{index}": f"avg({formula})"
        for index, formula in colour_indices().items()
    }
    valid_observations = explode_observations(timeline).filter(has_plausible_bands())
    return aggregate(
        valid_observations, ["status"], {"observation_count": "count(*)"} | means
    )


def status_forecast(timeline: DataFrame, steps: int = 20) -> DataFrame:
    """Compute each status's probability of becoming operational within 1 to ``steps`` transitions.

    Observed transitions between known statuses form a Markov chain. ``Operational`` and any status
    with no observed outgoing transition are absorbing states.
    """
    n_states = len(STATUSES)
    target_code = STATUSES.index("Operational")
    codes = array(map(str, range(n_states)))
    transitions = append_with_barrier(
        sequence.explode_status_transitions(timeline),
        {"a": status_code("from_status"), "b": status_code("to_status")},
    )
    counts = (
        transitions.filter(f"a >= 0 AND b >= 0 AND a != {target_code}")
        .groupBy("a", "b")
        .count()
    )
    count_map = counts.selectExpr(
        f"map_from_entries(collect_list((a * {n_states} + b, count))) AS seen"
    )
    matrix = f"transform({codes}, a -> transform({codes}, b -> coalesce(seen[a * {n_states} + b], 0)))"

    def sum_array(values: str) -> str:
        return f"aggregate({values}, 0D, (total, value) -> total + value)"

    prev_probs = "element_at(history, -1)"
    weighted_sum = sum_array(
        f"zip_with(exits, {prev_probs}, (n, chance) -> n * chance)"
    )
    next_probs = f"""transform(matrix, (exits, a) ->
        coalesce(try_divide({weighted_sum}, {sum_array("exits")}), {prev_probs}[a]))"""
    initial_probs = f"array(transform({codes}, a -> double(a = {target_code})))"
    history = f"""aggregate(sequence(1, {steps}), {initial_probs},
        (history, step) -> concat(history, array({next_probs})))"""
    return (
        append_with_barrier(count_map, {"matrix": matrix})
        .selectExpr(f"posexplode({history}) AS (step_count, chances)")
        .filter("step_count > 0")
        .selectExpr("step_count", "posexplode(chances) AS (code, operational_chance)")
        .selectExpr(
            f"{status_name('code')} AS status", "step_count", "operational_chance"
        )
    )


def tag_class_shares(sites: DataFrame) -> DataFrame:
    """Compute the class distribution of the sites with each tag."""
    site_tags = explode_tags(filter_known_classes(sites), LABEL, distinct=True)
    counts = aggregate(
        site_tags, ["tag_source", "tag", LABEL], {"site_count": "count(*)"}
    )
    tag_total = "sum(site_count) OVER (PARTITION BY tag_source, tag)"
    return append(counts, {"share": f"site_count / {tag_total}"})


def land_change_by_area(measured_sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the site count, total site size and maximum site size per area and class."""
    aggs = {
        "site_count": "count(*)",
        "total_sqm": "sum(area_sqm)",
        "largest_sqm": "max(area_sqm)",
    }
    totals = aggregate(filter_known_classes(measured_sites), ["area_id", LABEL], aggs)
    return totals.join(areas, "area_id", "left").select(
        "area_id", LABEL, "area_name", *aggs
    )


def area_quantiles(
    measured_sites: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of site size per class, excluding placeholders."""
    valid_sites = filter_known_classes(
        append_with_barrier(measured_sites, {"size": "area_sqm"})
    ).filter("size > 0")
    fractions = array(literal(percentile / 100) for percentile in percentiles)
    quantiles_expr = f"percentile_approx(size, {fractions}, {AREA_QUANTILE_ACCURACY})"
    rows = array(
        struct(
            percentile=str(percentile), site_count="site_count", area_sqm=f"sizes[{i}]"
        )
        for i, percentile in enumerate(percentiles)
    )
    quantiles = aggregate(
        valid_sites, [LABEL], {"site_count": "count(*)", "sizes": quantiles_expr}
    )
    return quantiles.selectExpr(LABEL, f"inline({rows})")
