"""Tests for sequence features with arbitrary slot counts and status vocabularies."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, groupby, pairwise

from groundshift.functions.text import WHITE_SPACE
from groundshift.operators.features import pack_features, site_features
from groundshift.operators.histories import history_features, unpivot_slots
from groundshift.operators.outlines import drop_empty_geometry
from groundshift.queries import reports
from groundshift.sources.tables import read_table
from groundshift.vocabulary import ACTIVE_WORK_RANKS, PHASES, STATUS_RANKS
from tests.support import assert_same_rows


def compute_expected_history(site_id, days, raw_statuses, vocabulary):
    raw_statuses = list(
        accumulate(raw_statuses, lambda prev, curr: prev if curr is None else curr)
    )
    raw_statuses = ["Unknown" if status is None else status for status in raw_statuses]
    statuses = [status.strip(WHITE_SPACE) for status in raw_statuses]
    ranks, days = [STATUS_RANKS.get(s, 0) for s in raw_statuses], [
        (day - days[0]).days for day in days
    ]
    runs = [
        next(group) for _, group in groupby(zip(statuses, days), lambda slot: slot[0])
    ]
    durations = [(status, end - start) for (status, start), (_, end) in pairwise(runs)]
    first_seen = dict(reversed(runs))
    transitions = Counter(pairwise(status for status, _ in runs))
    change_intervals = [
        (end - start) * (a != b)
        for (a, start), (b, end) in pairwise(zip(statuses, days))
    ]
    active_days = [
        day for day, rank in zip(days, ranks) if rank in ACTIVE_WORK_RANKS
    ] or [0]
    prior_day, cleared_day = (
        first_seen.get(name, -1) for name in ("Prior Construction", "Land Cleared")
    )
    return {
        "site_id": site_id,
        "slot_count": len(days),
        "status_one_hot": [
            int(status == name) for status in statuses for name in vocabulary
        ],
        "timeline_len": len(runs),
        "total_duration_days": runs[-1][1],
        "days_to_status": [first_seen.get(name, -1) for name in vocabulary],
        "delta_days": [duration for _, duration in durations]
        + [0] * (len(days) - len(runs)),
        "phase_durations": [
            sum(n for s, n in durations if s in names) for names in PHASES.values()
        ],
        "prior_construction_flags": [
            int(prior_day >= 0),
            int(0 <= prior_day < cleared_day),
        ],
        "status_changes": [len(runs) - 1, *change_intervals],
        "transition_counts": [
            transitions[a, b] for a in vocabulary for b in vocabulary
        ],
        "work_duration_days": active_days[-1] - active_days[0],
        "status_rank_max": max(ranks),
        "status_progression_delta": ranks[-1] - ranks[0],
        "unique_status_count": len(set(raw_statuses)),
        "avg_days_between_status": days[-1] / max(len(days) - 1, 1),
    }


def test_full_history_features_match_brute_force(spark, tables, rows):
    valid_rows = [
        row
        for row in rows["observation_feed"]
        if None not in (row["site_id"], row["observed_at"])
    ]
    history_by_site = defaultdict(dict)
    for row in sorted(
        valid_rows, key=lambda row: (row["observed_at"], row["observation_id"])
    ):
        history_by_site[row["site_id"]][row["observed_at"].date()] = row[
            "change_status"
        ]
    expected = [
        compute_expected_history(
            site_id, list(history), history.values(), reports.WATCHED_STATUSES
        )
        for site_id, history in history_by_site.items()
    ]
    assert_same_rows(reports.history_sequence_features(spark, tables), expected)


def test_features_from_five_unpivoted_slots_match_feature_table(spark, tables):
    sites_df = drop_empty_geometry(read_table(spark, tables, "train_sites"))
    actual = history_features(unpivot_slots(sites_df, 5)).drop("slot_count")
    expected = pack_features(site_features(sites_df, True, 32631), "site_id").select(
        *actual.columns
    )
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_handles_slots_and_statuses_exceeding_one_machine_word(spark):
    vocabulary = [f"stage {n}" for n in range(20)]
    raw_statuses = [f"stage {7 * n % 21}" for n in range(9)]
    days = [date(2020, 1, 1) + timedelta(n * n) for n in range(9)]
    row = {f"date{8 - n}": day.strftime("%d-%m-%Y") for n, day in enumerate(days)}
    row |= {
        f"change_status_date{8 - n}": status for n, status in enumerate(raw_statuses)
    }
    slots_df = unpivot_slots(spark.createDataFrame([{"site_id": 1, **row}]), 9)
    for statuses in (vocabulary, []):
        assert_same_rows(
            history_features(slots_df, statuses),
            [compute_expected_history(1, days, raw_statuses, statuses)],
        )
