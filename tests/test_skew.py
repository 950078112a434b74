"""Operators stay exact and avoid task skew on hot keys, dense clusters and long chains."""

import random
from collections import Counter

import numpy as np
import pytest

from groundshift.operators import adjacency
from groundshift.operators.components import connected_components, relabel
from groundshift.operators.ordering import (
    with_previous_value,
    number_rows,
    sample_chunks,
)
from groundshift.operators.zones import BOUND_COLUMNS
from groundshift.workspace import checkpoint
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: half share the same ``key`` and ``moment``; most values are null."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 77, id % 151) AS key",
        "if(id % 2 = 0, 5, id % 9) AS moment",
        "id",
        "if(xxhash64(id) % 90 = 0, id, NULL) AS value",
    )


def test_hot_key_is_split_into_small_chunks(events):
    chunks = sample_chunks(events, ["key", "moment", "id"])
    sorted_df = events.selectExpr("*", f"{chunks.number} AS chunk").orderBy(
        "key", "moment", "id"
    )
    chunk_ids = [row["chunk"] for row in collect_rows(sorted_df)]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < len(chunk_ids) / 5


@pytest.mark.parametrize("reverse", [False, True])
def test_with_previous_value_matches_unchunked_window(events, reverse):
    direction = "DESC" if reverse else "ASC"
    window = f"OVER (PARTITION BY key ORDER BY moment {direction}, id {direction})"
    expected_df = events.selectExpr(
        "id",
        f"row_number() {window} - 1 AS position",
        "count(*) OVER (PARTITION BY key) AS group_size",
        f"lag(value) IGNORE NULLS {window} AS previous",
    )
    chunks = sample_chunks(events, ["key", "moment", "id"])
    actual_df = with_previous_value(
        events, "value", ["key"], ["moment", "id"], chunks, reverse
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_rows_are_numbered_without_gaps(events):
    expected_df = events.selectExpr(
        "*", "row_number() OVER (ORDER BY key, id) - 1 AS n"
    )
    assert_same_rows(number_rows(events, "n", ["key", "id"]), expected_df)
    assert number_rows(events.limit(0), "n", ["key", "id"]).count() == 0


def test_connected_components_handles_long_chain_and_star(spark):
    chain_df = spark.range(40_000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(-300, 0).selectExpr("id AS a", "-150L AS b")
    components = dict(
        connected_components(chain_df.union(star_df), links_per_task=2).collect()
    )
    assert sorted(Counter(components.values()).values()) == [300, 40_001]
    assert components[0] == components[40_000] != components[-1]


def test_relabel_uses_skew_join_for_giant_component(spark, capsys):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    members_df = session.range(0, 50_000, 1, 8).selectExpr(
        "xxhash64(id)", "least(id, 99) AS hub"
    )
    components_df = checkpoint(
        session.range(100).selectExpr("id AS node", "id % 7 AS component")
    )
    relabelled_df = relabel(members_df, "hub", components_df)
    assert len(relabelled_df.collect()) == 50_000
    relabelled_df.explain()
    assert "skew=true" in capsys.readouterr().out


def _make_skewed_boxes():
    rng = random.Random(5)

    def make_random_box(width, height):
        x, y = rng.uniform(-60, 60), rng.uniform(-60, 60)
        return x, y, x + width, y + height

    offsets = [(rng.random() / 10, rng.random() / 10) for _ in range(500)]
    return [
        *[(1.0, 1.0, 1.5, 1.5)] * 900,
        *[(20 + x, 20 + y, 21 + x, 21 + y) for x, y in offsets],
        *[(k / 8, -70 + k % 2, k / 8 + 1 / 8, -69 + k % 2) for k in range(-200, 200)],
        *[(-170, 70 + k / 100, 170, 70 + k / 100) for k in range(150)],
        *[(-100, 0, -100 + k / 100, 1.5 - k / 100) for k in range(150)],
        *[
            make_random_box(rng.expovariate(0.6), rng.expovariate(0.6))
            for _ in range(600)
        ],
        *[make_random_box(0, 0) for _ in range(100)],
        (30, -50, 180, 10),
    ]


def test_adjacent_groups_match_brute_force_on_skewed_boxes(spark, monkeypatch):
    boxes = np.array(_make_skewed_boxes(), dtype=float)
    min_le_max = (boxes[:, None, :2] <= boxes[None, :, 2:]).all(axis=2)
    intersects = min_le_max & min_le_max.T
    group_ids = np.full(len(boxes), -1)
    for root in range(len(boxes)):
        frontier = np.array([root] * (group_ids[root] < 0).item(), dtype=int)
        while len(frontier):
            group_ids[frontier] = root
            frontier = np.flatnonzero(
                intersects[frontier].any(axis=0) & (group_ids < 0)
            )
    sizes = np.bincount(group_ids).tolist()
    expected = [
        {"site_id": n, "group_id": g, "group_size": sizes[g]}
        for n, g in enumerate(group_ids.tolist())
    ]

    original_solver = adjacency._tie_within_cell

    def solve_with_size_limit(cell):
        if len(cell) > 100:
            raise OverflowError(f"{len(cell)} boxes in one cell")
        return original_solver(cell)

    monkeypatch.setattr(adjacency, "_tie_within_cell", solve_with_size_limit)
    rows = [(n, *box) for n, box in enumerate(boxes.tolist())]
    boxes_df = spark.createDataFrame(rows, ["site_id", *BOUND_COLUMNS])
    assert_same_rows(adjacency.adjacent_groups(boxes_df, boxes_per_cell=100), expected)
