"""Tests that outputs are replaced only after a complete write and checkpoints are cleaned up."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from groundshift import workspace
from groundshift.concurrency import run_concurrently
from groundshift.operators.skew import join_salted


def _create_predictions_df(spark, num_rows, failing_id=-1):
    label_expr = f"if(id = {failing_id}, raise_error('lost'), 1) AS change_type"
    return spark.range(0, num_rows, 1, 4).selectExpr("id", label_expr)


def test_store_can_overwrite_its_own_input(spark, tmp_path):
    stored_df = workspace.store(spark.range(9), f"{tmp_path}/output/")
    assert (
        workspace.store(stored_df.filter("id < 4"), f"{tmp_path}/output").count() == 4
    )


def test_failed_swap_restores_previous_output(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "output")
    original_rename = workspace._rename
    workspace.store(spark.range(3), path)

    def fail_on_staged_output(session, source, target):
        if source.endswith("/new"):
            raise OSError("refused")
        original_rename(session, source, target)

    monkeypatch.setattr(workspace, "_rename", fail_on_staged_output)
    with pytest.raises(OSError, match="refused"):
        workspace.store(spark.range(4), path)
    assert spark.read.parquet(path).count() == 3


def test_scratch_keeps_only_latest_checkpoint(spark):
    shared_dir = Path(urlparse(workspace.shared_folder(spark)).path)
    with workspace.Scratch(spark) as scratch:
        state_df = spark.range(3)
        for _ in range(4):
            state_df = scratch.advance(state_df.selectExpr("id + 1 AS id"))
        assert sorted(row.id for row in state_df.collect()) == [4, 5, 6]
        assert len(list(shared_dir.glob("scratch-*/*"))) == 1
    assert not list(shared_dir.glob("scratch-*"))


def test_scope_cleans_up_own_checkpoints_across_threads_on_failure(spark):
    shared_dir = Path(urlparse(workspace.shared_folder(spark)).path)
    write_checkpoint = partial(workspace.checkpoint_to_parquet, spark.range(3))
    unscoped_df = write_checkpoint()
    initial_paths = set(shared_dir.iterdir())
    with pytest.raises(InterruptedError), workspace.checkpoint_scope(spark):
        outer_dfs = run_concurrently(spark, [write_checkpoint, write_checkpoint])
        with workspace.checkpoint_scope(spark):
            write_checkpoint()
        assert [df.count() for df in (*outer_dfs, write_checkpoint())] == [3, 3, 3]
        assert len(list(shared_dir.glob("scratch-*/*"))) == 3
        raise InterruptedError
    assert set(shared_dir.iterdir()) <= initial_paths
    assert unscoped_df.count() == write_checkpoint().count() == 3


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    small_df = session.range(1000).selectExpr(
        "id AS key", "explode(array(1, 2)) AS copy"
    )
    key_counts_df = skewed_df.groupBy("key").count().withColumnRenamed("count", "rows")
    joined_df = join_salted(skewed_df, small_df, "key", key_counts_df)
    assert joined_df.count() == joined_df.distinct().count() == 180_000
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 180_000 / 4
