"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest
from groundshift.queries import streams_sql
from groundshift.sources.tables import (
    read_deduplicated_sites,
    read_table,
    read_table_stream,
)
from groundshift.streaming import readings, scores, transitions
from tests.support import assert_same_rows, make_observation_row, write_table


def _delete_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash just after writing the batch."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_restart(spark, rows, tmp_path):
    """Stream a table as three shuffled files, restarting after two and replaying the last batch."""

    def run(table_name, start_job):
        shuffled = random.Random(2).sample(rows[table_name], len(rows[table_name]))
        job_dir = str(tmp_path / "job")
        for parts in ((0, 1), (2,)):
            for part in parts:
                write_table(
                    tmp_path / f"{table_name}.parquet/{part}.parquet",
                    table_name,
                    shuffled[part::3],
                )
            stream_df = read_table_stream(
                spark, str(tmp_path), table_name, files_per_batch=1
            )
            result_df = start_job(stream_df, job_dir).result()
            _delete_last_commit(job_dir)
        return result_df

    return run


def test_current_status(run_with_restart, run_sql):
    result_df = run_with_restart("observation_feed", readings.track_current_status)
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_CURRENT_STATUS))


def test_transitions(run_with_restart, run_sql):
    result_df = run_with_restart("observation_feed", transitions.track_transitions)
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_STATUS_TRANSITIONS))


def test_late_reading_retracts_transition(spark, tmp_path):
    def ingest_batch(part, *records):
        write_table(
            tmp_path / f"observation_feed.parquet/{part}", "observation_feed", records
        )
        feed_df = read_table_stream(spark, str(tmp_path), "observation_feed")
        return set(
            transitions.track_transitions(feed_df, str(tmp_path / "job"))
            .result()
            .collect()
        )

    assert ingest_batch(0, make_observation_row(1, None, 0, "Greenland")) == set()
    initial_transitions = ingest_batch(
        1,
        make_observation_row(2, 7, 0, "Greenland"),
        make_observation_row(3, 7, 90, "Operational"),
    )
    assert initial_transitions == {("Greenland", "Operational", 1, 1)}
    assert ingest_batch(2, make_observation_row(4, 7, 45, "Excavation")) == {
        ("Greenland", "Excavation", 1, 1),
        ("Excavation", "Operational", 1, 1),
    }


def test_single_site_batch_prunes_other_buckets(spark, tmp_path):
    def ingest_batch(part, *records):
        write_table(
            tmp_path / f"observation_feed.parquet/{part}", "observation_feed", records
        )
        feed_df = read_table_stream(spark, str(tmp_path), "observation_feed")
        return (
            transitions.track_transitions(feed_df, str(tmp_path / "job"))
            .result()
            .collect()
        )

    ingest_batch(0, *(make_observation_row(n, n, 0, "Greenland") for n in range(40)))
    site_bucket = spark.sql(
        f"SELECT pmod(hash(7L), {transitions.SITE_BUCKETS})"
    ).first()[0]
    state_files = tmp_path.glob("job/*/*/bucket=*/*.parquet")
    other_files = [
        path for path in state_files if path.parent.name != f"bucket={site_bucket}"
    ]
    assert {path.parents[2].name for path in other_files} == {"history", "months"}
    # The other buckets are corrupted on purpose, so that reading one would fail.
    for path in other_files:
        path.write_text("not Parquet")
    assert ingest_batch(1, make_observation_row(99, 7, 1, "Operational")) == [
        ("Greenland", "Operational", 1, 1)
    ]


def test_monthly_spectral(spark, tables, run_with_restart, run_sql):
    areas_df = read_deduplicated_sites(spark, tables, ["area_id"])
    result_df = run_with_restart(
        "observation_feed",
        lambda df, job_dir: readings.track_monthly_spectral(df, areas_df, job_dir),
    )
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_MONTHLY_SPECTRAL))


def test_run_metrics(run_with_restart, run_sql):
    result_df = run_with_restart("class_scores", scores.track_run_metrics)
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_RUN_METRICS))
