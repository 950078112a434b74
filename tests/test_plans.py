"""Tests for physical plan structure and the storage location of intermediate results."""

import re
from types import SimpleNamespace

import pytest

from groundshift import workspace
from groundshift.operators import adjacency
from groundshift.operators.features import class_codes, site_features
from groundshift.queries import files, geometry, learning, reports, scores, timeline
from groundshift.sources import tables as table_source


@pytest.fixture(autouse=True)
def large_tables(monkeypatch):
    """Plan queries as if the tables were large enough to skip repartitioning on read."""
    monkeypatch.setattr(table_source, "ROW_GROUP_BYTES", 0)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_feature_table_uses_one_scan_and_no_shuffle(spark, tables, plan_of):
    sites_df = table_source.read_table(spark, tables, "train_sites")
    plan = plan_of(site_features(sites_df, labelled=True, epsg=32631))
    counts = {
        name: _count_plan_nodes(plan, name)
        for name in ("Scan", "Exchange", "BatchEvalPython")
    }
    assert counts == {"Scan": 1, "Exchange": 0, "BatchEvalPython": 0}
    assert _count_plan_nodes(plan, "ArrowEvalPython") == 2
    assert plan.count("ATAN2") == 1


@pytest.mark.parametrize(
    "query",
    [timeline.status_runs, timeline.transition_counts, timeline.status_progress],
)
def test_sequence_queries_stay_in_jvm_and_prune_columns(spark, tables, plan_of, query):
    plan = plan_of(query(spark, tables))
    assert "Exchange" not in plan and "Python" not in plan
    assert "img_" not in plan and "geom" not in plan
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize(
    "query", [files.geojson_scan, files.require_columns, files.default_crs]
)
def test_file_validation_uses_one_scan_and_no_shuffle(spark, tables, plan_of, query):
    plan = plan_of(query(spark, tables))
    assert (_count_plan_nodes(plan, "Scan"), _count_plan_nodes(plan, "Exchange")) == (
        1,
        0,
    )
    assert (
        "site_files.parquet" in plan and _count_plan_nodes(plan, "ArrowEvalPython") == 1
    )
    assert ("coordinates" in plan.split("ArrowEvalPython")[-1]) == (
        query is files.geojson_scan
    )


def test_unselected_measures_are_not_computed(spark, tables, plan_of):
    plan = plan_of(geometry.bbox_extent(spark, tables))
    assert (
        "measure_hulls" not in plan and "twice_area" not in plan and "date0" not in plan
    )


def test_filters_are_pushed_down_to_scan(spark, tables, plan_of):
    assert "In(change_type" in plan_of(reports.transitions_by_class(spark, tables))
    assert "LessThan(true_class,6)" in plan_of(scores.fold_metrics(spark, tables))


@pytest.mark.parametrize(
    "query",
    [reports.feed_status_runs, learning.stratified_folds, learning.prediction_ids],
)
def test_windows_are_partitioned_by_chunk(spark, tables, plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specified", plan_of(query(spark, tables))
    )
    assert windows and all("_chunk" in window for window in windows)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_intermediate_results_use_configured_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_folder(session, "anything").startswith(
        "hdfs:///shared/anything-"
    )


def test_first_spatial_subdivision_needs_no_join(spark, tables, plan_of, monkeypatch):
    monkeypatch.setattr(adjacency, "MAX_DIVISIONS", 1)
    boxes_df = adjacency.site_boxes(
        table_source.read_table(spark, tables, "train_sites")
    )
    plan = plan_of(adjacency._build_hub_links(boxes_df, capacity=100))
    assert "Subquery" in plan and "Join" not in plan


def test_class_codes_match_feature_table_without_computing_features(
    spark, tables, plan_of
):
    sites_df = table_source.read_table(spark, tables, "train_sites")
    codes_df = class_codes(sites_df)
    features_df = site_features(sites_df, labelled=True, epsg=32631)
    assert not re.search("Generate|Python", plan_of(codes_df))
    assert sorted(codes_df.collect()) == sorted(
        features_df.select(*codes_df.columns).collect()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_store_overwrites_only_previous_output(spark, tmp_path):
    for num_rows in (3, 2):
        assert (
            workspace.store(spark.range(num_rows), str(tmp_path / "output")).count()
            == num_rows
        )
    (tmp_path / "notes.txt").write_text("keep me")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            workspace.store(spark.range(1), str(existing_path))


def test_store_does_not_overwrite_externally_written_table(spark, tmp_path):
    external_path = str(tmp_path / "theirs")
    spark.range(5).write.parquet(external_path)
    with pytest.raises(FileExistsError):
        workspace.store(spark.range(1), external_path)
    assert spark.read.parquet(external_path).count() == 5


def test_store_overwrites_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary/0").mkdir(parents=True)
    assert workspace.store(spark.range(2), str(tmp_path)).count() == 2
