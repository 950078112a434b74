"""Tests for cross-validation folds, the classifier and the training jobs."""

import csv
import math
from collections import Counter
from pathlib import Path

import pytest
from groundshift.model.matrix import assemble_labelled_features
from groundshift.plans.submissions import export_submissions
from groundshift.sources.tables import read_table
from groundshift.workspace import checkpoint
from tests.support import collect_rows


def read_csv_lines(directory):
    """Return the rows of all CSV part files in order, validating each file's header."""
    rows = []
    for part_file in sorted(Path(directory).glob("part-*.csv")):
        header, *data_rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["Id", "change_type"]
        rows += [tuple(map(int, row)) for row in data_rows]
    return rows


def test_export_submissions_sorts_rows_and_overwrites_previous_output(
    spark, tables, tmp_path
):
    scores_df = read_table(spark, tables, "class_scores")
    exported = collect_rows(export_submissions(scores_df, str(tmp_path)))
    submissions = [
        read_csv_lines(run_dir) for run_dir in tmp_path.glob("submissions/run=*")
    ]
    assert sorted(map(len, submissions)) == sorted(
        Counter(row["run_name"] for row in exported).values()
    )
    assert all(
        [line[0] for line in lines] == list(range(len(lines))) for lines in submissions
    )
    unusable_count = spark.read.parquet(str(tmp_path / "unusable")).count()
    assert unusable_count + len(exported) == scores_df.filter("fold IS NULL").count()

    assert export_submissions(scores_df.filter("fold = 1"), str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("submissions/run=*"))
