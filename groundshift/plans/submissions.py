"""Export test-set scores as one submission file per model run."""

from functools import partial

from pyspark.sql import DataFrame

from groundshift.concurrency import run_concurrently
from groundshift.functions.numbers import argmax
from groundshift.operators.evaluation import HAS_VALID_PROBABILITIES
from groundshift.operators.ordering import number_rows, sample_chunks
from groundshift.sources.submission import read_run_submissions, write_run_submissions
from groundshift.workspace import store


def export_submissions(scores: DataFrame, output_dir: str) -> DataFrame:
    """Write ``submissions`` under ``output_dir`` and read them back. Reruns overwrite the output.

    Test rows (those with a null fold) are numbered within each run in ``score_id`` order. Rows with
    invalid probabilities are excluded from the numbering and written to ``unusable`` instead.
    """
    spark = scores.sparkSession
    test_rows = scores.filter("fold IS NULL")
    predictions = test_rows.filter(HAS_VALID_PROBABILITIES).selectExpr(
        "run_name", "score_id", f"{argmax('probabilities')} AS change_type"
    )
    chunks = sample_chunks(test_rows, ["score_id"])
    numbered = number_rows(predictions, "id", ["score_id"], ["run_name"], chunks)
    writes = [
        partial(write_run_submissions, numbered, f"{output_dir}/submissions"),
        partial(
            store,
            test_rows.filter(f"NOT {HAS_VALID_PROBABILITIES}"),
            f"{output_dir}/unusable",
        ),
    ]
    run_concurrently(spark, writes)
    return read_run_submissions(spark, f"{output_dir}/submissions", test_rows)
