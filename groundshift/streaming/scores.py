"""Streaming metrics over the held-out scores submitted by model runs."""

from pyspark.sql import DataFrame

from groundshift.operators import evaluation
from groundshift.sources.keyed_table import KeyedTable
from groundshift.streaming.runner import StreamJob, start_foreach_batch

RUN_METRICS_SCHEMA = "run_name string, row_count bigint, " + ", ".join(
    f"{metric} double" for metric in evaluation.METRICS
)


def track_run_metrics(
    scores: DataFrame, job_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain one row of metrics per run, pooled across folds. The state is 36 counts per run."""
    counts = evaluation.confusion_counts(
        evaluation.held_out_predictions(scores), "run_name"
    )
    metrics_table = KeyedTable(
        scores.sparkSession,
        f"{job_dir}/table",
        ["run_name"],
        RUN_METRICS_SCHEMA,
        owned=True,
    )

    def process_batch(all_counts: DataFrame, version: int) -> None:
        metrics_table.replace(
            evaluation.overall_metrics(all_counts, "run_name"), version
        )

    return StreamJob(
        start_foreach_batch(counts, "complete", process_batch, job_dir, interval),
        metrics_table.read,
    )
