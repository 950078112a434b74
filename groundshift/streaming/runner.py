"""Start streaming queries that can be stopped and resumed without losing or duplicating rows.

Each job owns a directory containing its output ``table`` and the ``checkpoint`` that tracks its
progress. Without an ``interval``, a job processes all available data and then stops. With one, such
as ``"1 minute"``, it keeps running on a processing-time trigger.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from groundshift.session import use_default_settings
from groundshift.workspace import (
    checkpoint,
    is_local,
    parquet_options,
    checkpoint_scope,
)

# Late rows are never dropped, so state is unbounded and must be stored outside the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB settings, with one shuffle partition per core in local mode.

    Each partition opens its own state store, so the default of 200 is too many for one machine.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _ROCKSDB_STATE_SETTINGS | (local_settings if is_local(spark) else {})


def _start_query(
    writer: DataStreamWriter, job_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    stream_df: DataFrame,
    job_dir: str,
    interval: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamJob:
    """Append a stream to a Parquet table. Spark's file sink provides exactly-once output."""
    path = f"{job_dir}/table"
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    writer = writer.options(path=path, **parquet_options(stream_df))
    reader = stream_df.sparkSession.read.schema(stream_df.schema)
    return StreamJob(
        _start_query(writer, job_dir, interval), lambda: reader.parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    batch_handler: Callable[[DataFrame, int], None],
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its target table version, starting at 1.

    On restart, the last batch is replayed with the same rows and version. Each batch is
    materialized once up front, because streaming state is committed only when it is fully read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checkpoint_scope(batch_df.sparkSession):
            batch_handler(checkpoint(batch_df), batch_id + 1)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with use_default_settings(
        stream_df.sparkSession, _state_store_settings(stream_df.sparkSession)
    ):
        return _start_query(writer, job_dir, interval)
