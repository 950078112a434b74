"""Readers for the input tables, each a ``<name>.parquet`` file or directory in one base directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groundshift.schema import DATASETS, TABLE_SCHEMAS
from groundshift.workspace import size_in_bytes

# Site tables may omit optional columns or have extra ones, so their schemas are inferred.
INFERRED_SCHEMA_TABLES = ("train_sites", "test_sites")

# Typical size of a Parquet row group, the smallest unit that one task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table called ``name``."""
    return f"{base_dir}/{name}.parquet"


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_if_small(
    df: DataFrame, *keys: str, input_bytes: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all cores if its input is too small to use them all.

    An input with at least one row group per core is already read in parallel and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_input_bytes(df) if input_bytes is None else input_bytes
    return (
        df.repartition(num_cores, *keys)
        if size_bytes < num_cores * ROW_GROUP_BYTES
        else df
    )


def read_table(
    spark: SparkSession, base_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one input table.

    Set ``spread`` to repartition small inputs before expensive per-row work, such as geometry.
    """
    reader = spark.read
    path = table_path(base_dir, name)
    if name not in INFERRED_SCHEMA_TABLES:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(path)
    return repartition_if_small(df, df.columns[0]) if spread else df


def read_all_sites(
    spark: SparkSession, base_dir: str, columns: Sequence[str], spread: bool = False
) -> DataFrame:
    """Union ``columns`` of the training and test sites, adding their source as ``dataset``."""
    train_df, test_df = (
        read_table(spark, base_dir, f"{dataset}_sites", spread).selectExpr(
            f"'{dataset}' AS dataset", *columns
        )
        for dataset in DATASETS
    )
    return train_df.union(test_df)


def read_deduplicated_sites(
    spark: SparkSession, base_dir: str, columns: Sequence[str], spread: bool = False
) -> DataFrame:
    """Return one row of ``columns`` per ``site_id``, preferring training rows over test rows."""
    train_df, test_df = (
        read_table(spark, base_dir, f"{dataset}_sites", spread).select(
            "site_id", *columns
        )
        for dataset in DATASETS
    )
    return train_df.union(test_df.join(train_df, "site_id", "left_anti"))


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    spread: bool = False,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read one input table as a stream, processing files as they appear regardless of their age."""
    # The file source requires a directory or a glob; this glob also matches a single file.
    stream_df = (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(table_path(base_dir, f"{{{name}}}"))
    )
    if not spread:
        return stream_df
    backlog_bytes = size_in_bytes(spark, table_path(base_dir, name))
    return repartition_if_small(
        stream_df, stream_df.columns[0], input_bytes=backlog_bytes
    )
