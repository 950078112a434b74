"""Shared storage for checkpoints that survive executor loss, and safe output replacement."""

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from groundshift.session import use_default_settings

# Once a checkpoint is written, its upstream shuffle files are no longer read.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# An empty marker file that identifies job outputs, and Spark's directory for in-progress writes.
_OWNERSHIP_MARKER = "_GROUNDSHIFT"
_TEMPORARY_DIR = "_temporary"

# Name prefixes expected in an output directory, ignoring the leading dot of checksum files.
_TABLE_PREFIXES = ("part-", "run=", "_SUCCESS")
_MODEL_PREFIXES = ("metadata", "stages", "data", "nodes", "columns")
_OUTPUT_PREFIXES = (
    *_TABLE_PREFIXES,
    *_MODEL_PREFIXES,
    _TEMPORARY_DIR,
    _OWNERSHIP_MARKER,
)

# The scratch space that ``checkpoint_to_parquet`` writes to inside a ``checkpoint_scope``.
_job_scratch: ContextVar["Scratch | None"] = ContextVar("job_scratch", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    If the setting is missing, local mode uses a temporary directory that is deleted on exit.
    On a cluster that directory would not be shared, so the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="groundshift-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for double columns.

    Their values rarely repeat, and attempting the encoding doubles a feature table's write time.
    """
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return {f"parquet.enable.dictionary#{name}": "false" for name in double_columns}


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any previous output at ``path``, and read it back."""
    writer = df.write.format("parquet").options(**parquet_options(df))
    write_output(df.sparkSession, writer, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed ``df`` and a callable that gets the matching row count after a write."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr(f"count_if({condition}) AS rows"))
    return observed_df, lambda: observation.get["rows"]


def checkpoint_to_parquet(
    df: DataFrame, options: dict[str, str] | None = None
) -> DataFrame:
    """Checkpoint an iteration's result as Parquet so that Spark knows its actual size.

    A regular checkpoint inherits its plan's size estimate. Repeated joins multiply the estimate
    until it is so large that planning takes longer than execution. The files are deleted when the
    enclosing ``checkpoint_scope``, if any, exits. ``options`` are passed to the writer.
    """
    scratch = _job_scratch.get()
    path = scratch.new_path() if scratch else new_folder(df.sparkSession, "step")
    return _written(df, path, options)


def _written(
    df: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    df.write.options(**parquet_options(df) | (options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for temporary checkpoints. Their directory is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")
        self._steps = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, scratch_path)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``checkpoint_to_parquet``, but immediately clean up the shuffle files of ``df``."""
        self._steps.append(path := self.new_path())
        with use_default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return _written(df, path)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next iteration's state, then delete all previous checkpoints."""
        previous_paths, self._steps = self._steps, []
        checkpointed_df = self.store(df)
        for path in previous_paths:
            self._remove(path)
        return checkpointed_df


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``checkpoint_to_parquet`` files on exit, even after a failure.

    Use it around a job that writes its results elsewhere. DataFrames that read these checkpoints
    cannot be used after the block exits.
    """
    with Scratch(spark) as scratch:
        token = _job_scratch.set(scratch)
        try:
            yield
        finally:
            _job_scratch.reset(token)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host of its file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, directory = resolve_hadoop_path(spark, path)
    if not fs.exists(directory):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(directory))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but a previous job output or an interrupted write.

    Tables written by other programs have no ownership marker, so they are also rejected.
    """
    names = list_child_names(spark, path)
    allowed_prefixes = (
        _OUTPUT_PREFIXES if _OWNERSHIP_MARKER in names else _TEMPORARY_DIR
    )
    unexpected = [
        name
        for name in names
        if not name.removeprefix(".").startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {', '.join(unexpected[:3])}: not a job's output"
        )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``staged_output`` has committed a complete output to ``path``."""
    fs, marker = resolve_hadoop_path(spark, f"{path}/{_OWNERSHIP_MARKER}")
    return fs.exists(marker)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Cannot rename {source} to {target}")


@contextmanager
def staged_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` when the block succeeds.

    Any previous output is untouched until then, and a failure removes only the staged output.
    The previous output is never deleted: it moves to a hidden sibling ``.<name>.replaced-<time>``.
    """
    require_replaceable(spark, path)
    fs, target = resolve_hadoop_path(spark, path)
    parent, _, name = fs.makeQualified(target).toString().rpartition("/")
    suffix = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir, backup_dir = (
        f"{parent}/.{name}.{state}-{suffix}" for state in ("pending", "replaced")
    )
    try:
        yield f"{staging_dir}/new"
        fs.createNewFile(
            resolve_hadoop_path(spark, f"{staging_dir}/new/{_OWNERSHIP_MARKER}")[1]
        )
        if target_existed := fs.exists(target):
            _rename(spark, path, backup_dir)
        try:
            _rename(spark, f"{staging_dir}/new", path)
        except Exception:
            if target_existed:
                _rename(spark, backup_dir, path)
            raise
    finally:
        fs.delete(resolve_hadoop_path(spark, staging_dir)[1], True)


def write_output(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write a job's output to a staging directory, then replace ``path`` with it on success."""
    with staged_output(spark, path) as staging_path:
        writer.save(staging_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
