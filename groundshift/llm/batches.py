"""Helpers for applying Python functions to a text column in Arrow batches with bounded memory."""

import gc
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target bytes of text per slice. Peak memory is about 30x the larger of this and the longest text.
SLICE_BYTES = 1 << 19

# Per-row overhead added to the text size, which limits the row count in slices of very short texts.
_ROW_BYTES = 256


class WorkerSingleton[T]:
    """A lazily initialized object, built once per Python worker and cached while tasks use it.

    ``build`` is broadcast along with its closure, which must therefore be of bounded size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            # Workers are reused, so objects from earlier jobs may still be held in reference cycles.
            gc.collect()
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def compute_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Compute row slices of about ``slice_bytes`` each. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
        if end > start
    ]


def slice_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``slice_bytes`` of ``column`` each."""
    for batch in batches:
        for row_slice in compute_slices(batch[column], slice_bytes):
            yield batch[row_slice]


def map_texts(
    batch_fn: WorkerSingleton[Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a worker-cached vectorized function to the ``text`` column as an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in compute_slices(texts, slice_bytes):
                yield batch_fn.get()(texts[row_slice])

    return F.arrow_udf(apply, return_type)(sanitize_text())


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
