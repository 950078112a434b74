"""Row numbering and lag over ordered rows, without sending a large group to a single task.

Rows are range-partitioned by sort key into chunks of similar size. Windows run within each chunk,
and a summary with one row per chunk propagates counts and values across chunk boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.functions.sql import (
    aggregate,
    append,
    array,
    literal,
    to_select_exprs,
    replace,
)

CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 16_384


def chunk_count(spark: SparkSession) -> int:
    """Return a chunk count large enough to balance the session's shuffle partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(CHUNKS_PER_PARTITION * partitions, MAX_CHUNKS)


@dataclass(frozen=True)
class ChunkBoundaries:
    """Fixed range boundaries over a sort key, as SQL expressions.

    ``number`` is a row's chunk index, non-decreasing in sort order. ``may_be_cut`` is true for rows
    whose value in the first sort column may span several chunks.
    """

    number: str
    may_be_cut: str = "true"


def sample_chunks(df: DataFrame, order_by: Sequence[str]) -> ChunkBoundaries:
    """Sample up to ``MAX_CHUNKS`` boundaries from ``df`` by hash. Runs a job on the sort columns.

    The sort columns must not be null, and the first must be numeric. The boundaries are inlined as
    literals, so a retried task assigns every row to the same chunk.
    """
    key = ", ".join(order_by)
    samples = (
        df.selectExpr(*order_by, f"xxhash64({key}) AS _hash")
        .groupBy(F.expr(f"pmod(_hash, {chunk_count(df.sparkSession)})"))
        .agg(*(F.expr(f"min_by({name}, _hash) AS {name}") for name in order_by))
        .selectExpr(order_by[0], f"to_json(struct({key}))")
        .collect()
    )
    if not samples:
        return ChunkBoundaries(number="0", may_be_cut="false")
    leading_values, json_keys = zip(*samples)
    key_type = df.select(*order_by).schema.simpleString()
    boundaries = f"sort_array(from_json({literal('[' + ','.join(json_keys) + ']')}, 'array<{key_type}>'))"
    steps = array(str(1 << bit) for bit in reversed(range(len(samples).bit_length())))
    binary_search = f"""aggregate({steps}, 0, (passed, step) ->
        if(get({boundaries}, passed + step - 1) <= struct({key}), passed + step, passed))"""
    return ChunkBoundaries(
        binary_search,
        f"{order_by[0]} IN ({', '.join(map(str, sorted(set(leading_values))))})",
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    chunks: ChunkBoundaries | None = None,
) -> DataFrame:
    """Add consecutive 0-based row numbers per group as ``output_col``. ``order_by`` must be unique.

    Intended for a few large groups. ``df`` is scanned more than once; checkpoint it if expensive.
    """
    chunks = chunks or sample_chunks(df, order_by)
    keys = [*group_by, "_chunk"]
    chunked = append(df, {"_chunk": chunks.number})
    # Without group keys, all chunks form one group. The always-true partition key suppresses
    # Spark's unpartitioned window warning, which only matters for large tables.
    group_window = f"PARTITION BY {', '.join(group_by) or '_rows > 0'} ORDER BY _chunk"
    sizes = aggregate(chunked, keys, {"_rows": "count(*)"})
    offsets = sizes.selectExpr(
        *keys, f"sum(_rows) OVER ({group_window}) - _rows AS _offset"
    )
    local_rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    ranked = append(chunked, {"_rank": local_rank}).join(offsets, keys)
    return append(ranked, {output_col: "_offset + _rank - 1"}).select(
        *df.columns, output_col
    )


def with_previous_value(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    chunks: ChunkBoundaries,
    reverse: bool = False,
) -> DataFrame:
    """Add each row's 0-based ``position``, its ``group_size`` and the ``previous`` non-null value.

    Intended for many groups with skewed sizes. ``chunks`` must be sampled on ``group_by``
    followed by ``order_by``. With ``reverse``, rows are processed in descending order. The
    ``_chunk`` column is retained so that a second call needs no additional shuffle.
    """
    group_key = ", ".join(group_by)
    direction = " DESC" if reverse else ""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    chunked = df if "_chunk" in df.columns else append(df, {"_chunk": chunks.number})

    last_value = f"{'min_by' if reverse else 'max_by'}({value_col}, struct({', '.join(order_by)}))"
    group_window = f"PARTITION BY {group_key} ORDER BY _chunk{direction}"
    carryover_cols = {
        "_rows_before": f"sum(_rows) OVER ({group_window} {preceding_frame})",
        "_all_rows": f"sum(_rows) OVER ({group_window} {full_frame})",
        "_value_before": f"last(_last, true) OVER ({group_window} {preceding_frame})",
    }
    aggs = {
        "_rows": "count(*)",
        "_last": f"{last_value} FILTER (WHERE {value_col} IS NOT NULL)",
    }
    chunk_stats = aggregate(
        chunked.filter(chunks.may_be_cut), [*group_by, "_chunk"], aggs
    )
    carryover = chunk_stats.selectExpr(
        *group_by, "_chunk", *to_select_exprs(carryover_cols)
    )

    chunk_window = f"PARTITION BY {group_key}, _chunk ORDER BY {', '.join(c + direction for c in order_by)}"
    local_cols = {
        "position": f"row_number() OVER ({chunk_window}) - 1",
        "group_size": f"count(*) OVER ({chunk_window} {full_frame})",
        "previous": f"last({value_col}, true) OVER ({chunk_window} {preceding_frame})",
    }
    combined_cols = {
        "position": "position + coalesce(_rows_before, 0)",
        "group_size": "coalesce(_all_rows, group_size)",
        "previous": "coalesce(previous, _value_before)",
    }
    joined = append(chunked, local_cols).join(carryover, [*group_by, "_chunk"], "left")
    return replace(joined, combined_cols, drop=carryover_cols)
