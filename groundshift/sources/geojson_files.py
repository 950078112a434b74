"""Read GeoJSON from a file system into the files DataFrame consumed by ``geojson``.

A small file becomes one row holding its full contents. All other files are read in parallel,
regardless of size and formatting: Spark splits them into records on closing braces, which also
works for single-line files, tasks concatenate the records into blocks, and the blocks are split
into fragments.
"""

import itertools
from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.functions.sql import (
    aggregate,
    append,
    literal,
    to_select_exprs,
    replace,
)
from groundshift.shipping import register_pickle_by_value
from groundshift.sources import json_pieces
from groundshift.sources.geojson import IS_PIECE
from groundshift.sources.manifest import list_files, scan_files
from groundshift.workspace import qualify_path, checkpoint_to_parquet

register_pickle_by_value(__name__)

# Files up to this size are read in full by a single task.
MAX_WHOLE_FILE_BYTES = 8 << 20

# Approximate target block size. A block ends with the first record that reaches it.
BLOCK_BYTES = 256 << 10

# Small row groups limit batch size: Spark reads thousands of rows per batch, but never more than
# one row group.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}

# Default Spark config for jobs that read files. Values set on the session take precedence.
READ_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # With the default open cost of 4 MB, Spark packs only a few small files into each task.
    "spark.sql.files.openCostInBytes": "128k",
}

# Match by extension: files with one feature per line, and files that Spark decompresses.
_IS_LINE_DELIMITED = "file_name RLIKE " + literal(
    r"\.(geojsonl|geojsons|jsonl|ndjson)(\.\w+)?$"
)
_IS_COMPRESSED = "file_name RLIKE " + literal(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
)

# Characters trimmed from a line-delimited feature: whitespace, commas and the record separator.
_LINE_PADDING = " \t,\x1e"

_BYTE_ORDER_MARK = "X'EFBBBF'"

# A large file's digest is its bytes, interpreted as a single integer, modulo this prime.
_DIGEST_MODULUS = 10**38 + 133


def _union(*dfs: DataFrame | None) -> DataFrame | None:
    present_dfs = [df for df in dfs if df is not None]
    return (
        reduce(lambda a, b: a.unionByName(b, True), present_dfs)
        if present_dfs
        else None
    )


def _read_records(
    manifest: DataFrame, line_delimited: bool, compressed: bool
) -> DataFrame | None:
    """Read files as text records, split on newlines or closing braces.

    A corrupt archive yields whatever can be decompressed, which is an incomplete collection.
    """
    line_expr = (
        f"coalesce(concat(',', nullif(btrim(value, {literal(_LINE_PADDING)}), '')), '')"
    )
    columns = {
        "file_size": "_metadata.file_size",
        "by_line": str(line_delimited),
        "split": "_metadata.file_block_start",
        "body": (
            f"binary({line_expr})" if line_delimited else "binary(concat(value, '}'))"
        ),
    }
    options = (
        {} if line_delimited else {"lineSep": "}", "ignoreCorruptFiles": compressed}
    )
    matching_files = manifest.filter(f"({_IS_COMPRESSED}) = {compressed}")
    return scan_files(matching_files, "text", *to_select_exprs(columns), **options)


def _concat_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate records into blocks of about ``BLOCK_BYTES`` within each batch and file split."""
    block_count = 0
    for batch in batches:
        key_changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1])
            for key in ("file_id", "split")
        )
        size_buckets = (
            np.cumsum(pc.binary_length(batch["body"]).to_numpy()[:-1]) // BLOCK_BYTES
        )
        is_block_end = np.logical_or(
            pc.or_(*key_changes), np.diff(size_buckets, prepend=0)
        )
        offsets = np.flatnonzero(np.pad(is_block_end, 1, constant_values=True))
        bodies = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["body"]), b"")
        blocks = (
            batch.drop_columns("body").take(offsets[:-1]).append_column("body", bodies)
        )
        yield blocks.append_column(
            "turn", pa.array(block_count + np.arange(len(blocks)))
        )
        block_count += len(blocks)


def _build_blocks(records: DataFrame) -> DataFrame:
    records = records.drop("file_name")
    blocks = records.mapInArrow(
        _concat_records, f"{records.schema.toDDL()}, turn bigint"
    )
    return append(blocks, {"block": "struct(split, turn)", "bytes": "length(body)"})


def _split_into_fragments(blocks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Split the checkpointed output of ``add_block_effects`` into JSON fragments."""
    states = json_pieces.add_block_states(blocks.drop("body"))
    # The brace appended to the last record may not exist in the file. Detect this by comparing
    # sizes, allowing for a byte order mark. For compressed files, use the nesting depth instead.
    extra_bytes = "sum(bytes) OVER (PARTITION BY file_id) - file_size"
    eof_columns = {
        "is_last": "block = max(block) OVER (PARTITION BY file_id)",
        "ends_in_brace": f"if({_IS_COMPRESSED}, level + rise >= 0, {extra_bytes} IN (0, -3))",
    }
    join_keys = ["file_id", "block"]
    states = states.join(manifest.select("file_id", "file_name"), "file_id")
    states = states.selectExpr(
        *join_keys, "file_name", "in_string", "level", *to_select_exprs(eof_columns)
    )
    columns = {
        "level": f"level + if(by_line, {json_pieces.IN_MEMBER_ARRAY}, 0)",
        "body": """CASE
            WHEN is_last AND by_line THEN concat(body, binary(']}'))
            WHEN is_last AND NOT ends_in_brace THEN substr(body, 1, bytes - 1)
            ELSE body
        END""",
    }
    blocks_with_state = blocks.join(
        checkpoint_to_parquet(states), join_keys
    ).selectExpr(
        "file_id",
        "file_name",
        "by_line",
        "block",
        "in_string",
        *to_select_exprs(columns),
    )
    fragment_columns = {
        "text": """if(by_line AND piece = 0, '{"features":', text)""",
        IS_PIECE: "true",
    }
    return replace(
        json_pieces.cut_blocks(blocks_with_state), fragment_columns, drop=["by_line"]
    )


def read_manifest_files(
    manifest: DataFrame, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read every file in the manifest into a files DataFrame, without the ``dataset`` column.

    Files for which no reader returns rows, such as empty files, get a null body.
    """
    is_whole_file = f"byte_count <= {max_whole_file_bytes} AND NOT {_IS_LINE_DELIMITED} AND NOT {_IS_COMPRESSED}"
    start_expr = f"if(substr(content, 1, 3) = {_BYTE_ORDER_MARK}, 4, 1)"
    body_expr = f"string(substr(content, {start_expr})) AS body"
    whole_files = scan_files(manifest.filter(is_whole_file), "binaryFile", body_expr)

    remaining_files = manifest.filter(f"NOT ({is_whole_file})")
    read_modes = itertools.product([False, True], repeat=2)
    blocks = fragments = None
    if records := _union(
        *(
            _read_records(
                remaining_files.filter(f"({_IS_LINE_DELIMITED}) = {mode[0]}"), *mode
            )
            for mode in read_modes
        )
    ):
        blocks = checkpoint_to_parquet(
            json_pieces.add_block_effects(_build_blocks(records)),
            _BLOCK_PARQUET_OPTIONS,
        )
        fragments = _split_into_fragments(blocks, manifest)

    unread_files = manifest.selectExpr("file_id", "file_name", "string(NULL) AS body")
    for scanned in filter(None, [whole_files, blocks]):
        unread_files = unread_files.join(
            scanned.select("file_id"), "file_id", "left_anti"
        )
    return _union(unread_files, whole_files, fragments)


def _dataset_partition_expr(spark: SparkSession, path: str) -> str:
    """Return SQL extracting the value of a ``dataset=<name>`` partition directory below ``path``.

    The expression is null for files outside such a directory.
    """
    depth = urlparse(qualify_path(spark, path)).path.count("/")
    pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}(?=/).*/dataset=([^/]+)/"
    return f"nullif(regexp_extract(file_name, {literal(pattern)}), '')"


def read_files(
    spark: SparkSession,
    path: str,
    dataset: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a GeoJSON file, directory or glob pattern into a files DataFrame. No file is skipped.

    Files are assigned to ``dataset`` unless they are in a partition directory such as
    ``dataset=train``. ``file_id`` is a zero-based index in file name order, independent of the
    directory's location.
    """
    dataset_expr = (
        f"coalesce({_dataset_partition_expr(spark, path)}, {literal(dataset)})"
    )
    return append(
        read_manifest_files(list_files(spark, path), max_whole_file_bytes),
        {"dataset": dataset_expr},
    )


def read_train_and_test(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Read both datasets into one files DataFrame, with even IDs for train and odd IDs for test."""
    return _union(
        replace(read_files(spark, train_path, "train"), {"file_id": "2 * file_id"}),
        replace(read_files(spark, test_path, "test"), {"file_id": "2 * file_id + 1"}),
    )


def _block_checksums(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [str(int.from_bytes(body.as_py()) % _DIGEST_MODULUS) for body in bodies]
    )


def _file_checksums(files: pa.Array) -> pa.Array:
    def update_checksum(acc: int, block: dict) -> int:
        shifted = acc * pow(256, block["bytes"], _DIGEST_MODULUS)
        return (shifted + int(block["remainder"])) % _DIGEST_MODULUS

    return pa.array(
        [str(reduce(update_checksum, blocks.as_py(), 0)) for blocks in files]
    )


def add_digests(
    manifest: DataFrame, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Add a ``digest`` column for comparing the contents of files of equal size.

    Small files use SHA-256. Large files use a modular checksum, which can be computed per block
    in parallel and is independent of block boundaries.
    """
    is_small = f"byte_count <= {max_whole_file_bytes}"
    digests = scan_files(
        manifest.filter(is_small), "binaryFile", "sha2(content, 256) AS digest"
    )
    large_files = manifest.filter(f"NOT {is_small}")
    if records := _union(
        *(_read_records(large_files, False, compressed) for compressed in (False, True))
    ):
        block_checksum_udf = F.arrow_udf(_block_checksums, "string")
        file_checksum_udf = F.arrow_udf(_file_checksums, "string")
        blocks = _build_blocks(records).withColumn(
            "remainder", block_checksum_udf("body")
        )
        agg_exprs = {
            "blocks": "sort_array(collect_list(struct(block, bytes, remainder)))"
        }
        files = aggregate(blocks, ["file_id"], agg_exprs)
        digests = _union(
            digests, files.withColumn("digest", file_checksum_udf("blocks"))
        )
    if digests is None:
        return append(manifest, {"digest": "string(NULL)"})
    return manifest.join(digests.select("file_id", "digest"), "file_id", "left")
