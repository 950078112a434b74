"""Store a corpus as compressed token ids in binary files ordered by ``doc_id``.

A directory contains one ``shard-*.bin`` per ``doc_id`` range and a Parquet table, ``index``, with
the location of every block. A shard is a sequence of independently readable blocks, each with the
following little-endian layout:

    4 bytes   "GSTK"
    uint32    CRC-32 of the rest of the block
    5 uint32  document count, token count, vocabulary size, metadata bytes, payload bytes
    uint32    CRC-32 of the token ids, each as a uint32
    metadata  three zlib-compressed int64 arrays: doc_id deltas, null flags, token counts
    payload   see ``range_coder``

Each task attempt writes its own file, and Spark commits the index. A lost executor therefore leaves
at most an orphan file that the index does not reference. A directory with no index is incomplete.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundshift.llm.arrays import to_list_array, sizes_to_offsets
from groundshift.llm.batches import slice_batches, sanitize_text
from groundshift.llm.range_coder import compress, decompress
from groundshift.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    BpeTokenizer,
    broadcast_tokenizer,
)
from groundshift.workspace import list_child_names, qualify_path, checkpoint_to_parquet

IDS_PER_BLOCK = 1 << 21

_MAGIC = b"GSTK"
_SEAL, _HEADER = "<4sI", "<6I"
_SEAL_BYTES = struct.calcsize(_SEAL)
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_INDEX_SCHEMA = (
    "shard long, file string, offset long, n_bytes long, start long, n_tokens long"
)


@dataclass(frozen=True)
class Block:
    """A block of whole documents: their ``doc_id``s, token counts and concatenated token ids."""

    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        deltas = np.diff(self.doc_ids.fill_null(0).to_numpy(), prepend=0)
        metadata = np.stack([deltas, np.asarray(self.doc_ids.is_null()), self.sizes])
        compressed_metadata = zlib.compress(metadata.astype("<i8").tobytes())
        vocab_size = int(self.ids.max(initial=0)) + 1
        payload = compress(self.ids, vocab_size)
        counts = (
            len(self.sizes),
            len(self.ids),
            vocab_size,
            len(compressed_metadata),
            len(payload),
        )
        body = (
            struct.pack(_HEADER, *counts, _checksum(self.ids))
            + compressed_metadata
            + payload
        )
        return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        """Deserialize a block, raising ``ValueError`` on a byte or token id checksum mismatch."""
        body = data[_SEAL_BYTES:]
        if data[:_SEAL_BYTES] != struct.pack(_SEAL, _MAGIC, zlib.crc32(body)):
            raise ValueError("A token block is damaged: its bytes fail their checksum")
        n_docs, n_ids, vocab_size, metadata_size, _, checksum = struct.unpack_from(
            _HEADER, body
        )
        metadata = zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + metadata_size])
        deltas, null_flags, sizes = np.frombuffer(metadata, "<i8").reshape(3, n_docs)
        ids = decompress(body[_HEADER_BYTES + metadata_size :], n_ids, vocab_size)
        if _checksum(ids) != checksum:
            raise ValueError("A token block is damaged: its ids fail their checksum")
        return cls(pa.array(np.cumsum(deltas), mask=null_flags > 0), sizes, ids)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BpeTokenizer,
    eos_id: int,
    block_ids: int,
) -> Iterator[Block]:
    """Tokenize whole documents into blocks, flushing each once it reaches ``block_ids`` tokens."""

    def build_block(buffered: list[pa.RecordBatch]) -> Block:
        doc_ids, tokens = pa.concat_batches(buffered).columns
        sizes = tokens.value_lengths().to_numpy()
        ids = np.insert(tokens.flatten().to_numpy(), np.cumsum(sizes), eos_id)
        return Block(doc_ids, sizes + 1, ids)

    buffered, capacity = [], block_ids
    for batch in slice_batches(batches, slice_bytes=ENCODING_SLICE_BYTES):
        remaining = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"])}
        )
        while len(remaining):
            ends = np.cumsum(remaining["ids"].value_lengths().to_numpy() + 1)
            n_docs = min(int(np.searchsorted(ends, capacity)) + 1, len(remaining))
            buffered.append(remaining[:n_docs])
            remaining = remaining[n_docs:]
            capacity = capacity - ends[n_docs - 1]
            if capacity <= 0:
                block, buffered, capacity = build_block(buffered), [], block_ids
                yield block
    if buffered:
        yield build_block(buffered)


def _write_shard(blocks: Iterator[Block], uri: str) -> pa.RecordBatch:
    """Write one task's blocks to a new shard file and return an index entry for each block."""
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
    entries = []
    start = 0
    file_system, directory = _resolve_filesystem(uri)
    file_system.create_dir(directory)
    with file_system.open_output_stream(f"{directory}/{name}") as file:
        for block in blocks:
            data = block.to_bytes()
            entry = {
                "shard": shard,
                "file": name,
                "offset": file.tell(),
                "n_bytes": len(data),
            }
            entries.append({**entry, "start": start, "n_tokens": len(block.ids)})
            file.write(data)
            start += len(block.ids)
    return pa.RecordBatch.from_pylist(entries)


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    ``directory`` must be new or empty, on a file system accessible to both Spark and PyArrow.

    A null or empty text is stored as just ``eos_id``. A very long text produces an oversized block.
    Null ``doc_id``s sort first. Rows with duplicate ``doc_id``s are all kept, ordered by text.
    Empty input reads back as an empty DataFrame. Other columns are ignored.
    """
    spark = docs.sparkSession
    if list_child_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    uri = qualify_path(spark, directory)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    # Fail fast, before shuffling the corpus, if PyArrow does not support the file system.
    _resolve_filesystem(uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            blocks = _encode_blocks(
                chain([first], batches), tokenizer.get(), eos_id, block_ids
            )
            yield _write_shard(blocks, uri)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    entries = checkpoint_to_parquet(
        ordered.withColumn("text", sanitize_text()).mapInArrow(
            write_partition, _BLOCK_INDEX_SCHEMA
        )
    )

    # The running total is computed over only one row per shard.
    shards = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_window = Window.partitionBy(F.col("total") > 0).orderBy("shard")
    shard_offsets = shards.withColumn(
        "before", F.sum("total").over(shard_window) - F.col("total")
    )
    index = entries.join(shard_offsets, "shard").withColumn(
        "start", F.col("start") + F.col("before")
    )
    index.select(entries.columns).write.parquet(f"{directory}/index")


def read_token_files(
    spark: SparkSession, directory: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids_crc32`` is the checksum of its
    ids as little-endian uint32. Every block is decoded and verified, and a corrupt block fails the
    job. If ``with_ids`` is false, the ``token_ids`` column is omitted.
    """
    uri = qualify_path(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                block = Block.from_bytes(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            offsets = sizes_to_offsets(block.sizes)
            columns = {
                "doc_id": block.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": block.sizes,
                "ids_crc32": [
                    _checksum(block.ids[a:b]) for a, b in pairwise(offsets.tolist())
                ],
            }
            if with_ids:
                columns["token_ids"] = to_list_array(block.ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = spark.read.parquet(f"{directory}/index").repartition(n_partitions, "start")
    return index.mapInArrow(
        read_partition, f"{schema}, token_ids array<int>" if with_ids else schema
    )
