"""BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively split at its midpoint, and the leaf chunks are encoded by separate tasks.
Adjacent halves are then merged bottom-up by re-encoding a window around the split point. The window
doubles until it matches each half on a run of tokens, in both ids and positions. A token sequence
is the BPE encoding of its text if and only if each adjacent pair is, so splicing within the
matching runs yields the encoding of the full text.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.llm.arrays import to_struct_array
from groundshift.llm.batches import (
    WorkerSingleton,
    expand_struct,
    temp_column_name,
    compute_slices,
    slice_batches,
    sanitize_text,
)
from groundshift.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    TOKEN_IDS_TYPE,
    BpeTokenizer,
    broadcast_tokenizer,
)
from groundshift.session import get_shuffle_partitions
from groundshift.workspace import checkpoint_to_parquet

LEAF_CHARS = 32_768

# Initial overlap on each side of the split point, much longer than the longest special token.
_INITIAL_OVERLAP_CHARS = 128
_MIN_MATCHING_TOKENS = 8


@dataclass(frozen=True)
class _EncodedSpan:
    """The encoding of ``text[start:end]``, with token positions relative to the full text."""

    start: int
    end: int
    ids: np.ndarray
    positions: np.ndarray


def _find_normalization_boundary(text: str, position: int) -> int:
    """Find the nearest Unicode normalization boundary at or before ``position``."""
    position = min(max(position, 0), len(text))
    while 0 < position < len(text) and (
        unicodedata.category(text[position]).startswith("M")
        or "\u1160" <= text[position] <= "\u11ff"
    ):
        position -= 1
    return position


def _find_leaf_starts(text: str, start: int, end: int, leaf_chars: int) -> list[int]:
    """Recursively bisect ``text[start:end]`` and return the start offset of each leaf."""
    middle = _find_normalization_boundary(text, (start + end) // 2)
    if end - start <= leaf_chars or middle <= start:
        return [start]
    return _find_leaf_starts(text, start, middle, leaf_chars) + _find_leaf_starts(
        text, middle, end, leaf_chars
    )


def _find_token_alignment(
    first: _EncodedSpan, second: _EncodedSpan, position: int
) -> tuple[int, int] | None:
    """Return each span's token index at ``position`` if the next tokens match, else ``None``."""
    i, j = (int(np.searchsorted(span.positions, position)) for span in (first, second))
    first_slice = slice(i, i + _MIN_MATCHING_TOKENS)
    second_slice = slice(j, j + _MIN_MATCHING_TOKENS)
    is_match = (
        first_slice.stop <= len(first.ids)
        and np.array_equal(first.ids[first_slice], second.ids[second_slice])
        and np.array_equal(first.positions[first_slice], second.positions[second_slice])
    )
    return (i, j) if is_match else None


def _merge_encodings(
    tokenizer: BpeTokenizer, text: str, left: _EncodedSpan, right: _EncodedSpan
) -> _EncodedSpan:
    split_point = left.end
    overlap = _INITIAL_OVERLAP_CHARS
    left_match = None
    right_match = None
    while not (left_match and right_match):
        start = max(
            left.start, _find_normalization_boundary(text, split_point - overlap)
        )
        end = min(right.end, _find_normalization_boundary(text, split_point + overlap))
        ids, positions = tokenizer.encode_placed(text[start:end])
        window = _EncodedSpan(start, end, ids, positions + start)
        left_match = (0, 0)
        right_match = (len(window.ids), len(right.ids))
        if start > left.start:
            left_match = _find_token_alignment(left, window, (start + split_point) // 2)
        if end < right.end:
            right_match = _find_token_alignment(window, right, (split_point + end) // 2)
        overlap *= 2
    parts = (
        (left, slice(left_match[0])),
        (window, slice(left_match[1], right_match[0])),
        (right, slice(right_match[1], None)),
    )
    return _EncodedSpan(
        left.start,
        right.end,
        np.concatenate([span.ids[token_slice] for span, token_slice in parts]),
        np.concatenate([span.positions[token_slice] for span, token_slice in parts]),
    )


def _concatenate(
    tokenizer: BpeTokenizer, text: str, leaves: list[_EncodedSpan]
) -> _EncodedSpan:
    if len(leaves) == 1:
        return leaves[0]
    halves = leaves[: len(leaves) // 2], leaves[len(leaves) // 2 :]
    return _merge_encodings(
        tokenizer, text, *(_concatenate(tokenizer, text, half) for half in halves)
    )


def _encode_leaves(
    texts_df: DataFrame, tokenizer: WorkerSingleton[BpeTokenizer], leaf_chars: int
) -> DataFrame:
    """Split each ``text`` into leaves, repartition by ``digest`` and offset, and encode them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            leaves = [
                {"digest": digest, "start": start, "text": text[start:end]}
                for digest, text in zip(
                    batch["digest"].to_pylist(), batch["text"].to_pylist()
                )
                for start, end in pairwise(
                    [*_find_leaf_starts(text, 0, len(text), leaf_chars), len(text)]
                )
            ]
            yield pa.RecordBatch.from_pylist(leaves)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, positions = zip(
                *map(tokenizer.get().encode_placed, batch["text"].to_pylist())
            )
            with_ids = batch.append_column("ids", pa.array(ids, TOKEN_IDS_TYPE))
            yield with_ids.append_column(
                "positions", pa.array(positions, TOKEN_IDS_TYPE)
            )

    leaf_schema = "digest string, start long, text string"
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    leaves_df = texts_df.mapInArrow(split, leaf_schema).repartition(
        num_partitions, "digest", "start"
    )
    return leaves_df.mapInArrow(
        encode, f"{leaf_schema}, ids array<int>, positions array<int>"
    )


def _concatenate_leaves(tokenizer: BpeTokenizer, leaves: pa.Table) -> np.ndarray:
    leaves = leaves.sort_by("start")
    starts = leaves["start"].to_pylist()
    texts = leaves["text"].to_pylist()
    spans = [
        _EncodedSpan(
            start,
            start + len(text),
            ids.values.to_numpy(),
            positions.values.to_numpy() + start,
        )
        for start, text, ids, positions in zip(
            starts, texts, leaves["ids"], leaves["positions"]
        )
    ]
    return _concatenate(tokenizer, "".join(texts), spans).ids


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``. If ``decode`` is set, also add ``decoded``.

    Texts of up to ``leaf_chars`` characters are encoded as a single leaf without a shuffle. Longer
    texts are shuffled and deduplicated before encoding. The result is independent of ``leaf_chars``.

    Null or empty text produces no tokens. All rows, including duplicates, are preserved along with
    their other columns; existing columns with the output names are replaced. Empty input produces
    empty output.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    result_type = (
        f"struct<token_ids: array<int>{', decoded: string' if decode else ''}>"
    )

    def build_result(ids: pa.ListArray) -> pa.StructArray:
        decoded = {"decoded": tokenizer.get().decode(ids)} if decode else {}
        return to_struct_array(token_ids=ids, **decoded)

    @F.arrow_udf(result_type)
    def encode_leaf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in compute_slices(texts, ENCODING_SLICE_BYTES):
                yield build_result(tokenizer.get().encode(texts[row_slice]))

    digest_col = temp_column_name()
    result_col = temp_column_name()

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        ids = pa.array([_concatenate_leaves(tokenizer.get(), leaves)], TOKEN_IDS_TYPE)
        return pa.table(
            {digest_col: leaves["digest"][:1], result_col: build_result(ids)}
        )

    text = sanitize_text()
    is_long = (F.octet_length("text") > leaf_chars) & (F.length(text) > leaf_chars)
    long_docs_df = checkpoint_to_parquet(
        docs_df.filter(is_long).withColumn(digest_col, F.sha2(text, 256))
    )
    unique_texts_df = long_docs_df.groupBy(F.col(digest_col).alias("digest")).agg(
        F.first(text).alias("text")
    )
    long_encoded_df = (
        _encode_leaves(unique_texts_df, tokenizer, leaf_chars)
        .groupBy("digest")
        .applyInArrow(merge_leaves, f"{digest_col} string, {result_col} {result_type}")
    )
    short_encoded_df = docs_df.filter(~is_long).withColumn(
        result_col, encode_leaf(text)
    )
    encoded_df = short_encoded_df.union(
        long_docs_df.join(long_encoded_df, digest_col).drop(digest_col)
    )
    return expand_struct(encoded_df, F.col(result_col)).drop(result_col)


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``, including special tokens.

    A null or empty list decodes to an empty string. Null, negative and unknown ids are skipped.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.get().decode(ids)

    ids = F.expr("filter(coalesce(token_ids, array()), id -> id >= 0)")
    return encoded_df.withColumn("decoded", decode(ids))
