"""Substring deduplication: remove passages that already occur earlier in the corpus.

1. Prune most word windows as unique without shuffling them. A window's seed (minimizer) is its
   n-gram with the lowest hash, which adjacent windows usually share. Identical windows have the
   same seed, so a window whose seed is selected at only one position in the corpus cannot repeat.
2. Merge the remaining windows into candidate passages. Each distinct passage is a walk through a
   de Bruijn graph, whose repeated paths are compacted by ``de_bruijn``.
3. Map passages and paths back to their document positions and compare them by content. The first
   occurrence is the source, and later occurrences are verified duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundshift.functions.sql import aggregate, append
from groundshift.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sum,
)
from groundshift.llm.batches import (
    expand_struct,
    temp_column_name,
    compute_slices,
    slice_batches,
    sanitize_text,
)
from groundshift.llm.de_bruijn import (
    FINGERPRINT_BITS,
    sha256_digest,
    find_repeated_paths,
)
from groundshift.llm.words import hash_ngrams, hash_words, split_on_whitespace
from groundshift.operators.skew import join_salted
from groundshift.workspace import Scratch, checkpoint_to_parquet

WINDOW_WORDS = 20

# Shorter seeds are shared by more windows, but are more likely to repeat by chance.
SEED_WORDS = 7


def _document_key() -> Column:
    """Return a key that identifies and orders documents, even with null or duplicate ids."""
    checksum = F.crc32(sanitize_text()).alias("checksum")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), checksum)


def _window_counts(bounds: np.ndarray, window: int) -> np.ndarray:
    return np.maximum(np.diff(bounds) - window + 1, 0)


def _span_coverage_mask(
    spans: pa.ListArray, bounds: np.ndarray, size_field: str
) -> np.ndarray:
    """Return a mask of the words covered by any span in their text."""
    flat_spans = spans.flatten()
    starts = np.repeat(bounds[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts = starts + flat_spans.field("start").to_numpy()
    edges = starts, starts + flat_spans.field(size_field).to_numpy()
    start_counts, end_counts = (
        np.bincount(edge, minlength=bounds[-1] + 1) for edge in edges
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _extract_seeds(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share the same ``seed`` position."""
    seed_words = min(SEED_WORDS, window)
    for batch in slice_batches(batches):
        tokenized = split_on_whitespace(batch["text"])
        counts = _window_counts(tokenized.bounds, window)
        if not counts.any():
            continue
        starts = concat_ranges(tokenized.bounds[:-1], counts)
        hashes = hash_ngrams(hash_words(tokenized.words), seed_words)
        seed_positions = (
            starts
            + sliding_window_view(hashes, window - seed_words + 1).argmin(axis=1)[
                starts
            ]
        )
        run_starts = np.flatnonzero(run_start_mask(seed_positions))
        doc_indices = parent_indices(counts)[run_starts]
        doc_id, checksum = batch["doc"].take(doc_indices).flatten()
        yield pa.record_batch(
            {
                "seed": hashes[seed_positions[run_starts]].view(np.int64),
                "doc_id": doc_id,
                "checksum": checksum,
                "start": (starts[run_starts] - tokenized.bounds[doc_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
            }
        )


def _find_unique_window_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``unique`` window ranges per ``doc``: those whose seed is selected only once.

    The position of such a seed is carried through the count aggregation. This avoids a join on
    seeds, and map-side aggregation reduces a frequent seed to one row per task.
    """
    seeds = texts.mapInArrow(
        partial(_extract_seeds, window),
        "seed bigint, doc_id bigint, checksum bigint, start int, windows int",
    )
    seed_aggs = {"uses": "count(*)"} | {
        name: f"min({name})" for name in seeds.columns[1:]
    }
    unique_seeds = aggregate(seeds, ["seed"], seed_aggs).filter("uses = 1")
    key_cols = ["doc_id", "checksum"]
    range_aggs = {"unique": "collect_list(struct(start, windows))"}
    ranges = aggregate(unique_seeds.repartition(*key_cols), key_cols, range_aggs)
    return ranges.select(F.struct(*key_cols).alias("doc"), "unique")


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the maximal word spans in which no window is known to be unique."""
    for batch in slice_batches(batches):
        tokenized = split_on_whitespace(batch["text"])
        counts = _window_counts(tokenized.bounds, window)
        starts = concat_ranges(tokenized.bounds[:-1], counts)
        is_candidate = ~_span_coverage_mask(
            batch["unique"], tokenized.bounds, "windows"
        )[starts]
        starts = starts[is_candidate]
        doc_indices = parent_indices(counts)[is_candidate]
        run_starts = np.flatnonzero(
            run_start_mask(starts - np.arange(len(starts)))
            | run_start_mask(doc_indices)
        )
        sizes = np.diff(run_starts, append=len(starts)) + window - 1
        words = to_list_array(
            tokenized.words.take(concat_ranges(starts[run_starts], sizes)),
            sizes_to_offsets(sizes),
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices[run_starts]),
                "start": (
                    starts[run_starts] - tokenized.bounds[doc_indices[run_starts]]
                ).astype(np.int32),
                "n_words": sizes.astype(np.int32),
                "text": pc.binary_join(words, " "),
            }
        )


def _find_candidate_passages(
    docs: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    texts = docs.select(_document_key().alias("doc"), sanitize_text().alias("text"))
    joined = texts.join(
        scratch.store(_find_unique_window_ranges(texts, window)), "doc", "left"
    )
    passages = joined.mapInArrow(
        partial(_extract_passages, window),
        "doc struct<doc_id: bigint, checksum: bigint>, start int, n_words int, text string",
    )
    return scratch.store(append(passages, {"digest": sha256_digest("text")}))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the first copy of each passage, which preserves every window's first occurrence."""
    earliest = aggregate(
        passages, ["digest"], {"first": "min(struct(doc, start, text))"}
    )
    return earliest.select(F.monotonically_increasing_id().alias("walk"), "first.*")


def _find_duplicate_spans(spans: DataFrame, scratch: Scratch) -> DataFrame:
    """Return spans that duplicate an earlier span, with the position of the first occurrence."""
    aggs = {"rows": "count(*)", "source": "min(struct(doc, start))"}
    sources = scratch.store(aggregate(spans, ["digest"], aggs).filter("rows > 1"))
    duplicates = join_salted(spans, sources, "digest", sources).filter(
        "struct(doc, start) > source"
    )
    return duplicates.selectExpr(
        "doc",
        "start",
        "n_words",
        "source.doc.doc_id AS source_id",
        "source.start AS source_start",
    )


def _find_repeats_by_document(
    docs: DataFrame, window: int, fingerprint_bits: int
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        passages = _find_candidate_passages(docs, window, scratch)
        walks = scratch.store(_deduplicate_passages(passages))
        paths = find_repeated_paths(walks, window, scratch, fingerprint_bits)
        spans = paths.selectExpr(
            "doc", "start + position AS start", "n_words", "digest"
        )
        duplicates = _find_duplicate_spans(
            spans.unionByName(passages.drop("text")), scratch
        )
        repeats_expr = (
            "sort_array(collect_set(struct(start, n_words, source_id, source_start)))"
        )
        return checkpoint_to_parquet(
            aggregate(duplicates.repartition("doc"), ["doc"], {"repeats": repeats_expr})
        )


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    """Remove the words covered by ``repeats`` from each text, along with their trailing whitespace."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    content = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = sizes_to_offsets(np.array([len(text) for text in encoded]))
    is_space = (content == ord(" ")) | ((content >= ord("\t")) & (content <= ord("\r")))
    after_boundary = np.append(True, is_space)
    after_boundary[text_offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~is_space)
    bounds = np.searchsorted(starts, text_offsets)

    is_removed = _span_coverage_mask(repeats, bounds, "n_words")
    text_ends = np.repeat(text_offsets[1:], np.diff(bounds))
    removed_bytes = (
        np.minimum(np.append(starts[1:], len(content)), text_ends) - starts
    ) * is_removed
    new_offsets = (text_offsets - sizes_to_offsets(removed_bytes)[bounds]).astype(
        np.int32
    )
    buffers = map(
        pa.py_buffer,
        (new_offsets, np.delete(content, concat_ranges(starts, removed_bytes))),
    )
    return to_struct_array(
        text=pa.StringArray.from_buffers(len(texts), *buffers),
        n_words=np.diff(bounds),
        n_removed=segment_sum(is_removed.astype(np.int64), bounds),
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        for chunk in compute_slices(texts):
            yield _remove_spans(texts[chunk], repeats[chunk])


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that also starts earlier in ``docs``.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means a lower ``doc_id`` or
    a lower position in the same document, evaluated on the original input. The remaining text keeps
    its formatting. Adds ``n_words``, ``n_removed`` and ``repeats``. Repeats may overlap; each has a
    0-based word offset ``start``, a length ``n_words``, and the ``source_id`` and ``source_start``
    of the earlier occurrence. Lowering ``fingerprint_bits`` increases runtime but stays exact.

    All rows and other columns are preserved, except that existing columns with the output names are
    replaced. Null text is treated as empty, long texts are never truncated, and texts shorter than
    one window are unchanged. Rows with the same id and text count as one document and get the same
    result. Different texts with the same id are ordered by CRC-32, and null ids sort first. Empty
    input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    key_col = temp_column_name()
    repeats_col = temp_column_name()
    doc_repeats = _find_repeats_by_document(docs, window, fingerprint_bits).toDF(
        key_col, repeats_col
    )
    joined = docs.withColumn(key_col, _document_key()).join(
        doc_repeats, key_col, "left"
    )
    joined = joined.withColumn("repeats", F.coalesce(repeats_col, F.array())).drop(
        key_col, repeats_col
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batches, "text string, n_words bigint, n_removed bigint"
    )
    return expand_struct(joined, remove_spans_udf(sanitize_text(), "repeats"))
