"""Mine hard negatives: rows with another label that score nearly as high as an anchor's positives.

All rows are quantized once with ``bit_codes`` and materialized. Anchors are broadcast in blocks of
bounded size, so the materialized rows are scanned but never reshuffled. Each task keeps a running
top-k per anchor and computes a pair's exact integer score only if its score bounds allow it to
enter the top-k. Anchors are split into blocks in label order, so each block's search for positives
can skip most labels.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.numbers import is_finite
from groundshift.functions.sql import aggregate
from groundshift.llm.arrays import to_list_array, parent_indices, concat_ranges
from groundshift.llm.bit_codes import BinaryQuantizer, Codes
from groundshift.operators.ordering import number_rows
from groundshift.workspace import Scratch, new_folder

log = logging.getLogger(__name__)

# Maximum total size of the vectors in one anchor block.
BLOCK_BYTES = 8 << 20

# Pairs are filtered in tiles that fit the CPU cache. Each task starts with smaller tiles, because
# nothing can be pruned until some rows have been scored.
_TILE_ANCHORS = 32
_TILE_ROWS = 2048
_FIRST_TILE_ROWS = 64
_SCORING_BATCH_SIZE = 4096

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max

_RESULT_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
    "negative_score bigint"
)


@dataclass(frozen=True)
class MiningRules:
    """Mining parameters, including ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_share`` and ``max_share`` of its positive's score: lower
    scores give little training signal, and higher ones are likely mislabelled. Vector components
    are multiplied by ``scale`` and floored. Increasing ``code_layers`` prunes more pairs before
    exact scoring without changing the result.
    """

    positives: int = 5
    negatives: int = 3
    min_share: Fraction = Fraction(50, 100)
    max_share: Fraction = Fraction(95, 100)
    scale: int = 256
    code_layers: int = 4


DEFAULT_RULES = MiningRules()


@dataclass(frozen=True)
class _SearchBlock:
    """A block of anchors sorted by label, with the score ranges (bands) to search for each.

    ``bands`` is sorted by ``owner``, an index into ``anchors``. ``low`` and ``high`` are inclusive
    score bounds, and any other columns are passed through to the results.
    """

    coder: BinaryQuantizer
    anchors: pa.Table
    bands: pa.Table
    same_label: bool
    count: int


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * math.prod(matrix.shape[1:])
    )


def _add_codes(
    quantizer: BinaryQuantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = quantizer.encode(
            _to_padded_matrix(batch["vector"], quantizer.dimensions)
        )
        batch = batch.append_column(
            "bits", _matrix_to_list_array(codes.bits.view(np.int64))
        )
        batch = batch.append_column(
            "alignments", _matrix_to_list_array(codes.alignments)
        )
        yield batch.append_column("residual", pa.array(codes.residual))


def _read_codes(quantizer: BinaryQuantizer, rows: pa.RecordBatch) -> Codes:
    bits = (
        rows["bits"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(rows), quantizer.layers, -1)
    )
    return Codes(
        bits,
        _to_padded_matrix(rows["alignments"], quantizer.layers),
        rows["residual"].to_numpy(),
    )


class _TopKCandidates:
    """Tracks the running top-k rows for each score band within one task."""

    def __init__(self, search: _SearchBlock):
        self._search, self._coder = search, search.coder
        self._ids, self._labels = (
            search.anchors[c].to_numpy() for c in ("vec_id", "label")
        )
        self._vectors = _to_padded_matrix(
            search.anchors["vector"], self._coder.dimensions
        )
        self._probes = self._coder.probe(self._vectors)
        self._owners, self._high = (
            search.bands[c].to_numpy() for c in ("owner", "high")
        )
        self._first_band = np.searchsorted(self._owners, np.arange(len(self._ids) + 1))
        self._floor = search.bands["low"].to_numpy().copy()
        self._best = np.zeros((3, 0), np.int64)
        self.pairs_met = self.pairs_scored = 0

    def offer(self, rows: pa.RecordBatch) -> None:
        """Update each band's top-k with a batch of indexed rows."""
        ids = rows["vec_id"].to_numpy()
        vectors = _to_padded_matrix(rows["vector"], self._coder.dimensions)
        entries = [self._best]
        for anchor, row in self._survivors(rows):
            self.pairs_scored += len(row)
            scores = np.einsum("ij,ij->i", self._vectors[anchor], vectors[row])
            counts = self._first_band[anchor + 1] - self._first_band[anchor]
            band = concat_ranges(self._first_band[anchor], counts)
            pair = parent_indices(counts)
            in_band = (scores[pair] >= self._floor[band]) & (
                scores[pair] <= self._high[band]
            )
            entries.append(
                self._keep_best(
                    np.stack([band, scores[pair], ids[row][pair]])[:, in_band]
                )
            )
        self._best = self._keep_best(np.hstack(entries))

    def _survivors(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (anchor, row) indices not pruned by their score bounds."""
        min_score = np.full(len(self._ids), _HIGHEST)
        max_score = np.full(len(self._ids), _LOWEST)
        np.minimum.at(min_score, self._owners, self._floor)
        np.maximum.at(max_score, self._owners, self._high)
        ids, labels = (rows[name].to_numpy() for name in ("vec_id", "label"))
        codes = _read_codes(self._coder, rows)
        for tile_start in range(0, len(self._ids), _TILE_ANCHORS):
            tile = slice(tile_start, tile_start + _TILE_ANCHORS)
            eligible = (self._labels[tile, None] == labels) == self._search.same_label
            eligible &= self._ids[tile, None] != ids
            self.pairs_met += int(np.count_nonzero(eligible))
            candidates = np.flatnonzero(eligible.any(axis=0))
            lower, upper = self._coder.intervals(
                self._probes.take(tile), codes.take(candidates)
            )
            overlaps = (upper >= min_score[tile, None]) & (
                lower <= max_score[tile, None]
            )
            anchor_idx, candidate_idx = np.nonzero(overlaps & eligible[:, candidates])
            for start in range(0, len(anchor_idx), _SCORING_BATCH_SIZE):
                batch = slice(start, start + _SCORING_BATCH_SIZE)
                yield tile_start + anchor_idx[batch], candidates[candidate_idx[batch]]

    def _keep_best(self, entries: np.ndarray) -> np.ndarray:
        """Return the top-k (band, score, id) columns per band, raising full bands' score floors."""
        band, score, _ = entries = entries[
            :, np.lexsort((entries[2], -entries[1], entries[0]))
        ]
        rank = np.arange(len(band)) - np.searchsorted(band, band) + 1
        is_kth = rank == self._search.count
        self._floor[band[is_kth]] = np.maximum(self._floor[band[is_kth]], score[is_kth])
        return entries[:, rank <= self._search.count]

    def found(self) -> pa.Table:
        """Return the current top-k rows, each with its band's columns."""
        band, score, vec_id = self._best
        result = self._search.bands.take(band).append_column("band", pa.array(band))
        return result.append_column("score", pa.array(score)).append_column(
            "id", pa.array(vec_id)
        )


class _QuantizedIndex:
    """Materialized, quantized rows, with accumulators that track pruning effectiveness."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._context = rows.sparkSession.sparkContext
        self.rows_read, self.pairs_met, self.pairs_scored = map(
            self._context.accumulator, [0] * 3
        )

    def _candidates(self, search: _SearchBlock) -> DataFrame:
        if not search.same_label:
            return self._rows
        labels = search.anchors["label"]
        return self._rows.filter(
            F.col("label").between(labels[0].as_py(), labels[-1].as_py())
        )

    @contextmanager
    def best_rows(self, search: _SearchBlock) -> Iterator[DataFrame]:
        """Yield a DataFrame with the ``id``, ``score`` and ``rank`` of the top-k rows per band.

        Evaluate it inside the ``with`` block, because the anchor broadcast is destroyed on exit.
        """
        search_bc = self._context.broadcast(search)
        rows_read = self.rows_read
        pairs_seen = self.pairs_met
        pairs_scored = self.pairs_scored

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKCandidates(search_bc.value)
            tile_size = _FIRST_TILE_ROWS
            for batch in batches:
                rows_read.add(len(batch))
                while len(batch):
                    top_k.offer(batch[:tile_size])
                    batch = batch[tile_size:]
                    tile_size = min(2 * tile_size, _TILE_ROWS)
            pairs_seen.add(top_k.pairs_met)
            pairs_scored.add(top_k.pairs_scored)
            yield from top_k.found().combine_chunks().to_batches()

        columns = [*search.bands.column_names, "band", "score", "id"]
        schema = ", ".join(f"{name} bigint" for name in columns)
        partition_top_k = self._candidates(search).mapInArrow(scan_partition, schema)
        rank = F.row_number().over(
            Window.partitionBy("band").orderBy(F.desc("score"), "id")
        )
        try:
            yield partition_top_k.withColumn("rank", rank).filter(
                F.col("rank") <= search.count
            )
        finally:
            search_bc.destroy()


def _negative_bands(positives: pa.Table, rules: MiningRules) -> pa.Table:
    """Compute the integer score range for each positive's negatives, dropping empty ranges."""
    scores = positives["score"].to_pylist()
    low = [
        min(max(math.ceil(score * rules.min_share), _LOWEST), _HIGHEST)
        for score in scores
    ]
    high = [
        min(max(math.floor(score * rules.max_share), _LOWEST), _HIGHEST)
        for score in scores
    ]
    low = np.array(low, np.int64)
    high = np.array(high, np.int64)
    renames = {"id": "positive_id", "score": "positive_score"}
    bands = positives.select(["owner", "anchor_id", *renames]).rename_columns(renames)
    bands = bands.append_column("low", pa.array(low)).append_column(
        "high", pa.array(high)
    )
    return bands.filter(low <= high).sort_by("owner")


def _mine_block(
    index: _QuantizedIndex,
    quantizer: BinaryQuantizer,
    anchors: pa.Table,
    rules: MiningRules,
    path: str,
) -> None:
    anchors = anchors.sort_by("label")
    unbounded = {
        "owner": np.arange(len(anchors)),
        "anchor_id": anchors["vec_id"],
        "low": np.full(len(anchors), _LOWEST),
        "high": np.full(len(anchors), _HIGHEST),
    }
    make_search = partial(_SearchBlock, quantizer, anchors)
    with index.best_rows(
        make_search(pa.table(unbounded), True, rules.positives)
    ) as positives:
        bands = _negative_bands(positives.toArrow(), rules)
    with index.best_rows(make_search(bands, False, rules.negatives)) as negatives:
        renames = {"id": "negative_id", "score": "negative_score"}
        negatives.withColumnsRenamed(renames).write.parquet(path)


def _to_integer_vectors(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, scale and floor each embedding into ``vector``, and deduplicate by id."""
    typed = embeddings.select(
        *(F.col(name).cast("long") for name in ("vec_id", "label")),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid = typed.dropna().filter(f"forall(embedding, x -> {is_finite('x')})")
    vector = f"transform(embedding, x -> floor({scale} * x)) AS vector"
    agg_exprs = {
        "row": f"min(struct(label, {vector}))",
        "is_anchor": "bool_or(is_anchor)",
    }
    return aggregate(valid, ["vec_id"], agg_exprs).select(
        "vec_id", "is_anchor", "row.*"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rules: MiningRules = DEFAULT_RULES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine exact training triplets from rows of ``vec_id``, ``label`` and ``embedding``.

    Rows are ranked by descending integer inner product with the anchor, with ties broken by lowest
    id. An anchor's positives are the top rows with the same label, excluding itself. For each
    positive, the top rows with a different label in the score range set by ``rules`` are returned
    with a 1-based ``rank``. A positive that scores below 0 has no negatives.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest (label, vector). Shorter vectors are zero-padded. Other
    columns are ignored, and empty input yields no rows. Raises ``ValueError`` if a vector's norm is
    large enough that a score could overflow 64 bits.
    """
    spark = embeddings.sparkSession
    out_dir = new_folder(embeddings.sparkSession, "hard-negatives")
    with Scratch(spark) as scratch:
        rows = scratch.store(_to_integer_vectors(embeddings, is_anchor, rules.scale))
        anchor_count, dimensions, max_squared_norm = rows.selectExpr(
            "count_if(is_anchor)",
            "max(size(vector))",
            "max(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))",
        ).first()
        if not anchor_count:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        if max_squared_norm >= 2**62:
            raise ValueError(
                f"Scores would not fit 64 bits; choose a scale below {rules.scale}"
            )

        quantizer = BinaryQuantizer(dimensions, rules.code_layers)
        n_partitions = max(
            rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        vectors = rows.drop("is_anchor").repartition(n_partitions, "vec_id")
        codes_ddl = "bits array<bigint>, alignments array<double>, residual double"
        encoded = vectors.mapInArrow(
            partial(_add_codes, quantizer), f"{vectors.schema.toDDL()}, {codes_ddl}"
        )
        index = _QuantizedIndex(scratch.store(encoded))

        anchors = scratch.store(
            number_rows(rows.filter("is_anchor"), "turn", ["label", "vec_id"])
        )
        block_size = max(block_bytes // (8 * quantizer.width), 1)
        for start in range(0, anchor_count, block_size):
            block = anchors.filter(
                F.col("turn").between(start, start + block_size - 1)
            ).toArrow()
            _mine_block(index, quantizer, block, rules, f"{out_dir}/{start}")
    log.info("Searched %d rows for %d anchors", index.rows_read.value, anchor_count)
    log.info("Scored %d of %d pairs", index.pairs_scored.value, index.pairs_met.value)
    return spark.read.schema(_RESULT_SCHEMA).parquet(out_dir, recursiveFileLookup=True)
