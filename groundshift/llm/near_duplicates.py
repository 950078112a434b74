"""Near-duplicate detection using HyperMinHash LSH, verified by exact Jaccard similarity.

Candidate pairs are never materialized, since their number is quadratic in group size. Instead:

1. Documents with identical shingle sets collapse into one node. Nodes that share too few LSH
   buckets with other nodes need no further comparison.
2. The remaining nodes are partitioned into size-bounded blocks, keyed by the minimum node in their
   buckets. Each task verifies the candidates in one block and emits only edges that merge groups.
3. A bucket is open (unresolved) if it spans multiple groups and blocks. One representative of each
   group probes the bucket's largest group, which merges large duplicate clusters at linear cost.
4. Nodes still outside a bucket's largest group probe all of that bucket's blocks. After that,
   every candidate pair has been checked or is transitively connected.

Probes shuffle only the stored sketches. Texts are joined in only if an estimate suggests a match.

In intermediate DataFrames, ``pack`` is the block ID, ``shift`` is the comparison batch within a
block, and ``visits`` is true for probe rows and false for the block's own members.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.sql import quote_identifier
from groundshift.llm.arrays import sizes_to_offsets, concat_ranges, segment_sum
from groundshift.llm.batches import (
    WorkerSingleton,
    temp_column_name,
    slice_batches,
    sanitize_text,
)
from groundshift.llm.hyperminhash import (
    Banding,
    ShingleSets,
    Sketcher,
    hash_shingles,
    dictionary_encode_shingles,
)
from groundshift.operators.components import connected_components, relabel
from groundshift.session import get_shuffle_partitions
from groundshift.workspace import checkpoint_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target text size per block. Each document adds 4 KB of overhead, so at most 512 fit.
BLOCK_BYTES = 1 << 21
_DOCUMENT_BYTES = 1 << 12

_BLOCKS_PER_LIST = 1024


def _count_shared_shingles(
    sets: ShingleSets, row: int, candidates: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    """Count the shingles that text ``row`` shares with each of ``candidates``.

    ``marks`` is a reusable scratch mask and must be all false on entry.
    """
    sizes = sets.bounds[candidates + 1] - sets.bounds[candidates]
    marks[sets.of(row)] = True
    overlap = segment_sum(
        marks[sets.values[concat_ranges(sets.bounds[candidates], sizes)]],
        sizes_to_offsets(sizes),
    )
    marks[sets.of(row)] = False
    return overlap


@dataclass(frozen=True)
class _CandidateVerifier:
    """Executor-side logic for sketching texts and verifying the candidates in a block."""

    shingle_words: int
    banding: Banding
    sketcher: WorkerSingleton[Sketcher]

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hash_shingles(batch["text"], self.shingle_words)
            digests = (
                hashlib.blake2b(sets.of(n), digest_size=16) for n in range(len(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(sets.bounds),
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "digest": [digest.digest() for digest in digests],
                    "registers": [row.tobytes() for row in self.sketcher.get()(sets)],
                }
            )

    def _promising(
        self, block: pa.Table, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the rows of other ``groups`` that pass the band and estimate filters.

        Probe rows must come last and are paired with the block's members. If there are no probes,
        the members are paired with each other.
        """
        n_members = len(block) - np.count_nonzero(block["visits"])
        register_bytes = b"".join(block["registers"].to_pylist())
        registers = np.frombuffer(register_bytes, np.uint16).reshape(len(block), -1)
        bands = self.banding.band_hashes(registers)
        for row in range(n_members if n_members < len(block) else 1, len(block)):
            matches = np.flatnonzero(groups[: min(row, n_members)] != groups[row])
            matches = matches[
                (bands[matches] == bands[row]).sum(axis=1) >= self.banding.min_shared
            ]
            if len(matches):
                matches = matches[
                    self.banding.worth_verifying(registers[row], registers[matches])
                ]
            if len(matches):
                yield row, matches

    def shortlist(self, block: pa.Table) -> pa.Table:
        """Filter a comparison batch to the rows whose sketches indicate a possible match."""
        block, is_candidate = block.sort_by("visits"), np.zeros(len(block), bool)
        for row, candidates in self._promising(block, block["group"].to_numpy()):
            is_candidate[row] = is_candidate[candidates] = True
        return block.filter(is_candidate)

    def links(self, block: pa.Table) -> Iterator[tuple[int, int]]:
        """Yield verified edges between groups, skipping groups that are already connected."""
        block = block.sort_by([("visits", "ascending"), ("node", "ascending")])
        texts = block["text"].combine_chunks()
        groups = block["group"].to_numpy().copy()
        sets = dictionary_encode_shingles(texts, self.shingle_words)
        sizes = np.diff(sets.bounds)
        marks = np.zeros(sets.values.max(initial=0) + 1, bool)
        numer, denom = (
            Fraction(self.banding.threshold).limit_denominator().as_integer_ratio()
        )

        for row, candidates in self._promising(block, groups):
            if not sizes[row]:
                continue
            overlap = _count_shared_shingles(sets, row, candidates, marks)
            is_similar = denom * overlap >= numer * (
                sizes[row] + sizes[candidates] - overlap
            )
            for group in set(groups[candidates[is_similar]].tolist()):
                yield groups[row], group
                groups[groups == group] = groups[row]


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(count_col)), F.col(count_col))


def _candidates(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return nodes with enough shared ``buckets``, and the minimum node in those as ``anchor``."""
    width = 2 * banding.rows
    bands = (
        F.substring("registers", band * width + 1, width)
        for band in range(banding.bands)
    )
    buckets = F.array(
        *(F.xxhash64(F.lit(band), value) for band, value in enumerate(bands))
    )
    node_buckets = nodes.select("node", "weight", F.explode(buckets).alias("bucket"))
    shared_buckets = checkpoint_to_parquet(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.max("node").alias("highest"))
        .filter("anchor < highest")
        .drop("highest")
    )
    return (
        node_buckets.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.min("anchor").alias("anchor"),
            F.max("weight").alias("weight"),
        )
        .filter(F.size("buckets") >= banding.min_shared)
    )


def _compute_partition_counts(
    rows: DataFrame, key: str, count_col: str, pack_bytes: int
) -> DataFrame:
    """Compute the number of block-sized partitions needed per ``key``, as ``count_col``."""
    return checkpoint_to_parquet(
        rows.groupBy(key).agg(F.ceil(F.sum("weight") / pack_bytes).alias(count_col))
    )


def _assign_blocks(candidates: DataFrame, pack_bytes: int) -> DataFrame:
    """Assign each candidate to a block (``pack``) and an initial singleton ``group``."""
    with_counts = candidates.join(
        _compute_partition_counts(candidates, "anchor", "packs", pack_bytes), "anchor"
    )
    block_id = F.xxhash64("anchor", _hash_partition_id("packs")).alias("pack")
    return with_counts.select(
        "node", "weight", "buckets", block_id, F.col("node").alias("group")
    )


def _get_open_bucket_members(members: DataFrame) -> DataFrame:
    """Return each open bucket's members, with its ``largest`` group and that group's min block."""
    exploded = members.select(
        "node", "weight", "group", "pack", F.explode("buckets").alias("bucket")
    )
    open_buckets = checkpoint_to_parquet(
        exploded.groupBy("bucket", "group")
        .agg(
            F.count("*").alias("size"),
            F.min("pack").alias("pack"),
            F.max("pack").alias("last"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "group", "pack")).alias("largest"),
            F.expr("count(*) > 1 AND min(pack) < max(last) AS is_open"),
        )
        .filter("is_open")
    )
    return checkpoint_to_parquet(exploded.join(open_buckets.drop("is_open"), "bucket"))


def _select_representative_probes(placed: DataFrame) -> DataFrame:
    """Select one probe of a bucket's largest group per other group with multiple members in it."""
    return (
        placed.filter("group != largest.group")
        .groupBy("bucket", "group", F.col("largest.pack").alias("host"))
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct("node", "weight")).alias("delegate"),
        )
        .filter("size > 1")
        .selectExpr("delegate.*", "host AS pack")
        .distinct()
    )


def _remaining_visits(placed: DataFrame) -> DataFrame:
    """Return the blocks each node must probe to cover all candidates outside its group and block.

    A bucket's blocks are shuffled as arrays of bounded length, so a node that shares many buckets
    with a block still produces only one row for it.
    """
    has_largest = F.expr("bool_or(group = largest.group) AS holds_largest")
    bucket_blocks = checkpoint_to_parquet(
        placed.groupBy("bucket", "pack").agg(has_largest)
    )
    max_blocks = bucket_blocks.groupBy("bucket").count().agg(F.max("count")).first()[0]
    chunk_id = F.pmod("pack", F.lit(-(-max_blocks // _BLOCKS_PER_LIST))).alias("part")
    block_list = F.collect_list(F.struct("pack", "holds_largest")).alias("hosts")
    # Two nodes outside the largest group need only one comparison, so probe from the higher block.
    targets_sql = (
        "filter(hosts, h -> h.pack < pack OR (h.pack > pack AND h.holds_largest)).pack"
    )
    return (
        placed.filter("group != largest.group")
        .join(
            checkpoint_to_parquet(
                bucket_blocks.groupBy("bucket", chunk_id).agg(block_list)
            ),
            "bucket",
        )
        .groupBy("node", "weight", "part")
        .agg(F.expr(f"array_distinct(flatten(collect_list({targets_sql}))) AS packs"))
        .selectExpr("node", "weight", "explode(packs) AS pack")
    )


def _build_comparison_batches(
    members: DataFrame, probes: DataFrame, pack_bytes: int
) -> DataFrame:
    """Split each block's probes into block-sized batches and replicate its members to each one."""
    batch_counts = _compute_partition_counts(probes, "pack", "shifts", pack_bytes)
    probe_rows = (
        probes.join(batch_counts, "pack")
        .join(members.select("node", "group"), "node")
        .select(
            "pack",
            _hash_partition_id("shifts").alias("shift"),
            "node",
            "group",
            F.expr("true AS visits"),
        )
    )
    batch_ids_sql = "explode(sequence(0, shifts - 1))"
    member_rows = members.join(batch_counts, "pack")
    return probe_rows.union(
        member_rows.selectExpr("pack", batch_ids_sql, "node", "group", "false")
    )


def _compute_group_merges(
    batches: DataFrame, verifier: _CandidateVerifier
) -> DataFrame:
    """Verify each batch and map each merged group (``node``) to its minimum ID (``component``)."""

    def find_edges(block: pa.Table) -> pa.Table:
        a, b = np.array(list(verifier.links(block)), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    edges = batches.groupBy("pack", "shift").applyInArrow(find_edges, "a long, b long")
    components = connected_components(checkpoint_to_parquet(edges))
    min_ids = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return checkpoint_to_parquet(
        relabel(components, "component", checkpoint_to_parquet(min_ids))
    )


def _shortlisted(batches: DataFrame, verifier: _CandidateVerifier) -> DataFrame:
    """Prefilter each batch using only sketches, keeping the rows that need exact verification."""
    partitioned = batches.repartition(
        get_shuffle_partitions(batches.sparkSession), "pack", "shift"
    )
    by_batch = partitioned.groupBy("pack", "shift")
    return checkpoint_to_parquet(
        by_batch.applyInArrow(lambda block: verifier.shortlist(block), batches.schema)
    )


def _iter_group_merges(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    verifier: _CandidateVerifier,
    size: int,
) -> Iterator[DataFrame]:
    """Yield group ID mappings from the within-block pass, then from each cross-block pass."""
    local_batches = members.selectExpr(
        "pack", "0L AS shift", "node", "group", "false AS visits"
    )
    mapping = _compute_group_merges(
        local_batches.join(sketches, "node").join(texts, "node"), verifier
    )
    yield mapping
    for select_probes in (_select_representative_probes, _remaining_visits):
        members = checkpoint_to_parquet(relabel(members, "group", mapping))
        open_members = _get_open_bucket_members(members)
        if open_members.isEmpty():
            return
        batches = _build_comparison_batches(
            members, checkpoint_to_parquet(select_probes(open_members)), size
        ).join(sketches, "node")
        mapping = _compute_group_merges(
            _shortlisted(batches, verifier).join(texts, "node"), verifier
        )
        yield mapping


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    pack_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents match if the Jaccard similarity of their full-text shingle sets is at least
    ``threshold``. ``component_id`` is the minimum ID in the connected component, and that document
    is marked ``kept``. There are no false positives. The false negative rate is about one in a
    million for pairs exactly at the threshold.

    Null texts and texts without words match nothing; a short text is a single shingle. Rows with a
    null ID match nothing, have a null component and are kept. Duplicate rows get identical results,
    and different texts sharing an ID may cause their groups to merge. Empty input returns an empty
    DataFrame. Other columns are ignored.
    """
    banding = Banding.for_threshold(threshold)
    verifier = _CandidateVerifier(
        shingle_words, banding, WorkerSingleton(docs.sparkSession, Sketcher)
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketch_schema = (
        "doc_id long, n_shingles long, n_bytes long, digest binary, registers binary"
    )
    sketches = checkpoint_to_parquet(texts.mapInArrow(verifier.sketch, sketch_schema))
    nodes = checkpoint_to_parquet(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            (F.min_by("n_bytes", "doc_id") + _DOCUMENT_BYTES).alias("weight"),
            F.first("registers").alias("registers"),
        )
    )
    members = checkpoint_to_parquet(
        _assign_blocks(checkpoint_to_parquet(_candidates(nodes, banding)), pack_bytes)
    )
    member_texts = checkpoint_to_parquet(
        texts.toDF("node", "text").join(members, "node", "left_semi")
    )
    registers = checkpoint_to_parquet(
        nodes.select("node", "registers").join(members, "node", "left_semi")
    )
    grouped = sketches.join(
        nodes.select("digest", "node"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl2(doc_id, coalesce(node, doc_id), NULL) AS component_id",
    )
    for mapping in _iter_group_merges(
        members, registers, member_texts, verifier, pack_bytes
    ):
        grouped = relabel(grouped, "component_id", mapping)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the input rows that ``near_duplicate_groups`` marks as kept, unchanged.

    Rows sharing an ID are deduplicated, keeping the first when ordered by text and then by the
    remaining columns cast to strings.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    join_key = temp_column_name()
    dropped_id = temp_column_name()
    row_num = temp_column_name()
    keep_flags = groups.groupBy(F.col("doc_id").alias(dropped_id)).agg(
        F.max("kept").alias("kept")
    )
    dropped = checkpoint_to_parquet(keep_flags.filter("NOT kept"))
    has_id = F.col("doc_id").isNotNull()
    # Partition null IDs by text hash to avoid skew. The join and the window share one shuffle.
    keyed = docs.withColumn(join_key, F.coalesce("doc_id", F.xxhash64("text")))
    retained = keyed.join(
        dropped, has_id & (F.col(join_key) == F.col(dropped_id)), "left_anti"
    )
    tiebreakers = (
        F.col(quote_identifier(name)).cast("string")
        for name in docs.columns
        if name != "text"
    )
    window = Window.partitionBy(join_key).orderBy("text", *tiebreakers)
    ranked = retained.withColumn(row_num, F.row_number().over(window))
    return ranked.filter(~has_id | (F.col(row_num) == 1)).drop(join_key, row_num)
