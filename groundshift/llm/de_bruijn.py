"""Compacted de Bruijn graph construction over a DataFrame of word sequences.

Each word k-gram is an edge from its first ``k - 1`` words to its last ``k - 1``, so each sequence is
a walk through the graph. Consecutive edges are merged when the node between them is non-branching:
every walk that traverses either edge traverses both. Chains of merged edges form paths (unitigs),
and a walk that enters a path follows it to the end. It is therefore enough to find each path's first
and last edges and split the walks there (Minkin, Pham and Medvedev, "TwoPaCo", 2017).

Edges are identified by fingerprints, which can collide. Each occurrence of a path is therefore
hashed from the walk's actual words, and paths with conflicting digests are split into single edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundshift.functions.sql import aggregate, let, struct
from groundshift.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from groundshift.llm.batches import slice_batches
from groundshift.llm.words import hash_ngrams, hash_words, split_on_whitespace
from groundshift.operators.skew import join_salted
from groundshift.workspace import Scratch

FINGERPRINT_BITS = 64


def sha256_digest(text: str) -> str:
    """Return a SQL expression for the binary SHA-256 digest of ``text``."""
    return f"unhex(sha2({text}, 256))"


def _emit_edge_transitions(
    k: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each ``edge`` of each walk with its ``following`` edge. The last edge points to itself."""
    for batch in slice_batches(batches):
        tokenized = split_on_whitespace(batch["text"])
        edge_counts = np.maximum(np.diff(tokenized.bounds) - k + 1, 0)
        edges = hash_ngrams(hash_words(tokenized.words), k)[
            concat_ranges(tokenized.bounds[:-1], edge_counts)
        ]
        edges = (edges >> (64 - bits)).view(np.int64)
        next_edges = np.roll(edges, -1)
        last_indices = sizes_to_offsets(edge_counts)[1:][edge_counts > 0] - 1
        next_edges[last_indices] = edges[last_indices]
        yield pa.record_batch(
            {
                "walk": batch["walk"].take(parent_indices(edge_counts)),
                "position": concat_ranges(0, edge_counts).astype(np.int32),
                "edge": edges,
                "following": next_edges,
            }
        )


def _repeated_edges(transitions_df: DataFrame) -> DataFrame:
    """Return the edges that occur more than once, with their successor if it is unique."""
    agg_exprs = {
        "rows": "count(*)",
        "successor": "if(min(following) = max(following), nullif(min(following), edge), NULL)",
    }
    return aggregate(transitions_df, ["edge"], agg_exprs).filter("rows > 1")


def _path_endpoints(edges_df: DataFrame) -> DataFrame:
    """Return one row for each path's first ``edge`` (``opens`` is true) and one for its last.

    An edge is merged with its unique successor if both have the same occurrence count. Endpoints
    are the unmatched rows on either side of the full outer join that pairs them.
    """
    predecessors_df = edges_df.filter("successor IS NOT NULL").selectExpr(
        "edge AS before", "successor AS edge", "rows"
    )
    successors_df = edges_df.selectExpr("edge AS after", "edge", "rows")
    unmatched_df = predecessors_df.join(successors_df, ["edge", "rows"], "full").filter(
        "before IS NULL OR after IS NULL"
    )
    branching_df = edges_df.filter("successor IS NULL").selectExpr(
        "edge", "false AS opens"
    )
    return branching_df.union(
        unmatched_df.selectExpr("coalesce(before, after)", "before IS NULL")
    )


def _digest_segments(walks_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Explode each walk's ``cuts`` into one row per segment, with the ``digest`` of its words."""
    digest_expr = sha256_digest(
        "array_join(slice(words, cut.position + 1, cut.n_words), ' ')"
    )
    row = struct(
        path="cut.path",
        position="cut.position",
        n_words="cut.n_words",
        digest=digest_expr,
    )
    rows = let(f"transform(cuts, cut -> {row})", words="split(text, ' ')")
    return walks_df.join(segments_df, "walk").selectExpr(
        *walks_df.drop("text").columns, f"inline({rows})"
    )


def find_repeated_paths(
    walks_df: DataFrame,
    k: int,
    scratch: Scratch,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Find all occurrences of paths that are traversed more than once.

    ``walks_df`` must be materialized, with a unique numeric ``walk`` id and a ``text`` of words
    separated by single spaces. Its other columns are passed through. Each output row holds the
    ``path``, its zero-based ``position`` in the walk, its ``n_words`` and their ``digest``. Any two
    identical k-grams appear at the same offset in two rows with the same digest.
    """
    transitions_df = walks_df.select("walk", "text").mapInArrow(
        partial(_emit_edge_transitions, k, fingerprint_bits),
        "walk bigint, position int, edge bigint, following bigint",
    )
    edges_df = scratch.store(_repeated_edges(transitions_df))
    endpoints_df = join_salted(
        transitions_df.drop("following"),
        scratch.store(_path_endpoints(edges_df)),
        "edge",
        edges_df,
    )
    segment_expr = struct(
        path="a.edge", position="a.position", n_words=f"z.position - a.position + {k}"
    )
    segments_expr = f"zip_with(filter(marks, m -> m.opens), filter(marks, m -> !m.opens), (a, z) -> {segment_expr})"
    endpoints_agg = {"marks": "sort_array(collect_list(struct(position, edge, opens)))"}
    walk_endpoints_df = aggregate(
        endpoints_df.repartition("walk"), ["walk"], endpoints_agg
    )
    spans_df = scratch.store(
        _digest_segments(
            walks_df, walk_endpoints_df.selectExpr("walk", f"{segments_expr} AS cuts")
        )
    )

    digest_check_df = aggregate(
        spans_df, ["path"], {"differ": "min(digest) != max(digest)"}
    )
    collisions_df = scratch.store(digest_check_df.filter("differ"))
    if collisions_df.isEmpty():
        return spans_df
    single_edges_df = spans_df.join(collisions_df, "path").selectExpr(
        "walk",
        "path",
        f"explode(sequence(position, position + n_words - {k})) AS position",
    )
    single_edges_agg = {"cuts": f"collect_list(struct(path, position, {k} AS n_words))"}
    return spans_df.union(
        scratch.store(
            _digest_segments(
                walks_df, aggregate(single_edges_df, ["walk"], single_edges_agg)
            )
        )
    )
