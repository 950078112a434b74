"""Exact k-NN search over binary codes, using incremental multi-index hashing in Spark SQL.

Each code is split into m 16-bit segments and indexed by each segment. Two codes with a Hamming
distance below ``m * (r + 1)`` differ by at most ``r`` bits in at least one segment. Queries are
therefore joined to the index at increasing radii, and a query terminates once it has k verified
neighbours within the distance searched so far (Norouzi, Punjani and Fleet, "Fast exact search in
Hamming space with multi-index hashing", 2014).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.sql import aggregate, append, array
from groundshift.operators.skew import join_salted
from groundshift.session import get_shuffle_partitions
from groundshift.workspace import Scratch, checkpoint_to_parquet

# Broadcast join threshold for the index. Larger indexes use a shuffle join.
BROADCAST_BYTES = 32 << 20

_SEGMENT_BITS = 16
_ENTRY_BYTES = 64

_SEGMENTS_EXPR = """transform(sequence(1, octet_length(code), 2),
    at -> int(conv(hex(substr(code, at, 2)), 16, 10)))"""


def sign_code(vector_col: str) -> Column:
    """Binarize an array column to one bit per element: 1 if positive, else 0 (also for null/NaN).

    The last byte is zero-padded. Returns null for a null or empty vector.
    """
    is_positive = f"nanvl(get(`{vector_col}`, 8 * byte + bit), 0) > 0"
    packed = f"aggregate(sequence(0, 7), 0, (bits, bit) -> 2 * bits + if({is_positive}, 1, 0))"
    byte_indices = f"sequence(0, int((size(`{vector_col}`) - 1) / 8))"
    hex_digits = f"array_join(transform({byte_indices}, byte -> lpad(hex({packed}), 2, '0')), '')"
    return F.expr(f"if(size(`{vector_col}`) > 0, unhex({hex_digits}), NULL)")


def _get_valid_codes(df: DataFrame) -> DataFrame:
    codes = df.select(F.col("vec_id").cast("long"), "code")
    return codes.filter("vec_id IS NOT NULL AND octet_length(code) > 0").distinct()


def _top_k_per_group(
    df: DataFrame, k: int, group_col: str, *order_cols: str
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked. Each task shuffles at most ``k`` per group."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _explode_segments(codes: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode codes to one row per ``segment``, with its value in the low bits of ``bucket``."""
    df = append(codes, {"segments": _SEGMENTS_EXPR})
    df = df.selectExpr("*", "posexplode(segments) AS (segment, bits)")
    table_id = "bigint(octet_length(code)) * octet_length(code) + segment"
    return df.selectExpr(
        f"shiftleft({table_id}, {_SEGMENT_BITS}) + bits AS bucket", *keep_cols
    )


class _MultiIndex:
    """Materialized segment index. Codes are deduplicated, keeping the ``k`` lowest ids of each."""

    def __init__(
        self, codes: DataFrame, k: int, broadcast_bytes: int, scratch: Scratch
    ):
        lowest_ids = _top_k_per_group(_get_valid_codes(codes), k, "code", "vec_id")
        deduped = scratch.store(
            aggregate(lowest_ids, ["code"], {"ids": "collect_list(vec_id)"})
        )
        self._entries = scratch.store(
            _explode_segments(deduped, "segments AS held", "ids")
        )
        self._segments, index_bytes = self._entries.selectExpr(
            "coalesce(max(size(held)), 1)",
            f"coalesce(sum({_ENTRY_BYTES} + 4 * size(held) + 8 * size(ids)), 0)",
        ).first()
        bucket_counts = aggregate(self._entries, ["bucket"], {"rows": "count(*)"})
        self._loads = (
            scratch.store(bucket_counts) if index_bytes > broadcast_bytes else None
        )
        by_length = append(deduped, {"length": "octet_length(code)"})
        self.lengths = aggregate(
            by_length, ["length"], {"wanted": f"least(sum(size(ids)), {k})"}
        )

    def probe(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return ids and distances within each query's ``limit`` not seen at a smaller radius."""
        masks = ",".join(
            str(n) for n in range(1 << _SEGMENT_BITS) if n.bit_count() == radius
        )
        partitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "code"
        )
        probes = _explode_segments(
            partitioned, "code", "wanted", "limit", "segments", "segment"
        )
        probes = append(
            probes, {"flip": f"explode(CAST(split('{masks}', ',') AS ARRAY<INT>))"}
        )
        probes = probes.withColumn("bucket", F.expr("bucket ^ flip")).drop("flip")
        if self._loads is None:
            candidates = probes.join(F.broadcast(self._entries), "bucket")
        else:
            candidates = join_salted(
                self._entries, probes, "bucket", self._loads, strategy="merge"
            )
        dists = [
            f"bit_count(get(segments, {i}) ^ get(held, {i}))"
            for i in range(self._segments)
        ]
        is_new = (
            f"array_position({array(dists)}, array_min({array(dists)})) = segment + 1"
        )
        scored = append(
            candidates, {"distance": " + ".join(f"coalesce({d}, 0L)" for d in dists)}
        )
        matches = scored.filter(f"distance <= limit AND {is_new}")
        return matches.selectExpr(
            "code", "wanted", "distance", "explode(ids) AS vec_id"
        )


def _update_top_k(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Merge new matches into each query's ``best`` list and update its distance ``limit``."""
    current = queries.selectExpr("code", "wanted", "inline_outer(best)")
    agg_exprs = {"best": "collect_list(nvl2(vec_id, struct(distance, vec_id), NULL))"}
    candidates = append(current.union(matches), {"is_blank": "vec_id IS NULL"})
    top_k = _top_k_per_group(candidates, k, "code", "is_blank", "distance", "vec_id")
    limit = "if(size(best) < wanted, 8 * octet_length(code), array_max(best.distance))"
    return append(aggregate(top_k, ["code", "wanted"], agg_exprs), {"limit": limit})


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Find the ``k`` nearest codes to each query by Hamming distance.

    Both inputs must have ``vec_id`` and a binary ``code``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``distance``. Regardless of the number of queries, the segment index is
    built once and joined once per radius, at most 17 times. Identical queries are searched once,
    and skewed segments are salted across multiple tasks.

    Ties are broken by lowest id, and a query present in ``codes`` matches itself. Only codes of the
    same length are compared; if there are fewer than ``k``, all are returned. Rows with a null id
    or a null or empty code are dropped, as are duplicate rows. Queries with the same id share one
    result list. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Scratch(codes.sparkSession) as scratch:
        index = _MultiIndex(codes, k, broadcast_bytes, scratch)
        valid_queries = scratch.store(_get_valid_codes(queries))
        counts = scratch.store(aggregate(valid_queries, ["code"], {"rows": "count(*)"}))
        comparable = append(counts, {"length": "octet_length(code)"}).join(
            index.lengths, "length"
        )
        empty_top_k = "CAST(array() AS ARRAY<STRUCT<distance: BIGINT, vec_id: BIGINT>>)"
        pending, finished = (
            append(comparable, {"best": empty_top_k, "limit": "8 * length"}),
            [],
        )
        for radius in range(_SEGMENT_BITS + 1):
            updated = scratch.store(
                _update_top_k(pending, index.probe(pending, radius), k)
            )
            is_finished = F.expr(f"limit < ceil(octet_length(code) / 2) * {radius + 1}")
            finished.append(updated.filter(is_finished).select("code", "best"))
            if (pending := updated.filter(~is_finished)).isEmpty():
                break
        joined = join_salted(
            valid_queries, reduce(DataFrame.union, finished), "code", counts
        )
        neighbours = joined.selectExpr("vec_id AS query_id", "inline(best)")
        ranked = _top_k_per_group(neighbours, k, "query_id", "distance", "vec_id")
        return checkpoint_to_parquet(
            ranked.select("query_id", "rank", "vec_id", "distance")
        )
