"""Exact k-nearest-neighbour search on the globe, for any distance or point density.

A bounded sample of the candidates partitions space into cells with similar point counts. It also
bounds each site's search radius, as the true neighbours are no farther than those in the sample.
Each site queries only the cells within that radius, and the results are merged into a top k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundshift.functions.point_tree import (
    KDTree,
    find_leaves_within_radius,
    build_kd_tree,
)
from groundshift.functions.sql import aggregate, append, literal, to_select_exprs
from groundshift.operators.measures import add_planar_measures
from groundshift.operators.outlines import clean_outlines
from groundshift.session import get_shuffle_partitions
from groundshift.shipping import register_pickle_by_value
from groundshift.workspace import checkpoint_to_parquet

register_pickle_by_value(__name__)

# The mean radius of the Earth.
EARTH_RADIUS_M = 6_371_008.8

# Target number of candidates per cell, and of queries per salted group.
POINTS_PER_CELL = 8192

# These cap the broadcast sample at about two million points. Beyond that, cells get larger.
_SAMPLE_PER_CELL = 64
_MAX_HALVINGS = 15

# A location as a unit vector. Euclidean distance between these ranks like great-circle distance.
_UNIT_VECTOR = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def site_centres(sites: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the centroid ``lon`` and ``lat`` of each site that has a usable outline."""
    cleaned = clean_outlines(sites.select(*keep_cols, "geom")).filter(
        "outcome != 'replaced'"
    )
    centroid_exprs = "centroid_lon AS lon", "centroid_lat AS lat"
    return add_planar_measures(cleaned).selectExpr(*keep_cols, *centroid_exprs)


def _vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in _UNIT_VECTOR])


def _assign_cells(
    sample: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = KDTree(sample.value, depth)
    for batch in batches:
        yield batch.append_column("cell", pa.array(tree.leaf_of(_vectors(batch))))


def _route_queries(
    sample: Broadcast, boxes: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = build_kd_tree(sample.value, k)
    for batch in batches:
        query_xyz = _vectors(batch)
        radii = np.full(len(batch), 2.0)
        if len(tree.points) >= k:
            nearest = tree.nearest(query_xyz, k)
            radii = np.concatenate([distance[k - 1 :: k] for *_, distance in nearest])
        for query_idx, cell in find_leaves_within_radius(query_xyz, *boxes, radii):
            yield batch.take(query_idx).append_column("cell", pa.array(cell))


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("neighbour")
    query_xyz = _vectors(queries)
    candidate_xyz = _vectors(candidates)
    index_pairs = [
        np.stack(result[:2])
        for result in build_kd_tree(candidate_xyz, k).nearest(query_xyz, k)
    ]
    query_idx, candidate_idx = np.hstack([np.zeros((2, 0), np.int64), *index_pairs])
    diff_norm, sum_norm = (
        np.linalg.norm(query_xyz[query_idx] + s * candidate_xyz[candidate_idx], axis=1)
        for s in (-1, 1)
    )
    return pa.table(
        {
            "site": queries["site"].take(query_idx),
            "neighbour": candidates["neighbour"].take(candidate_idx),
            "angle": 2 * np.arctan2(diff_norm, sum_norm),
        }
    )


def _limit_colocated_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` candidates per location; the rest always lose the tie-break."""
    row_num = F.row_number().over(
        Window.partitionBy(*_UNIT_VECTOR).orderBy("neighbour")
    )
    return (
        candidates.withColumn("turn", row_num).filter(f"turn <= {limit}").drop("turn")
    )


def _cell_bounding_boxes(candidates: DataFrame, depth: int) -> np.ndarray:
    """Return the min and max corners of each cell's candidates. Empty cells match no query."""
    bounds = {
        f"{func}_{axis}": f"{func}({axis})"
        for func in ("min", "max")
        for axis in _UNIT_VECTOR
    }
    boxes = np.stack([np.full((1 << depth, 3), limit) for limit in (np.inf, -np.inf)])
    for cell, *ordinates in aggregate(candidates, ["cell"], bounds).collect():
        boxes[:, cell] = np.reshape(ordinates, (2, 3))
    return boxes


def _search_cells_salted(
    queries: DataFrame, candidates: DataFrame, k: int, group_size: int
) -> DataFrame:
    """Run each cell's queries. For skewed cells, salt the queries and replicate the candidates."""
    salt_counts = F.broadcast(
        aggregate(queries, ["cell"], {"shares": f"ceil(count(*) / {group_size})"})
    )
    salted = append(
        queries.join(salt_counts, "cell"), {"share": "pmod(xxhash64(site), shares)"}
    )
    replicated = append(
        candidates.join(salt_counts, "cell"),
        {"share": "explode(sequence(0, shares - 1))"},
    )
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    keys = ["cell", "share"]
    left, right = (
        df.drop("shares").repartition(num_partitions, *keys).groupBy(*keys)
        for df in (salted, replicated)
    )
    id_fields = [
        queries.select("site").schema.toDDL(),
        candidates.select("neighbour").schema.toDDL(),
    ]
    return left.cogroup(right).applyInArrow(
        lambda cell_queries, cell_candidates: _search_cell(
            k, cell_queries, cell_candidates
        ),
        ", ".join([*id_fields, "angle double"]),
    )


def nearest_neighbours(
    sites: DataFrame,
    candidates: DataFrame,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each site's ``k`` nearest candidates by great-circle distance, or all if fewer exist.

    Both inputs have ``lon``, ``lat`` and the same remaining columns, which form a unique key.
    The keys are returned as the structs ``site`` and ``neighbour``, with ``distance_m`` and a
    1-based ``neighbour_rank`` ordered by distance, then ``neighbour``. Self-matches are excluded.
    """
    spark, search_k = sites.sparkSession, k + 1
    key_struct = f"struct({', '.join(sites.drop('lon', 'lat').columns)})"
    sites = sites.selectExpr(f"{key_struct} AS site", *to_select_exprs(_UNIT_VECTOR))
    candidates = candidates.selectExpr(
        f"{key_struct} AS neighbour", *to_select_exprs(_UNIT_VECTOR)
    )
    candidates = checkpoint_to_parquet(
        _limit_colocated_candidates(candidates, search_k)
    )

    count = max(candidates.count(), 1)
    depth = min((math.ceil(count / points_per_cell) - 1).bit_length(), _MAX_HALVINGS)
    sample_size = _SAMPLE_PER_CELL << depth
    sampled = (
        candidates.filter(f"pmod(xxhash64(neighbour), {count}) < {sample_size}")
        .limit(sample_size)
        .toArrow()
    )
    depth = min(depth, max(len(sampled).bit_length() - 1, 0))
    sample = spark.sparkContext.broadcast(_vectors(sampled))

    assign = partial(_assign_cells, sample, depth)
    assigned = checkpoint_to_parquet(
        candidates.mapInArrow(assign, f"{candidates.schema.toDDL()}, cell long")
    )
    route = partial(
        _route_queries, sample, _cell_bounding_boxes(assigned, depth), search_k
    )
    queries = checkpoint_to_parquet(
        sites.mapInArrow(route, f"{sites.schema.toDDL()}, cell long")
    )

    matches = _search_cells_salted(queries, assigned, search_k, points_per_cell).filter(
        "site != neighbour"
    )
    rank = "row_number() OVER (PARTITION BY site ORDER BY angle, neighbour) AS neighbour_rank"
    distance = f"angle * {literal(EARTH_RADIUS_M)} AS distance_m"
    return matches.selectExpr("site", rank, "neighbour", distance).filter(
        f"neighbour_rank <= {k}"
    )
