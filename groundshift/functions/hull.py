"""Convex hull area and minimum rotated rectangle, vectorized over a whole Arrow batch.

As SQL expressions, both would be quadratic in a site's vertex count. Instead, the points of all
sites in the batch are stored in one complex-valued array, with a parallel array of row indices.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from groundshift.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerance for treating rectangle areas as equal. Ties are broken by shortest length.
AREA_TIE_TOLERANCE = 1e-9


def _is_group_start(row_ids: np.ndarray) -> np.ndarray:
    return np.diff(row_ids, prepend=-1) != 0


def _half_hull(row_ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row id, start and vector of each hull edge from a row's first point to its last.

    Points must be sorted in traversal order. Each quickhull iteration drops the points inside the
    current chain and adds the farthest point outside each edge.
    """
    on_hull = _is_group_start(row_ids) | np.roll(_is_group_start(row_ids), -1)
    while not on_hull.all():
        hull_idx = np.flatnonzero(on_hull)
        edge_idx = np.cumsum(on_hull) - 1
        start = points[hull_idx][edge_idx]
        end = points[np.roll(hull_idx, -1)][edge_idx]
        cross = ((end - start) * (points - start).conj()).imag
        on_hull |= (cross > 0) & (
            cross == np.maximum.reduceat(cross, hull_idx)[edge_idx]
        )
        keep_mask = on_hull | (cross > 0)
        row_ids = row_ids[keep_mask]
        points = points[keep_mask]
        on_hull = on_hull[keep_mask]
    same_row = ~_is_group_start(row_ids)[1:]
    return row_ids[:-1][same_row], points[:-1][same_row], np.diff(points)[same_row]


def _compute_hull_metrics(
    num_rows: int, row_ids: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Compute hull area, rectangle length and rectangle width per row; 0 if a row has no hull."""
    order = np.lexsort((points.imag, points.real, row_ids))
    row_ids, points = row_ids[order], points[order]
    is_distinct = _is_group_start(row_ids) | (points != np.roll(points, 1))
    row_ids, points = row_ids[is_distinct], points[is_distinct]
    points = points - points[np.searchsorted(row_ids, row_ids)]

    half_hulls = _half_hull(row_ids, points), _half_hull(row_ids[::-1], points[::-1])
    row_ids, start, edges = (np.concatenate(parts) for parts in zip(*half_hulls))
    order = np.lexsort((np.angle(edges), row_ids))
    row_ids, start, edges = row_ids[order], start[order], edges[order]
    row_start = np.searchsorted(row_ids, row_ids)
    row_end = np.searchsorted(row_ids, row_ids, "right")
    angle_keys = row_ids + 1j * np.angle(edges)

    def caliper(rotation: complex) -> np.ndarray:
        """Find the support vertex for each edge's rotated direction, in edge-local coordinates."""
        idx = np.searchsorted(angle_keys, row_ids + 1j * np.angle(edges * rotation))
        return (
            (start[np.where(idx < row_end, idx, row_start)] - start)
            * edges.conj()
            / abs(edges)
        )

    # The minimum-area rectangle has a side collinear with a hull edge (Freeman and Shapira, 1975).
    extent_x = abs((caliper(1j) - caliper(-1j)).real)
    extent_y = abs(caliper(-1).imag)
    length = np.maximum(extent_x, extent_y)
    width = np.minimum(extent_x, extent_y)
    min_area = np.full(num_rows, np.inf)
    np.minimum.at(min_area, row_ids, length * width)
    too_large = length * width > min_area[row_ids] * (1 + AREA_TIE_TOLERANCE)
    best_idx = np.lexsort((length, too_large, row_ids))[_is_group_start(row_ids)]

    metrics = np.zeros((3, num_rows))
    metrics[0] = abs(np.bincount(row_ids, (start.conj() * edges).imag, num_rows)) / 2
    metrics[1:, row_ids[best_idx]] = length[best_idx], width[best_idx]
    return metrics


def convex_hull_metrics(points: Column) -> Column:
    """Return ``struct<area, length, width>`` for a vertex array, ignoring non-finite vertices."""

    @F.arrow_udf("struct<area: double, length: double, width: double>")
    def measure_hulls(batch: pa.Array) -> pa.Array:
        x, y = (
            axis.to_numpy(zero_copy_only=False) for axis in batch.flatten().flatten()
        )
        row_ids = np.repeat(np.arange(len(batch)), batch.value_lengths().fill_null(0))
        finite = np.isfinite(x) & np.isfinite(y)
        metrics = _compute_hull_metrics(
            len(batch), row_ids[finite], x[finite] + 1j * y[finite]
        )
        return pa.StructArray.from_arrays(list(metrics), ["area", "length", "width"])

    # Mark as nondeterministic so the optimizer does not inline the UDF call at every reference.
    return measure_hulls.asNondeterministic()(points)
