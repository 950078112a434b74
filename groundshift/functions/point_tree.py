"""A k-d tree for batched nearest-neighbour search, built by each task over its partition."""

from collections.abc import Iterator

import numpy as np

from groundshift.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_QUERY_BATCH_SIZE = 512

# Added to the search radius so that rounding errors never exclude a point.
_TOLERANCE = 1e-14


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


class KDTree:
    """A k-d tree with ``depth`` levels of median splits, each along the node's widest axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self.points = points
        self._order = np.arange(len(points))
        self._cuts = []
        for level in range(depth):
            offsets = self._starts(level)
            low, high = self._boxes(offsets)
            axes = (high - low).argmax(axis=1)
            nodes = np.repeat(np.arange(len(axes)), np.diff(offsets))
            self._order = self._order[
                np.lexsort((points[self._order, axes[nodes]], nodes))
            ]
            self._cuts.append(
                (axes, points[self._order[self._starts(level + 1)[1::2]], axes])
            )

    def _starts(self, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * len(self.points) >> level

    def _boxes(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ordered = self.points[self._order]
        return np.minimum.reduceat(ordered, offsets[:-1]), np.maximum.reduceat(
            ordered, offsets[:-1]
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, thresholds in self._cuts:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= thresholds[nodes]
            )
        return nodes

    def nearest(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query index, point index, distance) for the ``k`` nearest neighbours.

        Each query's neighbours are sorted by distance, with ties broken by lowest point index.
        Every leaf must contain at least ``k`` points, unless the tree has a single leaf.
        """
        if not len(self.points):
            return
        offsets = self._starts(len(self._cuts))
        for query_idx, leaf_idx in find_leaves_within_radius(
            queries, *self._boxes(offsets)
        ):
            sizes = np.diff(offsets)[leaf_idx]
            positions = np.arange(sizes.sum()) + np.repeat(
                offsets[leaf_idx + 1] - sizes.cumsum(), sizes
            )
            query_idx = np.repeat(query_idx, sizes)
            point_idx = self._order[positions]
            distances = _row_norms(queries[query_idx] - self.points[point_idx])
            order = np.lexsort((point_idx, distances, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            yield query_idx[top_k], point_idx[top_k], distances[top_k]


def build_kd_tree(points: np.ndarray, k: int) -> KDTree:
    """Build a tree with leaves just large enough for a ``k``-nearest-neighbour search."""
    return KDTree(points, max((len(points) // max(k, 8)).bit_length() - 1, 0))


def find_leaves_within_radius(
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    radii: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query index, leaf index) for leaf boxes within each query's radius.

    If ``radii`` is omitted, each query uses the smallest radius that fully encloses some box.
    """
    levels = [(low, high)]
    while len(low) > 1:
        low = np.minimum(low[::2], low[1::2])
        high = np.maximum(high[::2], high[1::2])
        levels.append((low, high))
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
        )
        nodes = np.zeros_like(query_idx)
        for low, high in reversed(levels[:-1]):
            query_idx = np.repeat(query_idx, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            below = low[nodes] - queries[query_idx]
            above = queries[query_idx] - high[nodes]
            if radii is None:
                group_starts = np.flatnonzero(np.diff(query_idx, prepend=-1))
                max_distances = _row_norms(np.minimum(below, above))
                radius = np.minimum.reduceat(max_distances, group_starts)[
                    query_idx - batch_start
                ]
            else:
                radius = radii[query_idx]
            in_radius = (
                _row_norms(np.maximum(below, above).clip(0)) <= radius + _TOLERANCE
            )
            query_idx = query_idx[in_radius]
            nodes = nodes[in_radius]
        yield query_idx, nodes
