"""An inverted index that finds every item whose score reaches a threshold.

The search uses block-max WAND (Ding and Suel, "Faster top-k document retrieval using block-max
indexes", 2011) with a fixed threshold. Items are skipped when their score upper bound, computed
first from per-term and then from per-block maximum impacts, is below the threshold.
"""

import math
from bisect import bisect_left
from operator import attrgetter

import numpy as np

from groundshift.llm.arrays import sizes_to_offsets, concat_ranges

POSTINGS_PER_BLOCK = 64


class _PostingsCursor:
    """A cursor over the postings list of one term."""

    def __init__(
        self,
        items: memoryview,
        impacts: memoryview,
        block_maxes: memoryview,
        peak: float,
    ):
        self._items = items
        self._impacts = impacts
        self._block_peaks = block_maxes
        self._place = 0
        self.item = items[0]
        self.peak = peak

    def impact(self) -> float:
        return self._impacts[self._place]

    def skip_to(self, item: float) -> None:
        self._place = bisect_left(self._items, item, self._place)
        self.item = (
            self._items[self._place] if self._place < len(self._items) else math.inf
        )

    def block_around(self, item: int) -> tuple[float, float]:
        """Return the maximum impact and last item of the block that would contain ``item``."""
        position = bisect_left(self._items, item, self._place)
        if position == len(self._items):
            return 0.0, math.inf
        block = position // POSTINGS_PER_BLOCK
        last_position = min((block + 1) * POSTINGS_PER_BLOCK, len(self._items)) - 1
        return self._block_peaks[block], self._items[last_position]


class ImpactIndex:
    """Postings keyed by 64-bit term hash. An item's score is the sum of its query term impacts."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((items, terms))
        self._terms, sizes = np.unique(terms, return_counts=True)
        self._bounds = sizes_to_offsets(sizes)
        impacts = impacts[order]
        block_counts = -(-sizes // POSTINGS_PER_BLOCK)
        block_starts = (
            np.repeat(self._bounds[:-1], block_counts)
            + concat_ranges(0, block_counts) * POSTINGS_PER_BLOCK
        )
        self._block_bounds = sizes_to_offsets(block_counts)
        self._items = memoryview(items[order])
        self._impacts = memoryview(impacts)
        self._block_peaks = memoryview(np.maximum.reduceat(impacts, block_starts))
        self.peaks = np.maximum.reduceat(impacts, self._bounds[:-1])

        self._unused_bits = 64 - (len(self._terms).bit_length() + 4)
        self._may_hold = np.zeros(1 << 64 - self._unused_bits, bool)
        self._may_hold[self._terms >> self._unused_bits] = True

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``terms`` found in the index, and their term ids."""
        positions = np.flatnonzero(
            self._may_hold[(terms >> self._unused_bits).view(np.int64)]
        )
        term_ids = np.searchsorted(self._terms, terms[positions])
        is_match = self._terms.take(term_ids, mode="clip") == terms[positions]
        return positions[is_match], term_ids[is_match]

    def _cursor(self, term_id: int) -> _PostingsCursor:
        postings = slice(self._bounds[term_id], self._bounds[term_id + 1])
        block_maxes = self._block_peaks[self._block_bounds[term_id] :]
        max_impact = float(self.peaks[term_id])
        return _PostingsCursor(
            self._items[postings], self._impacts[postings], block_maxes, max_impact
        )

    def search(self, term_ids: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Return ``(item, score)`` for each item scoring at least ``threshold`` on ``term_ids``."""
        cursors = [self._cursor(term_id) for term_id in sorted(set(term_ids.tolist()))]
        matches = []
        while (pivot := _find_pivot(cursors, threshold)) < math.inf:
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxes, last_items = zip(
                *(cursor.block_around(pivot) for cursor in leading)
            )
            if sum(block_maxes) >= threshold:
                for cursor in leading:
                    cursor.skip_to(pivot)
                score = sum(
                    cursor.impact() for cursor in leading if cursor.item == pivot
                )
                if score >= threshold:
                    matches.append((pivot, score))
                target = pivot + 1
            else:
                target = min(
                    [min(last_items) + 1, *(c.item for c in cursors[len(leading) :])]
                )
            for cursor in leading:
                cursor.skip_to(target)
        return matches


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> float:
    """Sort cursors in place and return the first item whose upper bound reaches ``threshold``."""
    cursors.sort(key=attrgetter("item"))
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.peak
        if upper_bound >= threshold:
            return cursor.item
    return math.inf
