"""Word shingles and their HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space", 2020).

The leading bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash
as a 16-bit register: a flag, 5 bits for the leading zero count, and the 10 bits after the first set
bit. Sketches are densified so that short texts also fill every band: an empty bucket copies the
register of the first non-empty bucket in its own probe sequence and sets the flag (Shrivastava,
"Optimal densification for fast and accurate minwise hashing").
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundshift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from groundshift.llm.words import hash_ngrams, hash_words, split_on_whitespace

REGISTERS = 256

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_DENSIFIED_FLAG = 1 << 15

# Maximum false negative rate of banding at the threshold. The rate drops quickly above it.
_MISS_PROBABILITY = 1e-6

# A pair is verified unless its estimate lies this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class ShingleSets:
    """Distinct integer-encoded shingles for a batch of texts, sorted within each text."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.values[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def _pad_words(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad each text. Return the padded words, shingle start indices and counts per text."""
    sizes = np.diff(offsets)
    text_starts = offsets[:-1] + np.arange(len(sizes)) * length
    padded = np.zeros(len(words) + len(sizes) * length, words.dtype)
    padded[concat_ranges(text_starts, sizes)] = words
    counts = np.maximum(sizes - length + 1, np.minimum(sizes, 1))
    return padded, concat_ranges(text_starts, counts), counts


def _to_shingle_sets(values: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_mask = run_start_mask(values)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return ShingleSets(values[distinct_mask], sizes_to_offsets(distinct_mask)[offsets])


def hash_shingles(texts: pa.Array, length: int) -> ShingleSets:
    """Return 64-bit shingle hashes, after ASCII lowercasing and splitting on ASCII whitespace.

    A text of fewer than ``length`` words yields one shingle, and a text without words yields none.
    """
    tokens = split_on_whitespace(pc.ascii_lower(texts))
    padded, starts, counts = _pad_words(
        hash_words(tokens.words) | 1, tokens.bounds, length
    )
    return _to_shingle_sets(hash_ngrams(padded, length)[starts], counts)


def dictionary_encode_shingles(texts: pa.Array, length: int) -> ShingleSets:
    """Like ``hash_shingles``, but with collision-free, zero-based IDs local to these texts."""

    def encode(values: pa.Array | np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)

    tokens = split_on_whitespace(pc.ascii_lower(texts))
    padded, starts, counts = _pad_words(encode(tokens.words) + 1, tokens.bounds, length)
    shingles = padded[starts]
    for step in range(1, length):
        shingles = encode(shingles << 31 | padded[starts + step])
    return _to_shingle_sets(shingles, counts)


class Sketcher:
    """Builds one row of registers per text from hashed shingles; all zeros if it has none."""

    def __init__(self):
        sort_keys = mix64(
            np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + GOLDEN_GAMMA
        )
        self._lenders = np.argsort(sort_keys.reshape(REGISTERS, REGISTERS), axis=0)

    def __call__(self, sets: ShingleSets) -> np.ndarray:
        sizes = np.diff(sets.bounds)
        slots = parent_indices(sizes) * REGISTERS + (
            sets.values >> 64 - _BUCKET_BITS
        ).view(np.int64)
        min_idx = np.flatnonzero(run_start_mask(slots))
        fraction, exponent = np.frexp(
            (sets.values[min_idx] << _BUCKET_BITS >> 11 | 1) / 2**53
        )
        mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
        raw = np.zeros(len(sizes) * REGISTERS, np.uint16)
        raw[slots[min_idx]] = np.minimum(1 - exponent, 31) << _MANTISSA_BITS | mantissa

        registers = raw.copy()
        empty = np.flatnonzero((raw == 0) & np.repeat(sizes > 0, REGISTERS))
        for source_buckets in self._lenders:
            if not len(empty):
                break
            bucket = empty & REGISTERS - 1
            fill_values = raw[empty - bucket + source_buckets[bucket]]
            registers[empty] = fill_values | _DENSIFIED_FLAG
            empty = empty[fill_values == 0]
        return registers.reshape(-1, REGISTERS)


def estimate_jaccard(
    query: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's estimated Jaccard similarity to ``query`` and the bucket count used.

    Different shingles can collide on the same register value. For each collision, 1023 buckets are
    expected to match on leading zeros only, so these partial matches are used to correct the bias.
    """
    query_filled = query < _DENSIFIED_FLAG
    candidate_filled = candidates < _DENSIFIED_FLAG
    diff = query ^ candidates
    both_filled = query_filled & candidate_filled
    n_equal = np.count_nonzero(both_filled & (diff == 0), axis=1)
    n_partial = (
        np.count_nonzero(both_filled & (diff < 1 << _MANTISSA_BITS), axis=1) - n_equal
    )
    n_buckets = np.maximum(np.count_nonzero(query_filled | candidate_filled, axis=1), 1)
    return (n_equal - n_partial / ((1 << _MANTISSA_BITS) - 1)) / n_buckets, n_buckets


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for a similarity ``threshold``.

    A candidate pair must match on at least ``min_shared`` bands of ``rows`` registers each.
    """

    threshold: float
    rows: int
    min_shared: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Return the strictest banding, of up to five rows, within the false negative limit."""
        for rows in range(5, 0, -1):
            bands, p_match = REGISTERS // rows, threshold**rows
            pmf = (
                comb(bands, n) * p_match**n * (1 - p_match) ** (bands - n)
                for n in range(bands)
            )
            if min_shared := sum(cdf <= _MISS_PROBABILITY for cdf in accumulate(pmf)):
                return cls(threshold, rows, min_shared)
        raise ValueError(f"A similarity of {threshold} is too low for sketches to find")

    @property
    def bands(self) -> int:
        return REGISTERS // self.rows

    def band_hashes(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per sketch and band."""
        banded = registers[:, : self.bands * self.rows].astype(np.uint64).ravel()
        return hash_ngrams(banded, self.rows)[:: self.rows].reshape(-1, self.bands)

    def worth_verifying(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates whose similarity to ``query`` may reach the threshold."""
        estimate, n_buckets = estimate_jaccard(query, candidates)
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / n_buckets)
        return estimate >= self.threshold - _ESTIMATE_MARGIN * std_error
