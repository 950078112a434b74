"""A string subsequence kernel and a support vector machine on its Nyström approximation.

Input strings, called words here, contain no spaces. Similarity is measured by shared gapped
trigrams: three characters in the same order, including the word boundaries. Each skipped character
decays the weight of a match (Lodhi et al., "Text classification using string kernels", 2002). The
kernel is normalized so that a word's similarity to itself is 1.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundshift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sum,
)
from groundshift.llm.words import spaced_code_points

GAP_DECAY = 0.7
MAX_SKIPPED = 2

# Each subsequence is packed into one sort key: 12 bits of word index, 48 of hash, 4 of gap count.
_WORDS_PER_BATCH = 1 << 12
_HASH_BITS = 48

_NEWTON_STEPS = 30

# Maximum number of characters the prefilter distinguishes. Its table has one entry per trigram.
_SCREEN_CHARACTERS = 127


def _gapped_trigrams(words: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield word indices, the skipped character count and trigrams packed as 21-bit code points."""
    code_points, point_word_ids = spaced_code_points(words)
    code_points = code_points.astype(np.uint64)
    for skipped in range(MAX_SKIPPED + 1):
        span = skipped + 2
        starts = np.flatnonzero(point_word_ids[:-span] == point_word_ids[span - 1 : -1])
        endpoints = code_points[starts] << 42 | code_points[starts + span]
        word_ids = point_word_ids[starts].view(np.uint64)
        for middle in range(1, span):
            yield word_ids, skipped, endpoints | code_points[starts + middle] << 21


def _hash_trigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams * GOLDEN_GAMMA >> 64 - _HASH_BITS


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct subsequence's word index, hash and weight, L2-normalized per word."""
    sort_keys = [
        word_ids << _HASH_BITS + 4 | _hash_trigrams(trigrams) << 4 | skipped
        for word_ids, skipped, trigrams in _gapped_trigrams(words)
    ]
    packed = np.sort(np.concatenate(sort_keys))
    starts = np.flatnonzero(run_start_mask(packed >> 4))
    decays = GAP_DECAY ** np.arange(MAX_SKIPPED + 1)
    weights = np.add.reduceat(decays[(packed & 15).view(np.int64)], starts)
    word_ids, hashes = np.divmod((packed[starts] >> 4).view(np.int64), 1 << _HASH_BITS)
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


def _iter_word_batches(words: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch_slice = slice(start, min(start + _WORDS_PER_BATCH, len(words)))
        yield batch_slice, words[batch_slice]


class Landmarks:
    """An inverted index of 1 to 4096 reference words, keyed by subsequence."""

    def __init__(self, words: pa.Array):
        if not 0 < len(words) <= _WORDS_PER_BATCH:
            raise ValueError(f"There must be 1 to {_WORDS_PER_BATCH} landmarks")
        self.words = words
        landmark_ids, hashes, weights = _subsequence_features(words)
        order = np.argsort(hashes)
        self._hashes, self._sizes = np.unique(hashes, return_counts=True)
        self._bounds = sizes_to_offsets(self._sizes)
        self._landmark = landmark_ids[order]
        self._weights = weights[order]

    def _shared(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, index entry and weight of each subsequence found in a landmark."""
        word_ids, hashes, weights = _subsequence_features(words)
        entries = pc.index_in(hashes, pa.array(self._hashes)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(entries >= 0)
        return word_ids[matched], entries[matched], weights[matched]

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        values = np.empty((len(words), len(self.words)), np.float32)
        for batch_slice, batch in _iter_word_batches(words):
            word_ids, entries, weights = self._shared(batch)
            sizes = self._sizes[entries]
            postings = concat_ranges(self._bounds[entries], sizes)
            flat_indices = (
                np.repeat(word_ids, sizes) * len(self.words) + self._landmark[postings]
            )
            products = np.repeat(weights, sizes) * self._weights[postings]
            values[batch_slice] = np.bincount(
                flat_indices, products, values[batch_slice].size
            ).reshape(len(batch), -1)
        return values

    def closeness(self, words: pa.Array) -> np.ndarray:
        """Return each word's maximum kernel value over all landmarks."""
        return np.concatenate(
            [self.kernel(batch).max(axis=1) for _, batch in _iter_word_batches(words)]
        )

    def _entry_weights(self, coefficients: np.ndarray) -> np.ndarray:
        return segment_sum(self._weights * coefficients[self._landmark], self._bounds)

    def subsequence_weights(
        self, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the landmark subsequences as rows of code points, and the weighted sum of each."""
        trigrams = np.unique(
            np.concatenate([packed for *_, packed in _gapped_trigrams(self.words)])
        )
        entries = np.searchsorted(self._hashes, _hash_trigrams(trigrams).view(np.int64))
        code_points = trigrams.view(np.int64)[:, None] >> [42, 21, 0] & (1 << 21) - 1
        return code_points, self._entry_weights(coefficients)[entries]

    def weighted_kernel(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients``.

        The cost per word does not depend on the number of landmarks.
        """
        entry_weights = self._entry_weights(coefficients)
        values = np.empty(len(words))
        for batch_slice, batch in _iter_word_batches(words):
            word_ids, entries, weights = self._shared(batch)
            values[batch_slice] = np.bincount(
                word_ids, weights * entry_weights[entries], len(batch)
            )
        return values


@dataclass(frozen=True)
class KernelClassifier:
    """A binary word classifier. A margin above 0 indicates the positive class."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        return self.landmarks.weighted_kernel(words, self.coefficients) + self.bias


class SubstringPrefilter:
    """Rejects substrings that cannot have a positive margin, in constant time per substring.

    A margin is a sum over subsequences divided by a norm, which is smallest when no subsequence
    repeats. Prefix sums over the text give the sum, and the substring length bounds the norm.
    """

    def __init__(self, classifier: KernelClassifier):
        code_points, weights = classifier.landmarks.subsequence_weights(
            classifier.coefficients
        )
        alphabet = np.unique(code_points)
        self._bias = classifier.bias
        self._base = min(len(alphabet), _SCREEN_CHARACTERS) + 1
        self._codes = np.zeros(alphabet[-1] + 2, np.int32)
        self._codes[alphabet] = np.arange(len(alphabet)) % _SCREEN_CHARACTERS + 1
        self._table = np.zeros(self._base**3, np.float32)
        # If character codes collide, drop negative weights to guarantee an upper bound.
        weights = weights if len(alphabet) <= _SCREEN_CHARACTERS else weights.clip(0)
        np.add.at(
            self._table,
            self._codes[code_points] @ self._base ** np.arange(3)[::-1],
            weights,
        )

    def _weight(self, span: list[np.ndarray]) -> np.ndarray:
        """Sum the weights of subsequences running from the first to the last code of ``span``."""
        endpoints = span[0] * self._base**2 + span[-1]
        total = sum(
            self._table.take(endpoints + middle * self._base) for middle in span[1:-1]
        )
        return total * GAP_DECAY ** (len(span) - 3)

    def over(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> Callable[..., np.ndarray]:
        """Build a predicate for whether the margin between two ``boundaries`` may be positive."""
        max_span = MAX_SKIPPED + 2
        space = self._codes[ord(" ")]
        codes = np.pad(self._codes.take(code_points, mode="clip"), (0, max_span))
        after, before = (
            [codes[boundaries + n] for n in offsets]
            for offsets in (range(max_span), range(-max_span, 0))
        )
        start_scores, end_scores = np.zeros((2, len(boundaries)))
        for span in range(2, max_span + 1):
            prefix_sums = np.zeros(len(code_points) + 1)
            prefix_sums[1:] = self._weight(
                [codes[n : n + len(code_points)] for n in range(span + 1)]
            )
            np.cumsum(prefix_sums, out=prefix_sums)
            start_scores += (
                self._weight([space, *after[:span]]) - prefix_sums[boundaries]
            )
            end_scores += self._weight([*before[-span:], space]) + prefix_sums.take(
                boundaries - span, mode="clip"
            )

        def may_be_positive(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            lengths = boundaries[end] - boundaries[start]
            squares = (
                (n + 1) * GAP_DECAY ** (2 * n) * (lengths - n)
                for n in range(MAX_SKIPPED + 1)
            )
            threshold = -self._bias * np.sqrt(np.abs(sum(squares))) - 1e-3
            return (lengths < max_span) | (
                np.maximum(start_scores[start] + end_scores[end], 0) >= threshold
            )

        return may_be_positive


def fit_kernel_classifier(
    landmarks: Landmarks, words: pa.Array, labels: np.ndarray, costs: np.ndarray
) -> KernelClassifier:
    """Fit a squared hinge loss SVM on the words' Nyström features.

    Minimizes ``|w|² + Σ cost · max(0, 1 - label · margin)²``, where each label is -1 or 1.
    Each Newton step solves a least-squares problem on the words inside the margin (Chapelle,
    "Training a support vector machine in the primal", 2007).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.kernel(landmarks.words).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    for batch_slice, batch in _iter_word_batches(words):
        features[batch_slice, :-1] = landmarks.kernel(batch) @ whitening.astype(
            np.float32
        )

    support = np.ones(len(words), bool)
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(features.shape[1])
        rhs = np.zeros(features.shape[1])
        for batch_slice, _ in _iter_word_batches(words):
            rows = batch_slice.start + np.flatnonzero(support[batch_slice])
            weighted = features[rows].T * costs[rows].astype(np.float32)
            hessian += weighted @ features[rows]
            rhs += weighted @ labels[rows]
        weights = np.linalg.solve(hessian, rhs)
        prev_support = support
        support = labels * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(support, prev_support):
            break
    return KernelClassifier(landmarks, whitening @ weights[:-1], float(weights[-1]))
