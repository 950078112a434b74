"""Vectorized tokenization and hashing, and a cache for expensive per-word computations."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundshift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    segment_sum,
)
from groundshift.llm.scripts import CODE_POINTS, SCRIPTS, build_script_lookup

# Longer letter sequences are split into words of at most this length.
MAX_WORD_LETTERS = 64


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``bounds`` holds the offsets of each text."""

    words: pa.Array
    bounds: np.ndarray


@dataclass(frozen=True)
class WordsWithOffsets(Words):
    """Words with their code point offsets in the source text and the character following each.

    ``letters`` holds the concatenated code points of all words.
    """

    starts: np.ndarray
    ends: np.ndarray
    following: np.ndarray
    letters: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return Words(words, bounds)
    return Words(words.filter(non_empty), sizes_to_offsets(non_empty)[bounds])


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def spaced_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad words with spaces, and return the code points and the word index of each."""
    joined = pc.binary_join(to_list_array(words, np.array([0, len(words)])), " ")[
        0
    ].as_py()
    points = code_points(f" {joined} " if len(words) else " ")
    return points, np.cumsum(points == ord(" ")) - 1


class LetterSplitter:
    """Tokenizes texts into lowercase, single-script words. Each Han character is its own word."""

    def __init__(self, keep_digits: bool = False):
        self._scripts = build_script_lookup()
        if keep_digits:
            self._scripts[ord("0") : ord("9") + 1] = SCRIPTS.index("Latin")
        self._lower = np.array(
            [ord(chr(p).lower()[0]) for p in range(CODE_POINTS)], np.uint32
        )

    def __call__(self, texts: pa.Array) -> WordsWithOffsets:
        points = code_points("\n".join(texts.to_pylist()) + "\n")
        scripts = self._scripts.take(points, mode="clip")
        starts, ends = self._runs(scripts)

        lowered = self._lower.take(points[scripts > 0])
        utf8_bytes = lowered.tobytes().decode("utf-32-le").encode()
        letter_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
        )
        offsets = letter_offsets[sizes_to_offsets(ends - starts)].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, utf8_bytes))
        )

        text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        bounds = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return WordsWithOffsets(
            words,
            bounds,
            starts - base_offsets,
            ends - base_offsets,
            points[ends],
            lowered,
        )

    def first_scripts(self, spaced_points: np.ndarray) -> np.ndarray:
        """Return the script ID of each word in the output of ``spaced_code_points``."""
        return self._scripts.take(
            spaced_points[1:][spaced_points[:-1] == ord(" ")], mode="clip"
        )

    @staticmethod
    def _runs(scripts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        script_changed = np.diff(scripts, prepend=np.uint8(0)) != 0
        boundaries = np.flatnonzero(script_changed | (scripts == SCRIPTS.index("Han")))
        start_idx = np.flatnonzero(scripts[boundaries])
        starts = boundaries[start_idx]
        ends = boundaries[start_idx + 1]
        if (ends - starts).max(initial=0) > MAX_WORD_LETTERS:
            num_chunks = -((starts - ends) // MAX_WORD_LETTERS)
            starts = (
                np.repeat(starts, num_chunks)
                + concat_ranges(0, num_chunks) * MAX_WORD_LETTERS
            )
            ends = np.minimum(np.repeat(ends, num_chunks), starts + MAX_WORD_LETTERS)
        return starts, ends


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across machines."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    padded = data.to_pybytes() + bytes(8)
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = mix64(u64_view[starts] & masks.take(sizes, mode="clip")) + sizes.view(
        np.uint64
    )

    long_idx = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, extra_block_counts)
    block_offsets = concat_ranges(1, extra_block_counts) * 8
    blocks = u64_view[starts[word_idx] + block_offsets] & masks.take(
        sizes[word_idx] - block_offsets, mode="clip"
    )
    blocks = mix64(mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_idx] += segment_sum(blocks, sizes_to_offsets(extra_block_counts))
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    ngram_hashes = hashes
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
        )
    return mix64(ngram_hashes)


class WordCache:
    """Memoizes ``compute`` per word. The cache is cleared once it exceeds ``max_bytes``."""

    _SLOT_BITS = 23

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._rows = np.zeros(1 << self._SLOT_BITS, np.int32)
        self._words = pa.array(["a"])
        self._values = self._compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        encoded = pc.dictionary_encode(words)
        distinct = encoded.dictionary.cast(pa.string())
        slots = hash_words(distinct) >> (64 - self._SLOT_BITS)
        rows = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), distinct))
        if len(misses):
            new_words = distinct.take(misses)
            rows[misses] = self._rows[slots[misses]] = len(self._words) + np.arange(
                len(misses)
            )
            self._values = pa.concat_arrays([self._values, self._compute(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(rows).take(encoded.indices)
