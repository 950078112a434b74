"""Binary quantization of rotated vectors, with guaranteed bounds on their inner products.

A code holds the sign bits of a randomly rotated vector. Treating the code as a unit vector, the
length of the projection onto it is stored as the alignment (Gao and Long, "RaBitQ", 2024). The
residual has about 0.6 of the original norm, which bounds the cosine error by the Cauchy-Schwarz
inequality. That bound prunes little, so each further layer rotates and quantizes the residual again.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from groundshift.llm.arrays import mix64

# Bits per component of a quantized query. Each bit costs one popcount.
QUERY_BITS = 6

# Conservative bound on an estimate's rounding error, relative to the product of the two norms.
_ROUNDING_TOLERANCE = 1e-9

_MIXING_ROUNDS = 2


class Codes(NamedTuple):
    """Quantized vectors: per-layer ``bits`` and ``alignments``, and the final residual norm."""

    bits: np.ndarray
    alignments: np.ndarray
    residual: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Codes":
        return Codes(*(field[rows] for field in self))


class Probes(NamedTuple):
    """Quantized queries: bit ``planes``, quantization ``steps`` and ``errors``, and the norm."""

    planes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray
    length: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Probes":
        return Probes(*(field[rows] for field in self))


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(flags, axis=-1)).view(np.uint64)


def _hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    width = vectors.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, ::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors / np.sqrt(width)


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizes vectors of size ``dimensions``. Rotations are deterministic across machines."""

    dimensions: int
    layers: int

    @property
    def width(self) -> int:
        """Code width in bits, rounded up to a power of two and at least one 64-bit word."""
        return max(64, 1 << (self.dimensions - 1).bit_length())

    def _rotate(self, vectors: np.ndarray, layer: int) -> np.ndarray:
        """Apply rounds of random sign flips, each followed by a Walsh-Hadamard transform."""
        vectors = np.pad(
            vectors.astype(float), [(0, 0), (0, self.width - vectors.shape[1])]
        )
        for round_idx in range(layer * _MIXING_ROUNDS, (layer + 1) * _MIXING_ROUNDS):
            random_bits = mix64(
                np.arange(self.width, dtype=np.uint64) + round_idx * self.width + 1
            )
            vectors = _hadamard_transform(vectors * np.where(random_bits >> 63, -1, 1))
        return vectors

    def encode(self, vectors: np.ndarray) -> Codes:
        """Quantize the vectors to be indexed into binary codes."""
        bits = []
        alignments = []
        unit_component = 1 / np.sqrt(self.width)
        for layer in range(self.layers):
            vectors = self._rotate(vectors, layer)
            bits.append(_pack_bits(vectors > 0))
            alignments.append(np.abs(vectors).sum(axis=1) * unit_component)
            vectors = vectors - alignments[-1][:, None] * np.where(
                vectors > 0, unit_component, -unit_component
            )
        return Codes(
            np.stack(bits, 1), np.stack(alignments, 1), np.linalg.norm(vectors, axis=1)
        )

    def probe(self, queries: np.ndarray) -> Probes:
        """Rotate the queries for each layer and quantize them to odd multiples of a step size."""
        planes = []
        steps = []
        errors = []
        max_level = (1 << QUERY_BITS) - 1
        for layer in range(self.layers):
            queries = self._rotate(queries, layer)
            step = np.abs(queries).max(axis=1, keepdims=True) / max_level
            levels = np.rint(
                (queries / np.where(step > 0, step, 1) + max_level) / 2
            ).astype(np.int64)
            shifts = np.arange(QUERY_BITS)[::-1, None]
            planes.append(_pack_bits(levels[:, None] >> shifts & 1))
            steps.append(step[:, 0])
            errors.append(
                np.linalg.norm(queries - step * (2 * levels - max_level), axis=1)
            )
        stacked = (np.stack(field, 1) for field in (planes, steps, errors))
        return Probes(*stacked, np.linalg.norm(queries, axis=1))

    def intervals(self, probes: Probes, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query-vector pair."""
        estimates = np.zeros((len(probes.length), len(codes.residual)))
        for layer in range(self.layers):
            code_words = np.ascontiguousarray(codes.bits[:, layer].T)
            weighted_hamming = np.zeros(estimates.shape, np.int32)
            for plane in range(QUERY_BITS):
                weighted_hamming += weighted_hamming
                for query_word, code_word in zip(
                    probes.planes[:, layer, plane].T, code_words
                ):
                    weighted_hamming += np.bitwise_count(
                        query_word[:, None] ^ code_word
                    )
            scale = np.outer(
                probes.steps[:, layer], codes.alignments[:, layer] / self.width**0.5
            )
            estimates += scale * (
                ((1 << QUERY_BITS) - 1) * self.width - 2 * weighted_hamming
            )
        residual_bounds = codes.residual + _ROUNDING_TOLERANCE * codes.alignments.sum(
            axis=1
        )
        error_bounds = (
            np.outer(probes.length, residual_bounds)
            + probes.errors @ codes.alignments.T
        )
        return estimates - error_bounds, estimates + error_bounds
