"""Word shingles and their SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SIZE = 1 << 16


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of ``width``-word shingles. A shorter text's words form one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    shingle_count = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:shingle_count]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            _splitmix64_finalize(shingles)
            + word_hashes[offset : offset + shingle_count]
        )
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class SetSketch:
    """A sketch whose registers each hold the elements' minimum exponential draw, quantized to a power of ``base``.

    The probability that two sets match in a register is at least their Jaccard similarity. With the defaults,
    a pair with similarity 0.75 shares no LSH band about five times in a million.
    """

    bands: int = 32
    band_width: int = 4
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        return self.bands * self.band_width

    def registers(self, elements: np.ndarray) -> np.ndarray:
        """Compute the 16-bit registers for a set of hashes. Large sets are sketched in blocks and merged."""
        block_sketches = (
            self._sketch_block(elements[start : start + _BLOCK_SIZE])
            for start in range(0, len(elements), _BLOCK_SIZE)
        )
        return reduce(self.merge, block_sketches, np.zeros(self.size, "<u2"))

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of a query set to each candidate from their registers and set sizes.

        Maximizes the joint likelihood of the counts of greater, smaller and equal registers, using a
        closed form that holds for a base near 1.
        """
        n_greater = (query > candidates).sum(axis=1)
        n_smaller = (query < candidates).sum(axis=1)
        u = query_size / (query_size + candidate_sizes)
        v = candidate_sizes / (query_size + candidate_sizes)
        u_term = u**2 * (self.size - n_greater)
        v_term = v**2 * (self.size - n_smaller)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * n_greater * n_smaller * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * self.size * u * v)

    def lowest_estimate(self, similarity: float) -> float:
        """Return a bound five standard errors below a true ``similarity``; its estimate is almost never lower."""
        return (
            similarity
            - 5 * math.sqrt(similarity * (1 - similarity) / self.size)
            - 1 / self.size
        )

    def _sketch_block(self, elements: np.ndarray) -> np.ndarray:
        """Sketch one block. Each element generates exponentially spaced points, each hashed to a register.

        The points are increasing, so an element is pruned once it can no longer lower any register's minimum.
        """
        minima = np.full(self.size, np.inf)
        last_points = np.zeros(len(elements))
        draw_indices = np.arange(
            math.ceil(8 * self.size / len(elements)), dtype=np.uint64
        )
        while len(elements):
            bits = _splitmix64_finalize(
                elements + _GOLDEN_GAMMA * draw_indices[:, None]
            )
            points = -np.log(((bits >> np.uint64(16)).astype(np.int64) + 0.5) / 2.0**48)
            points[0] += last_points
            np.cumsum(points, axis=0, out=points)
            np.minimum.at(
                minima, (bits.astype(np.uint16) % self.size).ravel(), points.ravel()
            )
            is_active = points[-1] < minima.max()
            elements = elements[is_active]
            last_points = points[-1][is_active]
            draw_indices = draw_indices + np.uint64(len(draw_indices))
        levels = np.floor(
            1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
        )
        return np.clip(levels, 0, 0xFFFF).astype("<u2")


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
