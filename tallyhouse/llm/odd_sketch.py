"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014). Each MinHash
sample flips one bit of the sketch. Shared samples cancel in the XOR of two sketches, so its population count measures
only the symmetric difference. The smaller the difference, the more precise the estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, splitmix64_hash


@dataclass(frozen=True)
class OddSketcher:
    """Builds sketches for finding sets whose Jaccard similarity is at least `percent`.

    A pair exactly at the threshold shares no band with probability at most `miss_rate`, and is filtered out only if the
    Hamming distance of its sketches is more than `deviations` standard deviations above the mean. Both false negative
    rates fall steeply above the threshold.
    """

    percent: int = 75
    samples: int = 256
    bits: int = 512
    miss_rate: float = 2e-6
    deviations: float = 5.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.bits % 64
            or self._band_miss_rate(1) > self.miss_rate
        ):
            raise ValueError(
                "Give a percent from 1 to 100, a multiple of 64 bits, and enough samples for the percent."
            )

    def _band_miss_rate(self, band_rows: int) -> float:
        return (1 - (self.percent / 100) ** band_rows) ** (self.samples // band_rows)

    @property
    def band_rows(self) -> int:
        """The maximum number of samples per band that satisfies `miss_rate`."""
        return max(
            rows
            for rows in range(1, self.samples + 1)
            if self._band_miss_rate(rows) <= self.miss_rate
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact comparison."""
        threshold = self.percent / 100
        load = 4 * self.samples * (1 - threshold) / self.bits
        minhash_var = (
            4 * self.samples * threshold * (1 - threshold) * math.exp(-2 * load)
        )
        sketch_var = self.bits / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
        max_distance = self.bits / 2 * (
            1 - math.exp(-load)
        ) + self.deviations * math.sqrt(minhash_var + sketch_var)
        return float(self._similarity(np.array(math.ceil(max_distance))))

    def sign(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and the sketches (packed into 64-bit words), each with one row per set."""
        minhashes = self._samples(sets)
        n_sets = len(sets.lengths)
        band_rows = self.band_rows
        bands = (
            minhashes[: self.samples // band_rows * band_rows]
            .reshape(-1, band_rows, n_sets)
            .sum(axis=1)
        )
        bit_indices = (minhashes % self.bits).view(np.int64) + self.bits * np.arange(
            n_sets
        )
        parity = (
            np.bincount(bit_indices.ravel(), minlength=self.bits * n_sets).astype(
                np.uint8
            )
            & 1
        )
        return bands.view(np.int64).T, np.packbits(parity).view(np.int64).reshape(
            n_sets, -1
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of packed sketches."""
        return self._similarity(
            np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
        )

    def _similarity(self, hamming_distance: np.ndarray) -> np.ndarray:
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.bits,
            math.exp(-4 * self.samples / self.bits),
        )
        return 1 + self.bits / (4 * self.samples) * np.log(parity_bias)

    def _samples(self, sets: RaggedArray) -> np.ndarray:
        """Compute MinHash samples: each set's minimum under each permutation, hashed with the permutation ID."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        elements = sets.values.astype(np.uint32) | 1
        nonempty_rows = np.flatnonzero(sets.lengths)
        starts = sets.offsets[nonempty_rows]
        permuted = np.empty_like(elements)
        minima = np.zeros((self.samples, len(sets.lengths)), np.uint64)
        minima[:, nonempty_rows] = [
            np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
            for multiplier in splitmix64_hash(permutation_ids).astype(np.uint32) | 1
        ]
        return splitmix64_hash(minima | permutation_ids[:, None] << 32)
