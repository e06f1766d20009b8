"""Word shingling and min-max hash signatures.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two unbiased samples per permutation. They are drawn without
replacement, so the estimate has slightly lower variance than MinHash with twice the permutations (Ji et al., 2013).
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from parcelback.llm.batches import mix_hash64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with locality-sensitive hashing (LSH) bands for near-duplicate detection.

    Documents are near duplicates if their sets of shingles (`shingle_words` consecutive words) have a Jaccard
    similarity of at least `min_percent` percent.

    A signature has `bands` bands of `band_size` values, with two values per permutation. With the defaults, a pair
    exactly at the threshold has a 5 in a million probability of sharing no band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or self.bands % 2
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, bands even, and min_percent from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted distinct 64-bit hashes of a text's shingles, after lowercasing ASCII letters.

        Words are split on ASCII whitespace. A text shorter than `shingle_words` words yields a single shingle, and
        a text with no words yields none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        shingle_hashes = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        sorted_hashes = np.sort(shingle_hashes)
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minima under each permutation, followed by the maxima."""
        n_permutations = self.bands * self.band_size // 2
        seeds = mix_hash64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            + np.uint64(self.seed)
        )
        multipliers = seeds.astype(np.uint32) | 1
        masks = (seeds >> 32).astype(np.uint32)
        min_hashes = np.full(
            (len(sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        max_hashes = np.zeros_like(min_hashes)
        for min_row, max_row, shingles in zip(min_hashes, max_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)[
                        :, None
                    ]
                    ^ masks
                )
                permuted *= multipliers
                np.minimum(min_row, permuted.min(axis=0), out=min_row)
                np.maximum(max_row, permuted.max(axis=0), out=max_row)
        return np.hstack([min_hashes, max_hashes])

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band together with its index.

        No band contains both the minimum and the maximum of the same permutation.
        """
        bands = self.signatures(sets).reshape(len(sets), self.bands, self.band_size)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        for pos in range(self.band_size):
            keys = mix_hash64(keys + bands[:, :, pos])
        return keys.view(np.int64)
