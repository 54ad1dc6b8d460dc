"""Shingle sets and segment partitioning for set similarity joins (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in a bounded number of shingles. Partition the shingle universe into
segments and weight each segment 0, 1 or 2, with a total above that bound. By the pigeonhole
principle the two sets then differ, in some segment, by less than its weight: their subsets there
are equal, or one is the other with one shingle deleted. Sets of similar size are grouped into a
band, whose segment count is chosen for that size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import xxhash

from leadlight.llm.arrays import (
    hash_words,
    differs_from_previous,
    splitmix64,
    concat_ranges,
    start_offsets,
)

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_SMALLEST_BAND, _BAND_RATIO = 8, 1.5
# Use more segments than the bound requires so that each set can choose which ones to probe.
_SEGMENT_COUNT_FACTOR = 1.1


class ShingleSets(NamedTuple):
    """A batch of sorted sets of 64-bit shingle hashes, concatenated into one array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: Sequence[bytes], n_words: int) -> "ShingleSets":
        """Build shingles of `n_words` words, ignoring ASCII case. A shorter text is one shingle."""
        word_hashes, word_counts = hash_words(
            texts, _NORMALIZATION_TABLE, padding=n_words
        )
        weights = splitmix64(np.arange(n_words)) | 1
        n_windows = len(word_hashes) - n_words + 1
        ngrams = sum(
            word_hashes[shift : shift + n_windows] * weight
            for shift, weight in enumerate(weights)
        )
        sizes = np.maximum(word_counts - n_words + 1, word_counts > 0)
        multisets = cls(
            splitmix64(
                ngrams[concat_ranges(start_offsets(word_counts + n_words), sizes)]
            ),
            sizes,
        )
        for shingles in multisets.each():
            shingles.sort()
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_distinct = differs_from_previous(multisets.shingles) | differs_from_previous(
            set_ids
        )
        n_distinct = np.bincount(set_ids[is_distinct], minlength=len(sizes))
        return cls(multisets.shingles[is_distinct], n_distinct)

    def each(self) -> list[np.ndarray]:
        """Return an array view of each set."""
        return np.split(self.shingles, np.cumsum(self.sizes))[:-1]

    def only(self, mask: np.ndarray) -> "ShingleSets":
        """Filter the sets by a boolean mask."""
        return ShingleSets(self.shingles[np.repeat(mask, self.sizes)], self.sizes[mask])

    def digests(self) -> np.ndarray:
        """Return each set's 128-bit hash as two int64 halves, with shape (2, number of sets)."""
        digests = b"".join(
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in self.each()
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2).T


class SegmentedSets(NamedTuple):
    """Sets partitioned into the segments of a size band that may contain matches for them."""

    is_home: bool
    chosen: np.ndarray
    sets: ShingleSets
    largest: np.ndarray
    n_segments: np.ndarray
    subset_keys: np.ndarray
    subset_of_shingle: np.ndarray

    def deletion_keys(self) -> np.ndarray:
        """Return, for each shingle, the key of its subset with that shingle deleted."""
        return self.subset_keys[self.subset_of_shingle] - self.sets.shingles


@dataclass(frozen=True)
class SizeBands:
    """Set size bands for a Jaccard similarity threshold of `percent`."""

    percent: int

    def most_differences(
        self, sizes: np.ndarray, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes still match."""
        return (sizes + candidate_sizes) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for each input size."""
        return sizes * 100 // self.percent

    def largest_in_band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the upper bound of each size's band, which also serves as the band id."""
        return self._ends[np.searchsorted(self._ends, sizes)]

    def visits(self, sets: ShingleSets) -> Iterator[SegmentedSets]:
        """Segment non-empty sets for their own band, and the one below if it may hold a match."""
        band_indices = np.searchsorted(self._ends, sets.sizes)
        for is_own_band, max_sizes in (
            (True, self._ends[band_indices]),
            (False, self._ends[band_indices - 1]),
        ):
            mask = (sets.sizes > 0) & (sets.sizes <= self.largest_partner(max_sizes))
            yield SegmentedSets(
                is_own_band, mask, *self._cut(sets.only(mask), max_sizes[mask])
            )

    def _cut(self, sets: ShingleSets, max_sizes: np.ndarray) -> tuple:
        max_differences = self.most_differences(
            max_sizes, self.largest_partner(max_sizes)
        )
        n_segments = (max_differences * _SEGMENT_COUNT_FACTOR).astype(np.int64) + 2
        segments = (sets.shingles >> 33).view(np.int64) * np.repeat(
            n_segments, sets.sizes
        ) >> 31
        subset_indices = segments + np.repeat(start_offsets(n_segments), sets.sizes)
        # A subset's key is the sum of its shingle hashes plus a hash of its band and segment.
        keys = splitmix64(
            np.repeat(max_sizes << 32, n_segments) + concat_ranges(0, n_segments)
        )
        np.add.at(keys, subset_indices, sets.shingles)
        return sets, max_sizes, n_segments, keys, subset_indices

    @cached_property
    def _ends(self) -> np.ndarray:
        upper_bounds = [0, _SMALLEST_BAND]
        while upper_bounds[-1] < 2**30:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 100 / self.percent))
            )
        return np.array(upper_bounds)
