"""Content-defined chunking, so a repeated passage produces the same chunks wherever it appears.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the shorter
substring in it with the smallest hash, so equal windows have equal anchors. Consecutive windows
sharing an anchor form a run, a few runs form a chunk, and each window belongs to exactly one chunk.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from leadlight.llm.arrays import (
    sliding_uint64_view,
    differs_from_previous,
    splitmix64,
    start_offsets,
)

# Number of bits needed to store a window's offset within its chunk.
OFFSET_BITS = 8
MIN_WINDOW_BYTES = 8

_ANCHOR_WORDS, _ANCHOR_CHOICES = 3, 64
# Batch size for anchor selection, chosen so a batch fits in CPU cache and its offsets in 16 bits.
_WINDOWS_PER_BATCH = 2**15
_RUNS_PER_CHUNK = 5
# Minimum gap between content-defined boundaries, and the gap that forces a split, both in windows.
_LEAST_DISTANCE, _FORCED_DISTANCE = 16, 160


class Runs(NamedTuple):
    """Runs for a batch of texts. Each run covers the windows of `data` in [`first`, `end`)."""

    data: bytes
    window: int
    first: np.ndarray
    end: np.ndarray
    text: np.ndarray
    offset: np.ndarray
    anchor: np.ndarray

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes covered by each range of windows. Adjacent ranges share bytes."""
        bounds = zip(starts.tolist(), (ends + self.window - 1).tolist())
        return [self.data[start:stop] for start, stop in bounds]


class Chunks(NamedTuple):
    """Chunks and their runs for a batch of texts."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    digests: np.ndarray
    run_anchor: np.ndarray
    run_chunk: np.ndarray
    run_offset: np.ndarray
    run_windows: np.ndarray


def split_into_runs(
    texts: Sequence[bytes], window: int, fine_grained: bool = False
) -> Runs:
    """Split texts of at least `window` bytes into runs wherever the anchor changes.

    With `fine_grained`, an anchor spans nearly its whole window, so few distinct windows share one.
    """
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    text_starts = start_offsets(lengths)
    anchor_bytes = max(
        8, window - 1 if fine_grained else 8 * min(_ANCHOR_WORDS, window // 16)
    )
    word_starts = [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]
    anchor_offsets = _find_anchor_offsets(data, window, word_starts)
    is_start = differs_from_previous(anchor_offsets)
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(
        np.r_[starts[1:], len(anchor_offsets)],
        (text_starts + lengths - window + 1)[text_idx],
    )
    starts, ends, text_idx = (
        values[ends > starts] for values in (starts, ends, text_idx)
    )
    words = sliding_uint64_view(data)
    positions = anchor_offsets[starts].astype(np.int64)
    anchor_hashes = np.uint64(0)
    for word_start in word_starts:
        anchor_hashes = splitmix64(anchor_hashes + words[positions + word_start])
    return Runs(
        data,
        window,
        starts,
        ends,
        text_idx,
        starts - text_starts[text_idx],
        anchor_hashes,
    )


def split_into_chunks(texts: Sequence[bytes], window: int) -> Chunks:
    """Split texts of at least `window` bytes into chunks at run boundaries chosen by anchor hash."""
    runs = split_into_runs(texts, window)
    is_start = differs_from_previous(runs.text)
    candidates = np.flatnonzero(runs.anchor % _RUNS_PER_CHUNK == 0)
    is_start[
        candidates[
            np.diff(runs.first[candidates], prepend=-_LEAST_DISTANCE) >= _LEAST_DISTANCE
        ]
    ] = True
    is_start |= differs_from_previous(
        (runs.first - runs.first[is_start][np.cumsum(is_start) - 1]) // _FORCED_DISTANCE
    )
    starts = runs.first[is_start]
    ends = runs.end[np.roll(is_start, -1)]
    chunk_idx = np.cumsum(is_start) - 1
    digests = b"".join(map(xxhash.xxh3_128_digest, runs.contents(starts, ends)))
    return Chunks(
        text=runs.text[is_start],
        start=runs.offset[is_start],
        length=ends - starts + window - 1,
        digests=np.frombuffer(digests, np.int64).reshape(-1, 2).T,
        run_anchor=runs.anchor,
        run_chunk=chunk_idx,
        run_offset=runs.first - starts[chunk_idx],
        run_windows=runs.end - runs.first,
    )


def _find_anchor_offsets(
    data: bytes, window: int, word_starts: Sequence[int]
) -> np.ndarray:
    """Return each window's anchor offset. An anchor consists of 8-byte words at `word_starts`."""
    anchor_bytes = word_starts[-1] + 8
    n_candidates = min(_ANCHOR_CHOICES, window - anchor_bytes + 1)
    uint32_view = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    anchor_offsets = np.empty(len(data) - window + 1, np.uint32)
    positions = np.arange(_WINDOWS_PER_BATCH + n_candidates, dtype=np.uint32)
    for start in range(0, len(anchor_offsets), _WINDOWS_PER_BATCH):
        n_substrings = (
            min(_WINDOWS_PER_BATCH, len(anchor_offsets) - start) + n_candidates - 1
        )
        half_words = uint32_view[start : start + n_substrings + anchor_bytes - 4].copy()
        half_words *= np.uint32(0x9E3779B1)
        half_words ^= half_words >> 15
        word_hashes = half_words[:-4] * np.uint32(0x85EBCA6B) + half_words[4:]
        hashes = np.zeros(n_substrings, np.uint32)
        for word_start in word_starts:
            hashes += word_hashes[word_start : word_start + n_substrings]
            hashes *= np.uint32(0xC2B2AE35)

        # Pack the position into the low 16 bits so a sliding minimum picks the leftmost hash on ties.
        hashes &= np.uint32(0xFFFF0000)
        hashes |= positions[:n_substrings]
        covered = 1
        while step := min(covered, n_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchor_offsets[start : start + len(hashes)] = (hashes & 0xFFFF) + start
    return anchor_offsets
