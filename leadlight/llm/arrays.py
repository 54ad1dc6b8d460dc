"""Hashing and ragged-array helpers for the vectorised work inside tasks."""

from collections.abc import Sequence

import numpy as np

SPACE = 0x20

_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, as the SplitMix64 generator does."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches starts when they are laid end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    return np.concatenate(
        [np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    )


def min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The least value of each group, where groups are numbered from 0."""
    least = np.full(groups.max(initial=0) + 1, values.max(initial=0))
    np.minimum.at(least, groups, values)
    return least


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose element i is the little-endian number in bytes i to i + 7 of `data`."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def hash_words(
    texts: Sequence[bytes], folding: bytes, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, with `padding` zeros after each text, and the word counts.

    Words are what lies between spaces once `folding`, a `bytes.translate` table, has been applied.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(folding)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    eights = sliding_uint64_view(data)
    hashes = splitmix64(
        eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    longer = np.flatnonzero(lengths > 8)
    n_more = (lengths[longer] - 1) // 8
    word = np.repeat(longer, n_more)
    skipped = 8 * concat_ranges(1, n_more)
    more = (
        eights[starts[word] + skipped]
        & _BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    np.add.at(hashes, word, splitmix64(more ^ splitmix64(skipped)))

    words_before_end = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    padded = np.insert(hashes, np.repeat(words_before_end, padding), 0)
    return padded, np.diff(words_before_end, prepend=0)
