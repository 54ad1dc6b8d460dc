"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the step and symbol decides whether to
advance. Walks over similar sequences diverge at an edit and quickly realign, so a small edit
distance maps to a small Hamming distance. Each hash table then samples a few steps of one walk.
"""

from dataclasses import dataclass

import numpy as np

# Symbols are 32-bit integers. Walks never advance past this one, so it terminates and pads sequences.
END = 0

_TABLES_PER_WALK, _SAMPLES_PER_TABLE = 4, 3
# Each table samples within one window, because distant steps of a long walk are rarely all aligned.
_WINDOW_STEPS = 36
_FEWEST_WALKS, _TRIALS = 16, 1000
_STEPS_PER_BATCH = 2**21


@dataclass(frozen=True)
class WalkHashes:
    """An LSH family: each walk's random multipliers (`coins`) and each table's sampled steps."""

    coins: np.ndarray
    sampled_steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def drawn(cls, length: int, n_walks: int, rng: np.random.Generator) -> "WalkHashes":
        """Generate random hash tables covering the expected walk length for `length` symbols."""
        n_steps = 2 * length
        shape = (_SAMPLES_PER_TABLE, n_walks * _TABLES_PER_WALK)
        window_size = min(n_steps, _WINDOW_STEPS)
        offsets = (
            (np.arange(shape[0])[:, None] + rng.random(shape)) * window_size / shape[0]
        )
        window_starts = rng.integers(n_steps - window_size + 1, size=shape[1])
        return cls(
            coins=rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1,
            sampled_steps=window_starts + offsets.astype(int),
            weights=rng.integers(2**64, size=(*shape, 1), dtype=np.uint64),
        )

    @classmethod
    def for_recall(
        cls, min_length: int, max_length: int, n_edits: int, recall: float
    ) -> "WalkHashes":
        """Build enough hash tables to reach `recall` on simulated copies with `n_edits` edits."""
        rng = np.random.default_rng([min_length, max_length])
        sources = rng.integers(
            1, 2**32, (_TRIALS, max_length + n_edits + 1), dtype=np.uint32
        )
        sources[:, max_length:] = END
        copies = np.stack(
            [
                _apply_random_edits(source, max_length, n_edits, rng)
                for source in sources
            ]
        )
        starts = np.arange(_TRIALS) * sources.shape[1]
        n_walks = _FEWEST_WALKS
        while True:
            family = cls.drawn(min_length, n_walks, rng)
            n_matched = 0
            for batch in family.portions(starts):
                matches = family.keys(sources.ravel(), batch) == family.keys(
                    copies.ravel(), batch
                )
                n_matched += matches.any(axis=0).sum()
            # Reserve half of the allowed false negative rate as a margin for simulation error.
            if 1 - n_matched / _TRIALS <= (1 - recall) / 2:
                return family
            n_walks = n_walks * 3 // 2

    def portions(self, starts: np.ndarray) -> list[np.ndarray]:
        """Split `starts` into batches to limit the memory used by `keys`."""
        batch_size = max(1, _STEPS_PER_BATCH // self.coins.size)
        return [starts[i : i + batch_size] for i in range(0, len(starts), batch_size)]

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute hash keys, with one row per table and one column per sequence in `starts`."""
        n_steps, n_walks, _ = self.coins.shape
        positions = np.tile(starts, (n_walks, 1))
        embedded = np.empty((n_steps, *positions.shape), np.uint32)
        for step, multiplier in enumerate(self.coins):
            embedded[step] = symbols.take(positions)
            positions += (embedded[step] * multiplier) >> 31
        table_to_walk = np.arange(n_walks * _TABLES_PER_WALK) % n_walks
        return (embedded[self.sampled_steps, table_to_walk] * self.weights).sum(axis=0)


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`.

    Uses exact bit-parallel dynamic programming (Myers, 1999). Ties go to the earliest end offset.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        matches = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & mask
        horiz_pos = vert_neg | mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit) - (horiz_neg >> high_bit)
        vert_pos = mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = diag_zero & horiz_pos << 1
        if distance < best[0]:
            best = distance, end
    return best


def _apply_random_edits(
    source: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of `source` with `n_edits` random deletions, substitutions or insertions."""
    repeats = np.ones(len(source), int)
    edit_idx = rng.choice(length, n_edits, replace=False)
    repeats[edit_idx] = rng.integers(3, size=n_edits)
    copy = np.repeat(source, repeats)
    changed_idx = (np.cumsum(repeats) - repeats)[edit_idx[repeats[edit_idx] > 0]]
    copy[changed_idx] = rng.integers(1, 2**32, len(changed_idx), dtype=np.uint32)
    return np.append(copy, np.full(n_edits, END, np.uint32))[: len(source)]
