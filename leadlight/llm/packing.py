"""Bin-pack document pieces into training sequences to minimize padding.

A sequence fits at most two pieces longer than a third of its capacity, so these are paired first:
the largest remaining piece with the largest that still fits. Smaller pieces are then placed using
best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned from the length histogram, whose
size is bounded by the capacity. Each piece is matched to the plan by its rank among pieces of the
same length. The result is equivalent to packing the whole corpus at once.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from leadlight.llm.ranks import rank_by_uniform_key, uniform_hash
from leadlight.llm.tokens import CAPACITY
from leadlight.sources.storage import checkpointed


class Placement(NamedTuple):
    """Assignment of consecutive same-length pieces to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same layout and remaining capacity (`gap`)."""

    gap: int
    first: int
    count: int


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by row hash for determinism, and duplicate rows are placed separately. Existing columns
    with either name are replaced. Empty input gives empty output.
    """
    row = struct("*")
    hashed = checkpointed(
        pieces.drop("sequence_id", "offset").select(
            row.alias("row"), "length", uniform_hash(row).alias("draw")
        )
    )
    plan = plan_packing(
        dict(hashed.groupBy("length").count().take(capacity + 1)), capacity
    )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    placements = pa.Table.from_pylist(
        [placement._asdict() for placement in plan], schema
    )
    return (
        rank_by_uniform_key(hashed, ["length"], "draw", ["row"])
        .join(broadcast(pieces.sparkSession.createDataFrame(placements)), "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter(col("turn").between(0, col("n_pieces") - 1))
        .select(
            "row.*",
            expr("first_sequence + turn div per_sequence").alias("sequence_id"),
            expr("first_offset + turn % per_sequence * row.length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length opens at most three sequence groups and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the plan size is bounded regardless of the piece count.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    packer = _Packer(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large = [length for length in lengths if 3 * length > capacity]
    for length in large:
        packer.match(
            length,
            [other for other in large if other <= min(length, capacity - length)],
        )
    for length in lengths[len(large) :]:
        packer.best_fit(length)
    return packer.plan


class _Packer:
    """Mutable state for building a packing plan."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.plan: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity, self._n_sequences = capacity, 0
        self._by_gap: list[_SequenceGroup] = []

    def match(self, length: int, candidates: list[int]) -> None:
        """Pair large pieces with the first available `candidates`; place the rest individually."""
        for candidate in candidates:
            available = self._left[candidate] // (2 if candidate == length else 1)
            if n_pairs := min(self._left[length], available):
                self._shelve(
                    self._fill(self._fill(self._open(n_pairs), length, 1), candidate, 1)
                )
        if self._left[length]:
            self._shelve(self._fill(self._open(self._left[length]), length, 1))

    def best_fit(self, length: int) -> None:
        """Place each small piece of `length` in the smallest gap that fits, or in a new sequence."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._by_gap, (length,))
            if best_index < len(self._by_gap):
                gap, first, count = self._by_gap.pop(best_index)
            else:
                gap, first, count = self._open(
                    max(1, remaining // (self._capacity // length))
                )
            # The chosen gap remains the best fit until it has no room for another piece.
            per_sequence = min(gap // length, remaining)
            n_used = min(count, remaining // per_sequence)
            self._shelve(
                self._fill(_SequenceGroup(gap, first, n_used), length, per_sequence)
            )
            self._shelve(_SequenceGroup(gap, first + n_used, count - n_used))

    def _open(self, count: int) -> _SequenceGroup:
        self._n_sequences += count
        return _SequenceGroup(self._capacity, self._n_sequences - count, count)

    def _fill(
        self, sequences: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        gap, first, count = sequences
        first_rank = self._histogram[length] - self._left[length]
        offset = self._capacity - gap
        self.plan.append(
            Placement(
                length, first_rank, per_sequence * count, first, per_sequence, offset
            )
        )
        self._left[length] -= per_sequence * count
        return _SequenceGroup(gap - per_sequence * length, first, count)

    def _shelve(self, sequences: _SequenceGroup) -> None:
        if sequences.gap and sequences.count:
            insort(self._by_gap, sequences)
