"""Distributed suffix array using the DC3 difference-cover algorithm (Kärkkäinen and Sanders, 2003).

Positions 1 and 2 modulo 3 form the sample. Their symbol triples are sorted and replaced by ranks;
if there are ties, the reduced strings are sorted recursively. Any two suffixes both reach sampled
positions within two steps, so a few symbols and the sample ranks suffice to merge in the rest.

`rank_suffixes` handles a string that fits in one task. `suffix_ranks` runs the same steps over a
table of such strings: both sorts then become distributed sample sorts, in which a string's records
are shuffled as one array per range partition.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadlight.llm.arrays import start_offsets
from leadlight.llm.tables import ScratchDir
from leadlight.llm.tasks import Columns, build_list_column, map_groups, map_slices

# A global rank is the range partition number followed by this many bits of local rank.
PLACE_BITS = 32
RANGE_RECORDS = 2**18

_SAMPLES_PER_RANGE, _RANGES_PER_TASK = 32, 16
# Merge record fields (rows): two symbols, and the ranks at offsets 0, 1 and 2 where sampled.
_SYMBOL, _NEXT_SYMBOL, _RANK, _NEXT_RANK, _THIRD_RANK = range(5)
# Sort keys for comparing two suffixes when neither starts at the given residue modulo 3.
_SORT_KEYS_BY_EXCLUDED_RESIDUE = {
    0: [_RANK],
    1: [_SYMBOL, _NEXT_SYMBOL, _THIRD_RANK],
    2: [_SYMBOL, _NEXT_RANK],
}

Ranking = Callable[[np.ndarray], np.ndarray]


def rank_suffixes(symbols: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return one-based ranks for the suffixes that start at the `wanted` positions.

    Symbols must be positive, and the last one must be unique.
    """
    sample_ranks = _dense_ranks(_triples(symbols)) + 1
    if sample_ranks.max(initial=0) < len(sample_ranks):
        is_required = np.zeros(len(symbols) + 2, bool)
        is_required[wanted + np.arange(3)[:, None]] = True
        required_indices = np.flatnonzero(is_required[_sampled_positions(len(symbols))])
        sample_ranks[required_indices] = rank_suffixes(sample_ranks, required_indices)
    return _merged_ranks(_build_merge_records(sample_ranks, symbols, wanted)) + 1


def suffix_ranks(
    strings_df: DataFrame, n_symbols: int, scratch: ScratchDir
) -> DataFrame:
    """Return a materialized table of each `string_id` and the global `ranks` of its suffixes.

    `strings_df` must be materialized, with about `n_symbols` positive `symbols` in total and a
    globally unique last symbol in each string. If it has a `wanted` column, only the suffixes at
    those positions are merged. Ranks are positive and increase in suffix order, but have gaps.
    """
    symbols_df = strings_df.select("string_id", "symbols")
    n_sampled = n_symbols * 2 // 3
    triple_ranks_df = scratch.store(
        _sample_sort(symbols_df, _triples, _dense_ranks, n_sampled)
    )
    sample_ranks_df = triple_ranks_df
    if not triple_ranks_df.filter("tied").isEmpty():
        reduced_df = triple_ranks_df.select("string_id", col("ranks").alias("symbols"))
        sample_ranks_df = suffix_ranks(reduced_df, n_sampled, scratch)
        scratch.discard(triple_ranks_df)
    merge_input_df = sample_ranks_df.select("string_id", "ranks").join(
        strings_df, "string_id"
    )
    merged_df = scratch.store(
        _sample_sort(merge_input_df, _build_merge_records, _merged_ranks, n_symbols)
    )
    scratch.discard(sample_ranks_df)
    return merged_df


def _sampled_positions(length: int) -> np.ndarray:
    return np.r_[1:length:3, 2:length:3]


def _triples(symbols: np.ndarray) -> np.ndarray:
    return np.r_[symbols, 0, 0][
        _sampled_positions(len(symbols)) + np.arange(3)[:, None]
    ]


def _build_merge_records(
    sample_ranks: np.ndarray, symbols: np.ndarray, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Build one merge record per suffix. Of its three ranks, only the unsampled one is 0."""
    ranks = np.sign(np.arange(len(symbols) + 2) % 3)
    ranks[_sampled_positions(len(symbols))] = sample_ranks
    positions = (np.arange(len(symbols)) if wanted is None else wanted) + np.arange(3)[
        :, None
    ]
    return np.vstack([np.r_[symbols, 0][positions[:2]], ranks[positions]])


def _dense_ranks(records: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks of the records (columns) in lexicographic order."""
    n_bits = int(records.max(initial=0)).bit_length()
    if n_bits * len(records) < 64:
        packed = reduce(lambda acc, field: acc << n_bits | field, records)
        return np.unique(packed, return_inverse=True)[1]
    order = np.lexsort(records[::-1])
    sorted_records = records.take(order, axis=1)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (sorted_records[:, 1:] != sorted_records[:, :-1]).any(axis=0)
    )
    return ranks


def _merged_ranks(records: np.ndarray) -> np.ndarray:
    """Return zero-based dense suffix ranks by counting smaller suffixes in each residue class."""
    residues = np.select([records[_RANK] == 0, records[_THIRD_RANK] == 0], [0, 1], 2)
    n_smaller = np.zeros(len(residues), np.int64)
    for excluded_residue, sort_keys in _SORT_KEYS_BY_EXCLUDED_RESIDUE.items():
        indices = np.flatnonzero(residues != excluded_residue)
        ranks = _dense_ranks(records[sort_keys].take(indices, axis=1))
        # Each residue class appears in two orderings; count same-class suffixes in only one.
        counts_own_class = residues[indices] == (excluded_residue + 1) % 3
        n_smaller_both, n_smaller_other = (
            start_offsets(np.bincount(rank_subset, minlength=len(ranks)))[ranks]
            for rank_subset in (ranks, ranks[counts_own_class])
        )
        n_smaller[indices] += np.where(
            counts_own_class, n_smaller_both, n_smaller_other
        )
    return (np.cumsum(np.bincount(n_smaller) > 0) - 1)[n_smaller]


def _sample_sort(
    strings_df: DataFrame,
    build_records: Callable[..., np.ndarray],
    rank_fn: Ranking,
    n_records: int,
) -> DataFrame:
    """Return the global `ranks` of each string's records, and a `tied` flag for possible ties.

    Records are deduplicated per string before the shuffle, so frequent ones cause no skew. The
    inverse index that restores their positions goes in a separate block with a negative range id.
    """

    def iter_string_records(
        slices: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in slices:
            for string_id, *lists in zip(*batch.columns):
                yield string_id.as_py(), build_records(
                    *(scalar.values.to_numpy() for scalar in lists)
                )

    range_bounds = _sample_range_bounds(
        strings_df, iter_string_records, rank_fn, n_records
    )

    def partition_records(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for string_id, records in iter_string_records(slices):
            n_fields, n_local = records.shape
            ranks = rank_fn(np.hstack([records, range_bounds.reshape(n_fields, -1)]))
            n_smaller = np.r_[
                0, np.cumsum(np.bincount(ranks[:n_local], minlength=len(ranks)) > 0)
            ]
            inverse = n_smaller[ranks[:n_local]]
            distinct = np.empty((n_fields, n_smaller[-1]), np.int64)
            distinct[:, inverse] = records
            parts = dict(
                enumerate(np.split(distinct, n_smaller[ranks[n_local:]], axis=1))
            )
            blocks = {
                range_id: _serialize_records(part)
                for range_id, part in parts.items()
                if part.size
            }
            blocks[-1 - string_id] = _serialize_records(inverse[None])
            yield list(blocks), [string_id] * len(blocks), list(blocks.values())

    def rank_partition(blocks: pa.Table) -> Columns:
        range_id, contents, has_ties = (
            blocks["target"][0].as_py(),
            blocks["content"].to_pylist(),
            False,
        )
        if range_id >= 0:
            parts = [_deserialize_records(content) for content in contents]
            ranks = rank_fn(np.hstack(parts))
            has_ties = ranks.max() + 1 < len(ranks)
            end_offsets = np.cumsum([part.shape[1] for part in parts])
            ranks += (range_id + 1) << PLACE_BITS
            contents = [
                _serialize_records(part[None])
                for part in np.split(ranks, end_offsets[:-1])
            ]
        string_ids = blocks["string_id"].to_numpy()
        return (
            [range_id] * len(string_ids),
            string_ids,
            contents,
            [has_ties] * len(string_ids),
        )

    def assemble_ranks(blocks: pa.Table) -> Columns:
        contents = blocks.sort_by("target")["content"].to_pylist()
        inverse, *parts = (_deserialize_records(content)[0] for content in contents)
        ranks = np.concatenate([inverse[:0], *parts])
        has_ties = len(ranks) < len(inverse) or any(blocks["tied"].to_pylist())
        return (
            [blocks["string_id"][0].as_py()],
            build_list_column(ranks[inverse], [len(inverse)]),
            [has_ties],
        )

    block_schema = "target long, string_id long, content binary"
    blocks_df = map_slices(strings_df, partition_records, block_schema)
    ranked_df = map_groups(
        blocks_df, ["target"], rank_partition, f"{block_schema}, tied boolean"
    )
    output_schema = "string_id long, ranks array<long>, tied boolean"
    return map_groups(ranked_df, ["string_id"], assemble_ranks, output_schema)


def _sample_range_bounds(
    strings_df: DataFrame,
    iter_string_records: Callable,
    rank_fn: Ranking,
    n_records: int,
) -> np.ndarray:
    """Estimate boundaries for balanced range partitions from a fixed-size sample per task."""
    n_tasks = int(strings_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(1 + n_records // RANGE_RECORDS, _RANGES_PER_TASK * n_tasks)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(1, n_records))

    def sample_records(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for string_id, records in iter_string_records(slices):
            sampled = records[
                :, np.random.default_rng(string_id).random(records.shape[1]) < fraction
            ]
            if sampled.size:
                yield [[_serialize_records(sampled)]]

    sampled_rows = (
        map_slices(strings_df, sample_records, "content binary").collect()
        if n_ranges > 1
        else []
    )
    if not sampled_rows:
        return np.empty(0, np.int64)
    sample = np.hstack([_deserialize_records(row.content) for row in sampled_rows])
    return sample[
        :, np.argsort(rank_fn(sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize the row count, then the values split into byte planes for better compression."""
    values = np.ascontiguousarray(records, "<i8").view(np.uint8).reshape(-1, 8)
    return bytes([len(records)]) + values.T.tobytes()


def _deserialize_records(content: bytes) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8)[1:].reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(content[0], -1)
