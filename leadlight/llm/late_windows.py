"""Find windows that also occur in an earlier document by comparing adjacent sorted suffixes.

Identical windows have the same anchor, so suffixes can be partitioned by anchor into independent
sections. Each section builds its own suffix array in a single task. A section that is oversized
because of anchor skew is sorted in parts, and only the earliest occurrences in each part are
repartitioned by longer anchors for a second pass. Sections that are still oversized share one
distributed suffix array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    xxhash64,
)

from leadlight.llm.arrays import (
    differs_from_previous,
    min_by_group,
    concat_ranges,
    start_offsets,
)
from leadlight.llm.chunks import split_into_runs
from leadlight.llm.suffix_array import PLACE_BITS, rank_suffixes, suffix_ranks
from leadlight.llm.tables import ScratchDir, broadcast_if_small
from leadlight.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_groups,
    map_slices,
)

# Target size of a section, and the maximum size that a single task will sort.
STRING_BYTES, TASK_BYTES = 2**18, 2**21

# Approximate expansion factors from splitting fragments into runs that hold their full windows.
_RUN_OVERHEAD, _FINE_RUN_OVERHEAD = 2, 8
# Section sizes only affect load balancing, so they are estimated from a 1-in-N sample of texts.
_SIZING_STEP = 16
_RUN_SCHEMA = "anchor long, address long, turn long, content binary"
_SPAN_SCHEMA = "first long, last long, turn long, fragment binary"


def find_duplicate_windows(
    fragments: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return the address spans (`first` to `last`) of windows that also occur with a lower `turn`.

    `fragments` is a materialized table of texts (`fragment`), each with its document order (`turn`)
    and the `address` of its first window. Fragment address ranges must not overlap or be adjacent.
    """
    runs, oversized = _partition_runs(fragments, window, scratch, finely=False)
    n_parts = coalesce(
        ceil(col("n_symbols") / max(STRING_BYTES, TASK_BYTES / 2)), lit(1)
    )
    sized = runs.join(broadcast_if_small(oversized), "section", "left")
    salted = sized.withColumn("part", pmod(xxhash64("address"), n_parts))
    spans = scratch.store(
        map_groups(
            salted,
            ["section", "part"],
            lambda part: _split_duplicate_spans(part, window),
            _SPAN_SCHEMA,
        )
    )
    duplicates = spans.filter(isnull("fragment")).select("first", "last")
    if oversized.isEmpty():
        return duplicates
    unresolved = spans.filter(isnotnull("fragment")).withColumnRenamed(
        "first", "address"
    )
    return duplicates.union(
        _find_duplicates_by_long_anchors(unresolved.drop("last"), window, scratch)
    )


def _partition_runs(
    fragments: DataFrame, window: int, scratch: ScratchDir, finely: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the runs with their `section`, and the `n_symbols` of sections too large for a task."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            runs = split_into_runs(batch["fragment"].to_pylist(), window, finely)
            addresses, ordinals = (
                batch[name].to_numpy()[runs.text] for name in ("address", "turn")
            )
            contents = runs.contents(runs.first, runs.end)
            yield runs.anchor.view(
                np.int64
            ), addresses + runs.offset, ordinals, contents

    overhead = _FINE_RUN_OVERHEAD if finely else _RUN_OVERHEAD
    n_bytes = overhead * (fragments.agg(F.sum(length("fragment"))).first()[0] or 0)
    section = pmod(xxhash64("anchor"), lit(1 + n_bytes // STRING_BYTES))
    sample = fragments.filter(F.hash("address") % _SIZING_STEP == 0)
    sizes = (
        map_slices(sample, extract_runs, _RUN_SCHEMA)
        .groupBy(section.alias("section"))
        .agg((_SIZING_STEP * F.sum(length("content") + 1)).alias("n_symbols"))
    )
    oversized = scratch.store(sizes.filter(col("n_symbols") > TASK_BYTES))
    return (
        map_slices(fragments, extract_runs, _RUN_SCHEMA).withColumn("section", section),
        oversized,
    )


def _find_duplicates_by_long_anchors(
    fragments: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    runs, oversized = _partition_runs(fragments, window, scratch, finely=True)
    oversized_sections = broadcast_if_small(oversized.select("section"))
    duplicates = map_groups(
        runs.join(oversized_sections, "section", "left_anti"),
        ["section"],
        lambda section: _windows_to_spans(
            section, *_find_duplicates_in_partition(section, window)
        ),
        "first long, last long",
    )
    if n_symbols := oversized.agg(F.sum("n_symbols")).first()[0]:
        skewed_runs = runs.join(oversized_sections, "section", "left_semi")
        return duplicates.union(
            _find_duplicates_across_tasks(skewed_runs, n_symbols, window, scratch)
        )
    return duplicates


def _split_duplicate_spans(runs: pa.Table, window: int) -> Columns:
    """Return duplicate spans and, if the section was split, unresolved spans with their bytes."""
    counts, is_duplicate = _find_duplicates_in_partition(runs, window)
    first, last = _windows_to_spans(runs, counts, is_duplicate)
    nulls = [None] * len(first)
    if not runs["n_symbols"][0].is_valid:
        return first, last, nulls, nulls
    run_ids, offsets = (
        np.repeat(np.arange(len(counts)), counts)[~is_duplicate],
        concat_ranges(0, counts)[~is_duplicate],
    )
    is_start = differs_from_previous(run_ids) | differs_from_previous(
        offsets - np.arange(len(offsets))
    )
    run_ids, starts, ends = (
        run_ids[is_start],
        offsets[is_start],
        offsets[np.roll(is_start, -1)],
    )
    addresses, ordinals = (
        runs[name].to_numpy()[run_ids] for name in ("address", "turn")
    )
    slices = zip(
        runs["content"].take(run_ids).to_pylist(),
        starts.tolist(),
        (ends + window).tolist(),
    )
    return (
        np.r_[first, addresses + starts],
        np.r_[last, addresses + ends],
        nulls + ordinals.tolist(),
        nulls + [content[start:stop] for content, start, stop in slices],
    )


def _windows_to_spans(runs: pa.Table, counts: np.ndarray, mask: np.ndarray) -> Columns:
    addresses = concat_ranges(runs["address"].to_numpy(), counts)[mask]
    is_start = differs_from_previous(addresses - np.arange(len(addresses)))
    return addresses[is_start], addresses[np.roll(is_start, -1)]


def _concat_runs(
    contents: list[bytes], run_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Concatenate runs and return their symbols, window start offsets and window counts.

    Each run ends with a sentinel derived from its unique id, so matches cannot cross runs.
    """
    lengths = np.array([len(content) + 1 for content in contents], np.int64)
    symbols = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.int64) + 1
    symbols[np.cumsum(lengths) - 1] = 257 + run_ids
    return (
        symbols,
        concat_ranges(start_offsets(lengths), lengths - window),
        lengths - window,
    )


def _prefixes(symbols: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    windows = sliding_window_view((symbols - 1).astype(np.uint8), window)
    return windows[starts].view(f"S{window}").ravel()


def _min_order_by_prefix(prefixes: np.ndarray, ordinals: np.ndarray) -> np.ndarray:
    """For each sorted suffix, return the minimum ordinal among those sharing its prefix."""
    is_start = differs_from_previous(prefixes)
    return np.minimum.reduceat(ordinals, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]


def _find_duplicates_in_partition(
    runs: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window count per run and a mask of windows that occur in an earlier document.

    Identical runs are sorted only once. Sorting is skipped for anchors with a single `turn`.
    """
    encoded = runs["content"].combine_chunks().dictionary_encode()
    ordinals = runs["turn"].to_numpy()
    codes = encoded.indices.to_numpy()
    contents = encoded.dictionary.to_numpy(zero_copy_only=False)
    min_ordinals = min_by_group(codes, ordinals)
    n_windows = np.fromiter(map(len, contents), int) - window + 1
    anchors = np.unique(
        min_by_group(codes, runs["anchor"].to_numpy()), return_inverse=True
    )[1]
    needs_sort = np.isin(
        anchors, anchors[min_ordinals > min_by_group(anchors, min_ordinals)[anchors]]
    )

    earliest = np.repeat(min_ordinals, n_windows)
    if needs_sort.any():
        run_ids = np.flatnonzero(needs_sort)
        symbols, starts, _ = _concat_runs(list(contents[run_ids]), run_ids, window)
        order = np.argsort(rank_suffixes(symbols, starts))
        sorted_indices = np.flatnonzero(np.repeat(needs_sort, n_windows))[order]
        prefixes = _prefixes(symbols, starts[order], window)
        earliest[sorted_indices] = _min_order_by_prefix(
            prefixes, earliest[sorted_indices]
        )

    counts = n_windows[codes]
    is_duplicate = (
        np.repeat(ordinals, counts)
        > earliest[concat_ranges(start_offsets(n_windows)[codes], counts)]
    )
    return counts, is_duplicate


def _find_duplicates_across_tasks(
    runs: DataFrame, n_symbols: int, window: int, scratch: ScratchDir
) -> DataFrame:
    def concat_group(group: pa.Table) -> Columns:
        addresses = group["address"].to_numpy()
        ordinals = group["turn"].to_numpy()
        arrays = (
            *_concat_runs(group["content"].to_pylist(), addresses, window),
            addresses,
            ordinals,
        )
        return [group["string_id"][0].as_py()], *(
            build_list_column(array, [len(array)]) for array in arrays
        )

    string_id = pmod(xxhash64("address"), lit(1 + n_symbols // STRING_BYTES))
    names = ("symbols", "wanted", "counts", "addresses", "turns")
    schema = ", ".join(["string_id long", *(f"{name} array<long>" for name in names)])
    bucketed = runs.withColumn("string_id", string_id)
    strings = scratch.store(map_groups(bucketed, ["string_id"], concat_group, schema))
    ranks = suffix_ranks(
        strings.select("string_id", "symbols", "wanted"), n_symbols, scratch
    )
    range_chunks = map_slices(
        strings.join(ranks.select("string_id", "ranks"), "string_id").drop("string_id"),
        lambda batches: _prefixes_by_range(batches, window),
        "range long, places array<int>, addresses array<long>, turns array<long>, prefixes binary",
    )
    candidates = scratch.store(
        map_groups(
            range_chunks,
            ["range"],
            lambda group: _find_duplicates_in_range(group, window),
            "address long, turn long, border_prefix binary",
        )
    )
    is_boundary = col("border_prefix").isNotNull()
    boundary_groups = candidates.filter(is_boundary).groupBy("border_prefix")
    earliest = boundary_groups.agg(F.min("turn").alias("earliest"))
    boundary_duplicates = candidates.join(earliest, "border_prefix").filter(
        "turn > earliest"
    )
    span_cols = [col("address").alias(name) for name in ("first", "last")]
    return (
        candidates.filter(~is_boundary)
        .select(*span_cols)
        .union(boundary_duplicates.select(*span_cols))
    )


def _prefixes_by_range(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in batches:
        for row in zip(*batch.columns):
            arrays = (field.values.to_numpy() for field in row)
            symbols, starts, counts, addresses, ordinals, ranks = arrays
            order = np.argsort(ranks)
            range_ids, sizes = np.unique(ranks >> PLACE_BITS, return_counts=True)
            columns = (
                ranks % 2**PLACE_BITS,
                concat_ranges(addresses, counts),
                np.repeat(ordinals, counts),
            )
            prefixes = np.split(
                _prefixes(symbols, starts[order], window), np.cumsum(sizes)[:-1]
            )
            yield (
                range_ids,
                *(build_list_column(values[order], sizes) for values in columns),
                [chunk.tobytes() for chunk in prefixes],
            )


def _find_duplicates_in_range(chunks: pa.Table, window: int) -> Columns:
    """Return the duplicate windows in one range of a distributed suffix array.

    The first and last prefixes may continue into other ranges. Their earliest windows are also
    returned, with the prefix, so they can be resolved across ranges.
    """
    order = np.argsort(flatten_list_column(chunks["places"])[0])
    addresses, ordinals = (
        flatten_list_column(chunks[name])[0][order] for name in ("addresses", "turns")
    )
    prefixes = np.frombuffer(b"".join(chunks["prefixes"].to_pylist()), f"S{window}")[
        order
    ]
    is_duplicate = ordinals > _min_order_by_prefix(prefixes, ordinals)
    is_unresolved = ~is_duplicate & (
        (prefixes == prefixes[0]) | (prefixes == prefixes[-1])
    )
    nulls = [None] * np.count_nonzero(is_duplicate)
    return (
        np.r_[addresses[is_duplicate], addresses[is_unresolved]],
        nulls + ordinals[is_unresolved].tolist(),
        nulls + prefixes[is_unresolved].tolist(),
    )
