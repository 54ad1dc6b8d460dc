"""Find the keys that belong to more than one owner in a very large key set.

Nearly all keys in a corpus occur once, and there are too many to shuffle one row per key. They are
packed into blocks instead: two arrays per task and key range.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from leadlight.llm.arrays import differs_from_previous, splitmix64
from leadlight.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_groups,
    map_slices,
)

# A tag holds the owner id (the high bits of a 64-bit hash) and a caller payload in the low bits.
PAYLOAD_BITS = 16

_KEYS_PER_BATCH = 2**19

Entries = tuple[np.ndarray, np.ndarray]


def pack_tags(hashes: np.ndarray, payloads: np.ndarray) -> np.ndarray:
    """Build tags by replacing the low bits of each signed owner hash with a payload."""
    return hashes >> PAYLOAD_BITS << PAYLOAD_BITS | payloads


def owner_from_hash(hash_column: str) -> Column:
    """Return the `owner` id that `find_shared_keys` reports for a hash."""
    return shiftright(hash_column, PAYLOAD_BITS).alias("owner")


def find_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    expected_keys: int,
) -> DataFrame:
    """Return the `owner` and payload (`note`) of each entry whose key also has another tag.

    `extract_entries` returns a batch's uniformly distributed unsigned keys and their tags from
    `pack_tags`. Every matching entry is reported at least once, possibly with duplicates. Keys that
    a task already knows to be shared are salted, so even a key common to all owners causes no skew.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, 2 * expected_keys // _KEYS_PER_BATCH)

    def partition_entries(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entries in batch_entries(map(extract_entries, slices), _KEYS_PER_BATCH):
            keys, tags, is_shared = _sort_and_flag_shared(*entries)
            buckets = ((keys >> 32) * n_buckets >> 32).astype(np.int64)
            is_first = differs_from_previous(keys)
            salt = int(splitmix64(tags).sum() % n_buckets)
            for mask, offset in ((is_first, 0), (is_shared, salt)):
                bucket_ids, sizes = np.unique(buckets[mask], return_counts=True)
                blocks = (
                    build_list_column(values[mask], sizes)
                    for values in (keys.view(np.int64), tags)
                )
                yield (bucket_ids + offset) % n_buckets, *blocks

    def find_shared_tags(blocks: pa.Table) -> Columns:
        _, tags, is_shared = _sort_and_flag_shared(
            *(flatten_list_column(blocks[name])[0] for name in ("keys", "tags"))
        )
        return [tags[is_shared]]

    # Sort the input so that a retried task produces identical blocks.
    sorted_df = df.sortWithinPartitions(*df.columns)
    blocks_df = map_slices(
        sorted_df, partition_entries, "bucket long, keys array<long>, tags array<long>"
    )
    shared_df = map_groups(blocks_df, ["bucket"], find_shared_tags, "tag long")
    return shared_df.select(
        owner_from_hash("tag"), col("tag").bitwiseAND(2**PAYLOAD_BITS - 1).alias("note")
    )


def batch_entries(parts: Iterator[Entries], batch_size: int) -> Iterator[Entries]:
    """Concatenate parts into batches of at least `batch_size` entries; the last may be smaller."""
    pending, n_keys = [], 0
    for part in parts:
        pending.append(part)
        n_keys += len(part[0])
        if n_keys >= batch_size:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, n_keys = [], 0
    if n_keys:
        yield tuple(map(np.concatenate, zip(*pending)))


def _sort_and_flag_shared(
    keys: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by key, drop adjacent duplicates, and flag those whose key has multiple tags."""
    order = np.argsort(keys)
    keys, tags = keys[order], tags[order]
    is_distinct = differs_from_previous(keys) | differs_from_previous(tags)
    keys, tags = keys[is_distinct], tags[is_distinct]
    is_first = differs_from_previous(keys)
    return keys, tags, ~(is_first & np.roll(is_first, -1))
