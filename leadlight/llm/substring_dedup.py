"""Remove substrings that also occur in an earlier document, using a distributed suffix array.

Identical windows are adjacent in suffix order, so comparing adjacent prefixes finds every window's
earliest document (see `late_windows`). Sorting costs many bytes per suffix, so the text is first
reduced in two ways that miss no duplicates (see `chunks`). Identical chunks are sorted once, since
only their earliest document can keep them, and windows whose anchor occurs nowhere else are
skipped. Chunks are packed into blocks and matched with their duplicates in one shuffle; only those
that are duplicates or need sorting are expanded into rows.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
)

from leadlight.llm.arrays import min_by_group
from leadlight.llm.chunks import OFFSET_BITS, MIN_WINDOW_BYTES, split_into_chunks
from leadlight.llm.late_windows import find_duplicate_windows
from leadlight.llm.shared_keys import (
    PAYLOAD_BITS,
    Entries,
    batch_entries,
    find_shared_keys,
    pack_tags,
)
from leadlight.llm.tables import ScratchDir, scratch_space, text_bytes, total_bytes
from leadlight.llm.tasks import (
    Columns,
    flatten_list_column,
    build_list_column,
    map_groups,
    map_slices,
)
from leadlight.parallel import ensure_parallelism
from leadlight.sources.storage import checkpointed

WINDOW_BYTES = 50
# Number of windows per part when splitting long texts for chunking.
PART_WINDOWS = 2**18
# Approximate number of chunks that a task processes at once.
BUCKET_CHUNKS = 2**18

_TEXT_BYTES_PER_ANCHOR = 12
_TEXT_BYTES_PER_CHUNK = 32
# The spans removed from a text depend only on its content and its document order (`turn`).
_TEXT_KEYS = ["turn", "text_hash"]
_OFFSET_LIMIT = 2**OFFSET_BITS
# A `span` is packed into one integer: start * _POSITION_LIMIT + end.
_POSITION_LIMIT = 2**32


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a document with a smaller id.

    Returns, for every row, `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, `end`) and
    the `kept` bytes, which may start or end mid-character. Substrings are matched on the original
    input and never cross documents. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"window must be at least {MIN_WINDOW_BYTES} bytes")
    order_key = coalesce("document.doc_id", lit(2**63 - 1)).alias("turn")
    texts_df = ensure_parallelism(text_bytes(docs), "document").select(
        "document.*", order_key, "text"
    )
    with scratch_space(docs.sparkSession) as scratch:
        parts_df = _split_texts(texts_df, window)
        n_bytes = total_bytes(docs)
        extents_df = scratch.store(_find_shared_extents(parts_df, n_bytes, window))
        chunk_spans_df = scratch.store(
            _locate_chunk_spans(parts_df, extents_df, n_bytes, window)
        )
        fragments_df = scratch.store(
            _extract_fragments(parts_df, chunk_spans_df.filter(~col("repeated")))
        )
        duplicate_chunks_df = chunk_spans_df.filter("repeated").drop("repeated")
        spans_df = duplicate_chunks_df.union(
            _find_duplicate_spans(fragments_df, window, scratch)
        )
        duplicates_df = checkpointed(
            spans_df.groupBy(*_TEXT_KEYS).agg(collect_list("span").alias("spans"))
        )
    return map_slices(
        texts_df.join(duplicates_df, _TEXT_KEYS, "left").select(
            "doc_id", "text", "spans"
        ),
        lambda slices: map(_remove_spans, slices),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _split_texts(texts_df: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping parts, with each start offset in the `part` column."""

    def build_part(start: Column) -> Column:
        content = substring("text", start + 1, PART_WINDOWS + window - 1)
        return struct(start.alias("part"), content.alias("text"))

    starts = sequence(lit(0), length("text") - window, lit(PART_WINDOWS))
    eligible_df = texts_df.filter(length("text") >= window)
    return eligible_df.select(*_TEXT_KEYS, inline(transform(starts, build_part)))


def _find_shared_extents(parts_df: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return each chunk's `first` and `last` window whose anchor occurs elsewhere, if any."""

    def extract_anchors(piece: pa.RecordBatch) -> Entries:
        chunks = split_into_chunks(piece["text"].to_pylist(), window)
        extent = (
            chunks.run_offset * _OFFSET_LIMIT
            + chunks.run_offset
            + chunks.run_windows
            - 1
        )
        return chunks.run_anchor, pack_tags(chunks.digests[0][chunks.run_chunk], extent)

    first = shiftright("note", OFFSET_BITS)
    last = col("note") % _OFFSET_LIMIT
    shared_df = find_shared_keys(
        parts_df, extract_anchors, n_bytes // _TEXT_BYTES_PER_ANCHOR
    )
    return shared_df.groupBy("owner").agg(
        F.min(first).alias("first"), F.max(last).alias("last")
    )


def _locate_chunk_spans(
    parts_df: DataFrame, extents_df: DataFrame, n_bytes: int, window: int
) -> DataFrame:
    """Return the `span` of each duplicate chunk, and of the other chunks' shared extents.

    `repeated` flags chunks that occur in an earlier document. Duplicates already detected within a
    task are bucketed by text hash, so even a chunk common to all texts causes no skew.
    """
    parallelism = parts_df.sparkSession.sparkContext.defaultParallelism
    batch_size = BUCKET_CHUNKS
    n_buckets = max(parallelism, n_bytes // (_TEXT_BYTES_PER_CHUNK * batch_size))

    def extract_chunk_entries(piece: pa.RecordBatch) -> Entries:
        chunks = split_into_chunks(piece["text"].to_pylist(), window)
        part_offsets, *text_keys = (
            piece[name].to_numpy()[chunks.text] for name in ("part", *_TEXT_KEYS)
        )
        starts = part_offsets + chunks.start
        spans = starts * _POSITION_LIMIT + starts + chunks.length
        return chunks.digests.T, np.column_stack([*text_keys, spans])

    def partition_chunks(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for digests, locations in batch_entries(
            map(extract_chunk_entries, slices), batch_size
        ):
            is_duplicate = _is_later_duplicate(digests, locations[:, 0])
            buckets = (
                np.where(is_duplicate, locations[:, 1], digests[:, 0] >> PAYLOAD_BITS)
                % n_buckets
            )
            records = np.column_stack([digests, locations, is_duplicate]).take(
                np.argsort(buckets), axis=0
            )
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            yield bucket_ids, [
                block.tobytes() for block in np.split(records, np.cumsum(sizes)[:-1])
            ]

    # Sort the input so that a retried task produces identical blocks.
    sorted_df = parts_df.sortWithinPartitions(*_TEXT_KEYS, "part")
    blocks_df = map_slices(sorted_df, partition_chunks, "bucket long, records binary")
    bucketed_extents_df = extents_df.withColumn("bucket", pmod("owner", lit(n_buckets)))
    return map_groups(
        blocks_df.unionByName(bucketed_extents_df, allowMissingColumns=True),
        ["bucket"],
        lambda bucket: _resolve_bucket_spans(bucket, window),
        "turn long, text_hash long, span long, repeated boolean",
    )


def _is_later_duplicate(digests: np.ndarray, order_keys: np.ndarray) -> np.ndarray:
    buffers = [None, pa.py_buffer(digests.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.binary(16), len(order_keys), buffers
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    return order_keys > min_by_group(group_ids, order_keys)[group_ids]


def _resolve_bucket_spans(bucket: pa.Table, window: int) -> Columns:
    """Compute the `_locate_chunk_spans` output for one bucket of chunk blocks and their extents."""
    content = b"".join(bucket["records"].drop_null().to_pylist())
    records = np.frombuffer(content, np.int64).reshape(-1, 6)
    digests, (order_keys, text_hashes, spans, duplicate_flags) = (
        records[:, :2],
        records[:, 2:].T.copy(),
    )
    is_duplicate = (duplicate_flags > 0) | _is_later_duplicate(digests, order_keys)

    extents = bucket.select(["owner", "first", "last"]).drop_null()
    extent_indices = (
        pc.index_in(digests[:, 0] >> PAYLOAD_BITS, extents["owner"])
        .fill_null(-1)
        .to_numpy()
    )
    candidates = np.flatnonzero(~is_duplicate & (extent_indices >= 0))
    first, last = (
        extents[name].to_numpy()[extent_indices[candidates]]
        for name in ("first", "last")
    )
    chunk_starts, ends = np.divmod(spans[candidates], _POSITION_LIMIT)
    starts = chunk_starts + first
    ends = np.minimum(ends, chunk_starts + last + window)
    spans[candidates] = starts * _POSITION_LIMIT + ends
    selected = np.r_[np.flatnonzero(is_duplicate), candidates[ends - starts >= window]]
    return (
        order_keys[selected],
        text_hashes[selected],
        spans[selected],
        is_duplicate[selected],
    )


def _extract_fragments(parts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Extract each span's bytes as a `fragment`, with a unique id and its `start` in the text."""
    start = expr(f"int(span div {_POSITION_LIMIT})")
    end = (col("span") % _POSITION_LIMIT).cast("int")
    spans_by_part = spans_df.groupBy(
        *_TEXT_KEYS, (start - start % PART_WINDOWS).alias("part")
    )
    fragment = substring("text", start - col("part") + 1, end - start)
    return (
        parts_df.join(
            spans_by_part.agg(collect_set("span").alias("spans")), [*_TEXT_KEYS, "part"]
        )
        .withColumn("span", explode("spans"))
        .select(*_TEXT_KEYS, start.alias("start"), fragment.alias("fragment"))
        .withColumn("fragment_no", monotonically_increasing_id())
    )


def _find_duplicate_spans(
    fragments_df: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return the `span` of each run of windows found in a different chunk of an earlier text."""
    address = (col("fragment_no") * _OFFSET_LIMIT).alias("address")
    runs_df = find_duplicate_windows(
        fragments_df.select(address, "turn", "fragment"), window, scratch
    )
    first, last = (
        col("start") + col(name) % _OFFSET_LIMIT for name in ("first", "last")
    )
    return (
        runs_df.withColumn("fragment_no", shiftright("first", OFFSET_BITS))
        .join(fragments_df.drop("fragment"), "fragment_no")
        .select(*_TEXT_KEYS, (first * _POSITION_LIMIT + last + window).alias("span"))
    )


def _remove_spans(piece: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping `spans` and remove them from the text."""
    texts, (spans, counts) = piece["text"].to_pylist(), flatten_list_column(
        piece["spans"]
    )
    # Pack the row index into the high bits so that positions sort by row first.
    row_ids = np.repeat(np.arange(len(texts)), counts)
    starts, ends = (
        np.sort(row_ids * _POSITION_LIMIT + offsets)
        for offsets in np.divmod(spans, _POSITION_LIMIT)
    )
    is_new_span = starts > np.r_[-1, ends][:-1]
    starts = starts[is_new_span] % _POSITION_LIMIT
    ends = ends[np.roll(is_new_span, -1)] % _POSITION_LIMIT
    counts = np.bincount(row_ids[is_new_span], minlength=len(texts))

    deduped_texts = []
    merged_spans = zip(starts.tolist(), ends.tolist())
    for text, count in zip(texts, counts.tolist()):
        retained_parts, cursor = [], 0
        for start, end in islice(merged_spans, count):
            retained_parts.append(text[cursor:start])
            cursor = end
        deduped_texts.append(b"".join([*retained_parts, text[cursor:]]))
    removed_spans = build_list_column(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), counts
    )
    return piece["doc_id"], [len(text) for text in texts], removed_spans, deduped_texts
