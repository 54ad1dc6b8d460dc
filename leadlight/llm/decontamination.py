"""Benchmark decontamination: detect exact and approximate matches of benchmark items in documents.

Items are grouped by word count. For each group, an item-sized window slides over every document
one word at a time. Windows and items are embedded with CGK random walks and hashed into
bit-sampling LSH tables (see `cgk`). Each collision is verified by exact edit distance, so there
are no false positives.

An edit changes at most two word bigrams, so a window with too few of its group's bigrams cannot
match and is not embedded. This prefilter skips most of the walks with no loss of recall. Long
items are indexed in chunks: if an item is within the allowed edit rate, so is at least one chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from leadlight.llm.arrays import (
    SPACE,
    hash_words,
    differs_from_previous,
    concat_ranges,
    start_offsets,
)
from leadlight.llm.cgk import WalkHashes, find_best_match
from leadlight.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    long_id,
    sanitized_text,
    exclude_documents,
)
from leadlight.llm.tasks import Columns, map_slices
from leadlight.parallel import ensure_parallelism
from leadlight.sources.storage import checkpointed

# Bytes of benchmark text per corpus scan. The broadcast index is about 30 times this size.
BLOCK_BYTES = 2**21

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)
_GROUP_RATIO, _PIECE_WORDS = 1.2, 128
_PAIR_BITS, _GROUP_FLAGS = 22, 16


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching passages against benchmark items.

    A passage matches if its word-level edit distance is at most `edit_percent` of the item's word
    count. `recall` is the probability of detecting a passage at that limit; it is higher for closer
    matches. Items shorter than `min_words` words are not evidence of leakage and never match.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 3

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(f"settings out of range: {self}")

    def edits(self, n_words):
        """Return the maximum edit distance allowed for an item of `n_words` words."""
        return n_words * self.edit_percent // 100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of `docs` row and `benchmark` item (`item_id`, `text`).

    The output has the `document` key, `item_id`, `item_words`, and the `edits` and `end_word` of
    the best match found. Matching ignores case and punctuation. Null and empty texts never match,
    ids may be null or duplicated, and duplicate items count once. Other columns are ignored; if
    either input is empty, so is the result. The corpus is scanned once per block of items and is
    never shuffled.
    """
    texts = ensure_parallelism(
        docs.select(document_key(), sanitized_text()), "document"
    )
    items = benchmark.select(long_id("item_id"), sanitized_text())
    n_blocks = (
        1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (items.filter(item_block == block).distinct() for block in range(n_blocks))
    return reduce(
        DataFrame.union, (_find_matches(texts, block, config) for block in blocks)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the rest unchanged."""
    return exclude_documents(docs, find_contamination(docs, benchmark, config))


def _find_matches(texts: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(
        ItemIndex(items.toArrow(), config)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if hits := list(index.value.search(batch["text"])):
                row_indices, *columns = zip(*hits)
                yield batch["document"].take(list(row_indices)), *columns

    schema = f"{DOCUMENT_KEY}, item_id long, item_words int, edits int, end_word long"
    matches = checkpointed(map_slices(texts, search_batches, schema))
    index.unpersist()
    return matches


class _TokenizedTexts:
    """A batch of texts encoded as word hashes, with an end-of-text token after each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
        )
        # In scripts that are written without spaces, each character counts as a word.
        cleaned = pc.replace_substring_regex(
            cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
        hashes, self.counts = hash_words(
            cleaned.cast(pa.large_binary()).to_pylist(), _NORMALIZATION_TABLE, 1
        )
        self.symbols = (hashes >> 32).astype(np.uint32)
        self.starts = start_offsets(self.counts + 1)
        bigrams = self.symbols[:-1] * np.uint32(0x9E3779B1) + self.symbols[1:]
        self.pairs = bigrams >> (32 - _PAIR_BITS)
        self._hashes = hashes

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def of_text(self, index: int) -> np.ndarray:
        return self._hashes[
            self.starts[index] : self.starts[index] + self.counts[index]
        ]


class _SizeGroup:
    """LSH tables for items, or item chunks, of similar length."""

    def __init__(
        self,
        tokens: _TokenizedTexts,
        starts: np.ndarray,
        sizes: np.ndarray,
        config: MatchConfig,
    ):
        max_size = int(sizes.max())
        self.window = max_size + config.edits(max_size)
        self._fewest_pairs = int((sizes - 1 - 2 * config.edits(sizes)).min())
        self._tables = WalkHashes.for_recall(
            int(sizes.min()), max_size, config.edits(max_size), config.recall
        )
        batches = self._tables.portions(starts)
        keys = np.hstack(
            [self._tables.keys(tokens.symbols, batch) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        items = tokens.text_at(starts)
        self._keys = keys[order]
        self._items = items[order % len(items)].astype(np.int32)

    def meetings(
        self, tokens: _TokenizedTexts, is_known_bigram: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield hash collisions between items and windows, packed as item * 2**32 + start."""
        cum_known = np.cumsum(
            np.r_[False, is_known_bigram, np.zeros(self.window, bool)], dtype=np.int32
        )
        candidate_starts = np.flatnonzero(
            cum_known[self.window :] - cum_known[: -self.window] >= self._fewest_pairs
        )
        for starts in self._tables.portions(candidate_starts):
            keys = self._tables.keys(tokens.symbols, starts).ravel()
            slots = np.searchsorted(self._keys, keys)
            probes = np.arange(len(keys))
            while len(probes):
                is_hit = self._keys.take(slots, mode="clip") == keys[probes]
                is_hit &= slots < len(self._keys)
                slots, probes = slots[is_hit], probes[is_hit]
                items = self._items[slots].astype(np.int64)
                yield np.unique(items << 32 | starts[probes % len(starts)])
                slots += 1


class ItemIndex:
    """An approximate-match index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._ids = items["item_id"].to_pylist()
        self._words = _TokenizedTexts(items["text"])
        self._matching, self._groups = config, []
        self._pair_flags = np.zeros(2**_PAIR_BITS, np.uint16)
        eligible = np.flatnonzero(self._words.counts >= config.min_words)
        n_chunks = -(-self._words.counts[eligible] // _PIECE_WORDS)
        item = np.repeat(eligible, n_chunks)
        chunk = concat_ranges(0, n_chunks)
        offsets = (
            self._words.counts[item]
            * [chunk, chunk + 1]
            // np.repeat(n_chunks, n_chunks)
        )
        starts = self._words.starts[item] + offsets[0]
        sizes = offsets[1] - offsets[0]
        size_buckets = np.log(sizes) // math.log(_GROUP_RATIO)
        for group_idx, bucket in enumerate(np.unique(size_buckets)):
            spans = starts[size_buckets == bucket], sizes[size_buckets == bucket]
            flag = np.uint16(1 << group_idx % _GROUP_FLAGS)
            self._pair_flags[self._words.pairs[concat_ranges(*spans)]] |= flag
            self._groups.append((flag, _SizeGroup(self._words, *spans, config)))

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (text index, item id, item words, edits, end word) per matching text and item."""
        tokens, best_matches = _TokenizedTexts(texts), {}
        for item, text, first_start, last_start in self._candidates(tokens):
            pattern = self._words.of_text(item).tolist()
            max_edits = self._matching.edits(len(pattern))
            start = max(0, first_start - len(pattern) - max_edits)
            passage = tokens.of_text(text)[start : last_start + 2 * len(pattern)]
            edits, end = find_best_match(pattern, passage.tolist())
            if edits <= max_edits:
                match = edits, start + end
                best_matches[text, item] = min(
                    match, best_matches.get((text, item), match)
                )
        for (text, item), match in best_matches.items():
            yield text, self._ids[item], int(self._words.counts[item]), *match

    def _candidates(self, tokens: _TokenizedTexts) -> Iterator[list[int]]:
        """Yield (item, text, first start, last start) for each run of nearby colliding windows."""
        flags = self._pair_flags.take(tokens.pairs)
        for flag, group in self._groups:
            collisions = group.meetings(tokens, (flags & flag) != 0)
            items, starts = np.divmod(
                np.sort(np.hstack([np.empty(0, int), *collisions])), 2**32
            )
            texts = tokens.text_at(starts)
            starts -= tokens.starts[texts]
            has_gap = np.diff(starts, prepend=0) > self._words.counts[items]
            new_run = (
                differs_from_previous(items) | differs_from_previous(texts) | has_gap
            )
            runs = (
                items[new_run],
                texts[new_run],
                starts[new_run],
                starts[np.roll(new_run, -1)],
            )
            yield from np.column_stack(runs).tolist()
