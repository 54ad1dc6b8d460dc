"""Exact deduplication with a two-pass Bloom filter, using only built-in DataFrame functions.

The first pass inserts each text's hash into a blocked counting Bloom filter. A hash increments
three 4-bit counters within one 64-bit word, so tasks can pre-aggregate their words with a plain
`sum` before the shuffle. The second pass probes the filter with each hash. If any of its counters
equals 1, the text is guaranteed to be unique and its row skips the aggregation. Only the remaining
candidates are grouped by their full hash, which also eliminates the filter's false positives.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    try_sum,
    unhex,
    when,
    xxhash64,
)

from leadlight.llm.tables import (
    broadcast_if_small,
    document_key,
    filter_kept_documents,
    document_sort_key,
)
from leadlight.operators.joins import join_dimension
from leadlight.sources.storage import checkpointed

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Each 64-bit word has three sections of five counters; a hash increments one counter per section.
_SECTIONS, _COUNTERS, _COUNTER_BITS = 3, 5, 4
_SECTION_BITS = _COUNTERS * _COUNTER_BITS
_ONES = sum(1 << _COUNTER_BITS * counter for counter in range(_SECTIONS * _COUNTERS))


def find_exact_duplicates(docs: DataFrame, rows_per_word: float = 1.0) -> DataFrame:
    """Group the rows of `docs` (`doc_id`, `text`) by whitespace-normalized text.

    Returns the `document` key, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.
    Runs of ASCII whitespace collapse to one space, and null text is treated as empty. The smallest
    id in each group is kept, with nulls ordered last. Identical rows all count toward the group
    size, but only one is kept. Other columns are ignored, and empty input gives an empty result.

    `rows_per_word` sizes the Bloom filter and never affects the result. At 1, about 2% of unique
    rows are false positives and are grouped unnecessarily.
    """
    normalized_text = regexp_replace(coalesce("text", lit("")), _IRREGULAR_SPACE, " ")
    hashed = checkpointed(
        docs.select(
            document_key(),
            unhex(sha2(normalized_text, 256)).alias("digest"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    flagged = flag_candidate_duplicates(hashed, rows_per_word)
    candidates = flagged.filter("suspect")
    groups = candidates.groupBy("digest").agg(
        F.min(document_sort_key()).alias("first"), count("*").alias("n_rows")
    )
    grouped = join_dimension(candidates, groups.filter(col("n_rows") > 1), ["digest"])
    return grouped.unionByName(
        flagged.filter(~col("suspect")), allowMissingColumns=True
    ).select(
        "document",
        coalesce("first.doc_id", "document.doc_id").alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        coalesce(col("first.row_no") == col("row_no"), lit(True)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def flag_candidate_duplicates(hashed: DataFrame, rows_per_word: float) -> DataFrame:
    """Add a `suspect` column that is true for every duplicate `digest` and a few false positives.

    Only filter words that can indicate a duplicate are retained. The filter is broadcast if it is
    small enough; otherwise the join shuffles only the hashes, never the texts.
    """
    n_words = max(1, round(hashed.count() / rows_per_word))
    probes = hashed.withColumns(
        {
            "word": pmod(xxhash64("digest"), lit(n_words)),
            "counters": _counter_mask("digest"),
        }
    )
    total = try_sum("counters")
    above_one = reduce(
        Column.bitwiseOR, (shiftright(total, n) for n in range(1, _COUNTER_BITS))
    )
    # If a word has enough rows to overflow a counter, treat every incremented counter as repeated.
    repeated = when(
        count("*") < 2**_COUNTER_BITS, above_one.bitwiseAND(_ONES)
    ).otherwise(bit_or("counters"))
    masks = (
        (2**_SECTION_BITS - 1) << _SECTION_BITS * section
        for section in range(_SECTIONS)
    )
    bloom_filter = (
        probes.groupBy("word")
        .agg(repeated.alias("repeated"))
        .filter(reduce(and_, (col("repeated").bitwiseAND(mask) != 0 for mask in masks)))
    )
    all_repeated = (
        col("repeated").bitwiseAND(col("counters")).eqNullSafe(col("counters"))
    )
    return probes.join(
        broadcast_if_small(checkpointed(bloom_filter)), "word", "left"
    ).select(*hashed.columns, all_repeated.alias("suspect"))


def _counter_mask(digest_col: str) -> Column:
    """Build a 64-bit word with each of the digest's counters set to 1."""
    shifts = (
        pmod(xxhash64(digest_col, lit(section)), lit(_COUNTERS)) * _COUNTER_BITS
        + section * _SECTION_BITS
        for section in range(_SECTIONS)
    )
    one = lit(1).cast("long")
    return sum(call_function("shiftleft", one, shift.cast("int")) for shift in shifts)
