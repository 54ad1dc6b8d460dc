"""Exact n-gram Jaccard similarity self-join using a pigeonhole filter (see `segments`).

1. Count each shingle set's segment subsets. Sets with too few shared subsets cannot match, which
   prunes most of them. Identical sets are deduplicated.
2. Build an inverted index over the remaining sets' subsets and their one-deletion neighborhoods.
3. For each set, allocate the weight the pigeonhole principle requires to its shortest posting lists.
4. Verify candidates against their full sets and compute connected components over the matches.

Candidate pairs are never materialized as rows. Similar sets are stored in blocks of bounded size,
posting lists are joined block by block, and the task for each block pair (a tile) returns only a
spanning forest of its matches. Every join salts long posting lists across many tasks (see `salts`).
Before its blocks are joined, a long list is pruned of sets that have too many unique shingles to
match any other member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    every,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from leadlight.llm.arrays import splitmix64, concat_ranges
from leadlight.llm.components import connected_components, relabel
from leadlight.llm.ranks import with_global_row_number
from leadlight.llm.salts import join_salted, with_salts
from leadlight.llm.segments import SizeBands, ShingleSets
from leadlight.llm.shared_keys import (
    PAYLOAD_BITS,
    Entries,
    owner_from_hash,
    find_shared_keys,
    pack_tags,
)
from leadlight.llm.tables import (
    DOCUMENT_KEY,
    ScratchDir,
    broadcast_if_small,
    filter_kept_documents,
    document_sort_key,
    scratch_space,
    text_bytes,
    total_bytes,
)
from leadlight.llm.tasks import Columns, map_groups, map_slices
from leadlight.operators.joins import join_dimension, join_dimension_salted
from leadlight.parallel import ensure_parallelism
from leadlight.sources.storage import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Maximum sets and shingles per block. A single oversized set may exceed the shingle limit.
BLOCK_SETS, BLOCK_SHINGLES = 512, 2**17
# Posting lists longer than this are pruned of sets that cannot meet the similarity threshold.
LONG_POSTING_LIST_SIZE = 16

_TEXT_BYTES_PER_SUBSET = 12
_DIGEST_COLUMNS = ["digest", "digest_rest"]
_POSTING_LIST_KEYS = ["key", "n_salts", "deleted"]
_TILE_KEYS = ["probe_block", "block"]
_EMPTY_PENALTY = 2**32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Cluster the rows of `docs` (`doc_id`, `text`) into connected components of similar texts.

    Two texts match if the Jaccard similarity of their shingle sets is at least `percent` percent;
    shingles are compared by 64-bit hash. Returns, for every row, its `document` key, `n_shingles`,
    the cluster's smallest id as `component_id`, and `kept`, which is true for one row with that id.

    A text shorter than `shingle_words` forms a single shingle. Null texts and texts without words
    never match. Null ids are ordered last, and rows with duplicate ids are clustered by their own
    texts. Other columns are ignored, and empty input gives an empty result.
    """
    if not (shingle_words > 0 and 0 < percent <= 100):
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    bands = SizeBands(percent)
    with scratch_space(docs.sparkSession) as scratch:
        rows = _build_shingle_sets(docs, shingle_words, bands, scratch)
        sets = _assign_blocks(rows, scratch)
        members = _prune_long_lists(
            _build_posting_lists(sets, bands, scratch), sets, percent, scratch
        )
        components = _cluster_similar_sets(members, sets, percent, scratch)
        return checkpointed(_with_representative_ids(rows, sets, components))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the row that `find_near_duplicates` keeps for each cluster, unchanged."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, percent)
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, bands: SizeBands, scratch: ScratchDir
) -> DataFrame:
    """Compute each row's shingle count and digest, keeping the set only if it may have a match."""

    def extract_subset_keys(batch: pa.RecordBatch) -> Entries:
        sets = ShingleSets.of_texts(batch["text"].to_pylist(), shingle_words)
        digests, keys, tags = sets.digests()[0], [], []
        for band in bands.visits(sets):
            sizes = band.sets.sizes
            max_match_sizes = (
                bands.largest_partner(sizes) if band.is_home else band.largest
            )
            min_shared = band.n_segments - bands.most_differences(
                sizes, max_match_sizes
            )
            set_tags = pack_tags(
                digests[band.chosen], np.minimum(min_shared, 2**PAYLOAD_BITS - 1)
            )
            keys.append(splitmix64(band.subset_keys))
            tags.append(np.repeat(set_tags, band.n_segments))
        return np.concatenate(keys), np.concatenate(tags)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = ShingleSets.of_texts(batch["text"].to_pylist(), shingle_words)
            packed = [shingles.tobytes() for shingles in sets.each()]
            band_max_sizes = bands.largest_in_band(sets.sizes)
            yield batch["document"], sets.sizes, band_max_sizes, *sets.digests(), packed

    texts = ensure_parallelism(text_bytes(docs), "document")
    candidates = scratch.store(
        find_shared_keys(
            texts, extract_subset_keys, total_bytes(docs) // _TEXT_BYTES_PER_SUBSET
        )
        .groupBy("owner", "note")
        .count()
        .filter(col("count") >= col("note"))
        .select("owner", lit(True).alias("hopeful"))
        .distinct()
    )
    schema = (
        "n_shingles long, band long, digest long, digest_rest long, shingles binary"
    )
    return scratch.store(
        map_slices(texts, shingle_batches, f"{DOCUMENT_KEY}, {schema}")
        .withColumn("owner", owner_from_hash("digest"))
        .join(broadcast_if_small(candidates), "owner", "left")
        .withColumn("shingles", when(col("hopeful"), col("shingles")))
        .withColumn("row_no", monotonically_increasing_id())
        .drop("owner", "hopeful")
    )


def _assign_blocks(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Number the distinct sets by band and minimum shingle so that similar sets share a `block`."""
    sets = (
        rows.filter(length("shingles") > 0)
        .select(*_DIGEST_COLUMNS, "band", "shingles")
        .distinct()
    )
    sort_keys = ["band", substring("shingles", 1, 8), *_DIGEST_COLUMNS]
    numbered = with_global_row_number(sets, sort_keys, "set_no", scratch.store)
    sets_per_block = f"greatest(1, least({BLOCK_SETS}, {BLOCK_SHINGLES} div band))"
    return numbered.withColumn(
        "block", xxhash64("band", expr(f"set_no div {sets_per_block}"))
    )


def _build_posting_lists(
    sets: DataFrame, bands: SizeBands, scratch: ScratchDir
) -> DataFrame:
    """Return each posting list's indexed sets and the sets that probe it (flagged by `probing`)."""

    def generate_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for band in bands.visits(_unpack_shingle_sets(batch["shingles"])):
                # A set only probes for matches up to its own size; larger sets will probe for it.
                sizes = band.sets.sizes
                segments = concat_ranges(0, band.n_segments)
                required_weight = (
                    bands.most_differences(sizes, np.minimum(sizes, band.largest)) + 1
                )
                id_columns = [
                    batch[name].to_numpy()[band.chosen] for name in ("set_no", "block")
                ]
                subset_sizes = np.bincount(
                    band.subset_of_shingle, minlength=len(segments)
                )
                for deleted, keys, subsets, counts in (
                    (False, band.subset_keys, slice(None), band.n_segments),
                    (True, band.deletion_keys(), band.subset_of_shingle, sizes),
                ):
                    is_empty = subset_sizes[subsets] == int(deleted)
                    flags = (
                        np.full(len(keys), flag) for flag in (deleted, band.is_home)
                    )
                    per_set = (*id_columns, 2 * band.n_segments - required_weight)
                    repeated = (np.repeat(values, counts) for values in per_set)
                    yield keys.view(np.int64), segments[
                        subsets
                    ], is_empty, *flags, *repeated

    entries = map_slices(
        sets.select("set_no", "block", "shingles"),
        generate_index_entries,
        "key long, segment int, empty boolean, deleted boolean, home boolean, set_no long, "
        "block long, spare int",
    )
    in_own_band = col("home")
    deleted = col("deleted")
    key_counts = (
        entries.groupBy("key")
        .agg(
            count_if(in_own_band & ~deleted).alias("n_subsets"),
            count_if(in_own_band & deleted).alias("n_deletions"),
            count("*").alias("n_rows"),
            every(deleted).alias("only_deletions"),
        )
        .filter((col("n_rows") > 1) & ~col("only_deletions"))
    )
    key_counts = scratch.store(key_counts.drop("only_deletions"))
    join_sides = with_salts(entries, key_counts, ["key"])
    shared_entries = scratch.store(
        join_salted(*join_sides, ["key", "n_salts"], "set_no")
    )
    scratch.discard(key_counts)
    probes = scratch.store(_allocate_probes(shared_entries))
    probed_keys = probes.select(*_POSTING_LIST_KEYS).distinct()
    indexed = join_salted(
        shared_entries.filter(in_own_band),
        probed_keys,
        _POSTING_LIST_KEYS,
        "set_no",
        "left_semi",
    )
    postings = indexed.select(*probes.columns, lit(False))
    return scratch.store(probes.withColumn("probing", lit(True)).union(postings))


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Select the lowest-cost posting lists for each set to probe.

    Each segment offers two units of weight, and the `spare` most expensive units are dropped. The
    first unit looks up the subset among subsets. The second looks it up among deletions, and its
    deletions among subsets. A unit's cost is the total length of its posting lists. The second
    unit requires the first, so if it is cheaper, both are assigned their mean cost. Empty subsets
    are penalized: their lists grow with the corpus, and their members may have nothing in common.
    """

    def build_option(unit: int, in_deletions: bool, cost: Column) -> Column:
        cost = when(col("empty") & (cost > 0), cost + _EMPTY_PENALTY).otherwise(cost)
        return struct(
            lit(unit).alias("unit"),
            lit(in_deletions).alias("deleted"),
            cost.alias("cost"),
        )

    n_subsets = col("n_subsets")
    unit = col("unit")
    cost = col("cost")
    subset_options = array(
        build_option(1, False, n_subsets - col("home").cast("int")),
        build_option(2, True, col("n_deletions")),
    )
    options = when(col("deleted"), array(build_option(2, False, n_subsets))).otherwise(
        subset_options
    )
    segment_window = Window.partitionBy("set_no", "home", "segment")
    first_cost, second_cost = (
        F.sum(when(unit == n, cost).otherwise(0)).over(segment_window) for n in (1, 2)
    )
    mean_cost = (first_cost + second_cost) / 2
    adjusted_cost = when(unit == 1, least(first_cost, mean_cost)).otherwise(
        greatest(second_cost, mean_cost)
    )
    set_band_window = Window.partitionBy("set_no", "home")
    rank_window = set_band_window.orderBy(desc("price"), "segment", desc(unit))
    return (
        entries.repartition("set_no", "home")
        .select(
            "key",
            "n_salts",
            "set_no",
            "block",
            "home",
            "segment",
            "spare",
            inline(options),
        )
        .withColumn("price", adjusted_cost)
        .withColumn("dearness", dense_rank().over(rank_window))
        .filter((col("dearness") > col("spare")) & (cost > 0))
        .select(*_POSTING_LIST_KEYS, "set_no", "block")
    )


def _prune_long_lists(
    members: DataFrame, sets: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Drop members of long posting lists that cannot match even the smallest set in their list."""
    long_lists = (
        members.groupBy(*_POSTING_LIST_KEYS)
        .count()
        .filter(col("count") > LONG_POSTING_LIST_SIZE)
    )
    flagged = scratch.store(
        join_salted(members, long_lists, _POSTING_LIST_KEYS, "set_no", "left")
    )
    long_list_members = flagged.filter(isnotnull("count"))
    other_members = flagged.filter(isnull("count"))
    if long_list_members.isEmpty():
        return members
    long_list_members = _with_max_match_size(long_list_members, sets, percent, scratch)
    min_sizes = long_list_members.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min("size").alias("smallest")
    )
    eligible = join_salted(
        long_list_members, min_sizes, _POSTING_LIST_KEYS, "set_no"
    ).filter("reach >= smallest")
    return scratch.store(
        other_members.select(*members.columns).union(eligible.select(*members.columns))
    )


def _with_max_match_size(
    members: DataFrame, sets: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Add each set's `size` and `reach`, an upper bound on the size of any member it can match.

    The overlap of two sets is bounded by the number of shingles either shares with any member.
    """

    def extract_shingle_keys(batch: pa.RecordBatch) -> Entries:
        batch_sets = _unpack_shingle_sets(batch["shingles"])
        return batch_sets.shingles, np.repeat(
            batch["set_no"].to_numpy() << PAYLOAD_BITS, batch_sets.sizes
        )

    set_ids = scratch.store(members.select("set_no").distinct())
    member_sets = sets.join(broadcast_if_small(set_ids), "set_no").select(
        "set_no", "shingles"
    )
    sizes = member_sets.select("set_no", expr("length(shingles) div 8").alias("size"))
    shared = find_shared_keys(
        member_sets, extract_shingle_keys, sizes.agg(F.sum("size")).first()[0]
    )
    counts = shared.groupBy(col("owner").alias("set_no")).agg(
        count("*").alias("n_shared")
    )
    max_match_size = expr(
        f"coalesce(n_shared, 0) * {100 + percent} div {percent} - size"
    ).alias("reach")
    bounds = sizes.join(counts, "set_no", "left").select(
        "set_no", "size", max_match_size
    )
    return join_dimension(members, bounds, ["set_no"])


def _cluster_similar_sets(
    members: DataFrame, sets: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Compute the connected components of all verified matches in two passes.

    The first pass compares each probe with one block of its posting list. This is linear in the
    list length and connects most of a large cluster. The second pass covers the remaining blocks,
    skipping pairs within the first block's most common component, which are already connected.
    """
    is_probe = col("probing")
    in_dominant = col("insider")
    posting_lists = members.filter(~is_probe).groupBy(*_POSTING_LIST_KEYS)
    block_bounds = posting_lists.agg(
        F.min("block").alias("lead"), F.max("block").alias("last")
    )
    members = scratch.store(
        join_salted(members, block_bounds, _POSTING_LIST_KEYS, "set_no")
    )
    in_first_block = ~is_probe & (col("block") == col("lead"))
    candidates = scratch.store(
        _candidates(members.filter(is_probe), members.filter(in_first_block))
    )
    components = connected_components(
        _verify_candidates(candidates, sets, percent, scratch), scratch
    )

    multi_block = members.filter(col("lead") != col("last"))
    if multi_block.isEmpty():
        return components
    labeled = relabel(
        multi_block.withColumn("component", col("set_no")), "component", components
    )
    component_mode = mode("component", deterministic=True)
    dominant = (
        labeled.filter(in_first_block)
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(component_mode.alias("leading"))
    )
    remaining = join_salted(
        labeled.filter(~in_first_block), dominant, _POSTING_LIST_KEYS, "set_no"
    )
    remaining = scratch.store(
        remaining.withColumn("insider", col("component") == col("leading"))
    )
    candidates = scratch.store(
        _candidates(
            remaining.filter(is_probe & ~in_dominant), remaining.filter(~is_probe)
        ).union(
            _candidates(
                remaining.filter(is_probe & in_dominant),
                remaining.filter(~is_probe & ~in_dominant),
            )
        )
    )
    edges = _verify_candidates(candidates, sets, percent, scratch)
    return connected_components(edges.union(components), scratch)


def _candidates(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """For each block pair, return the `probers` and `posted` set ids that share a posting list."""

    def collect_by_block(members: DataFrame, output_col: str) -> DataFrame:
        set_ids = sort_array(collect_list("set_no"))
        return members.groupBy(*_POSTING_LIST_KEYS, "block").agg(
            set_ids.alias(output_col)
        )

    probe_blocks = collect_by_block(probes, "probers").withColumnRenamed(
        "block", "probe_block"
    )
    pairs = join_salted(
        probe_blocks,
        collect_by_block(postings, "posted"),
        _POSTING_LIST_KEYS,
        "probe_block",
    )
    # Order each block pair so that both probe directions map to the same tile.
    pairs = pairs.withColumns(
        {"probe_block": least(*_TILE_KEYS), "block": greatest(*_TILE_KEYS)}
    )
    return (
        pairs.filter(size(array_union("probers", "posted")) > 1)
        .drop(*_POSTING_LIST_KEYS)
        .distinct()
    )


def _collect_tile_members(candidates: DataFrame) -> DataFrame:
    """Return one row for each set a tile needs, deduplicated across posting lists."""
    groups = array_union(collect_set("probers"), collect_set("posted"))
    tiles = candidates.groupBy(*_TILE_KEYS).agg(
        array_distinct(flatten(groups)).alias("numbers")
    )
    return tiles.select(*_TILE_KEYS, explode("numbers").alias("set_no"))


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Verify candidates and return edges (`a`, `b`) with the same connectivity as the matches."""
    tile_members = scratch.store(_collect_tile_members(candidates))
    # Salt the join: sets in a long list's first block are hot keys, needed in one tile per block.
    with_shingles = join_dimension_salted(
        tile_members, sets.select("set_no", "shingles"), ["set_no"]
    )
    tiles = with_shingles.filter(isnotnull("shingles")).unionByName(
        candidates, allowMissingColumns=True
    )
    return map_groups(
        tiles,
        _TILE_KEYS,
        lambda tile: _find_spanning_edges(tile, percent),
        "a long, b long",
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> Columns:
    members = tile.filter(tile["set_no"].is_valid()).sort_by("set_no")
    set_ids = members["set_no"].to_numpy()
    sets = _unpack_shingle_sets(members["shingles"])
    is_candidate = np.zeros((len(set_ids), len(set_ids)), bool)
    for sides in zip(
        *(tile[side].drop_null().to_pylist() for side in ("probers", "posted"))
    ):
        is_candidate[np.ix_(*map(set_ids.searchsorted, sides))] = True
    is_candidate = np.triu(is_candidate | is_candidate.T, 1)

    bitsets = _shared_shingle_bits(sets)
    roots = np.arange(len(set_ids))
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        others = np.flatnonzero(is_candidate[i] & (roots != roots[i]))
        overlap = np.bitwise_count(bitsets[others] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = others[
            100 * overlap >= percent * (sets.sizes[i] + sets.sizes[others] - overlap)
        ]
        if len(matches):
            roots[np.isin(roots, roots[matches])] = roots[i]
    return set_ids, set_ids[roots]


def _shared_shingle_bits(sets: ShingleSets) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, ids, counts = np.unique(sets.shingles, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[ids]
    n_words = np.count_nonzero(counts > 1) // 64 + 1
    positions = (np.cumsum(counts > 1) - 1)[ids[is_shared]]
    set_idx = np.repeat(np.arange(len(sets.sizes)), sets.sizes)[is_shared]
    bitsets = np.zeros(len(sets.sizes) * n_words, np.uint64)
    np.add.at(
        bitsets,
        set_idx * n_words + positions // 64,
        1 << (positions % 64).astype(np.uint64),
    )
    return bitsets.reshape(-1, n_words)


def _unpack_shingle_sets(column: pa.Array | pa.ChunkedArray) -> ShingleSets:
    packed = column.to_pylist()
    sizes = np.array([len(shingles) // 8 for shingles in packed], np.int64)
    return ShingleSets(np.frombuffer(b"".join(packed), np.uint64), sizes)


def _with_representative_ids(
    rows: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row with the id of the first row in its cluster of identical or similar sets."""
    set_components = sets.select(*_DIGEST_COLUMNS, col("set_no").alias("node")).join(
        components, "node"
    )
    digest_groups = checkpointed(
        rows.filter(col("n_shingles") > 0)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(document_sort_key()).alias("first"), count("*").alias("n_rows"))
        .join(set_components, _DIGEST_COLUMNS, "left")
        .filter((col("n_rows") > 1) | col("component").isNotNull())
    )
    first_per_component = digest_groups.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representatives = join_dimension(
        digest_groups, first_per_component, ["component"]
    ).select(*_DIGEST_COLUMNS, coalesce("leader", "first").alias("leader"))
    return join_dimension(
        rows.drop("shingles"), representatives, _DIGEST_COLUMNS
    ).select(
        "document",
        "n_shingles",
        coalesce("leader.doc_id", "document.doc_id").alias("component_id"),
        coalesce(col("leader.row_no") == col("row_no"), lit(True)).alias("kept"),
    )
