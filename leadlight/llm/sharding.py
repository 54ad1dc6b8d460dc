"""Sharding by proportional stratified interleaving, using only DataFrame functions.

Each source is randomly ordered by a seeded hash, and its n rows are spaced 1/n apart on the unit
interval. Sorting by that fractional rank interleaves the sources, so any contiguous range, and
hence every shard and every part of a shard, has the same source mix as the whole corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, md5, struct, to_json, when

from leadlight.llm.ranks import rank_by_uniform_key, uniform_hash
from leadlight.sources.storage import checkpointed

N_SHARDS = 40


def assign_shards(df: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot` (zero-based position in the shard) to rows with `doc_id` and `source`.

    Shard sizes differ by at most one row, and the result depends only on the rows and the seed.
    A null source is its own stratum. Rows with null or duplicate ids each get a distinct slot.
    Existing `shard` and `slot` columns are replaced, and empty input produces empty output. All
    columns are shuffled twice, so drop the text first or use `write_shards`.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row = struct("*")
    hashed_df = df.drop("shard", "slot").select(
        row.alias("row"),
        struct("source").alias("stratum"),
        uniform_hash(lit(seed), "doc_id", when(isnull("doc_id"), to_json(row))).alias(
            "draw"
        ),
    )
    ranked_df = rank_by_uniform_key(
        checkpointed(hashed_df), ["stratum"], "draw", [to_json("row")]
    )
    # Give each source its own offset, or all small sources would cluster at the midpoint.
    fractional_rank = (col("rank") + uniform_hash(lit(seed), "stratum")) / col(
        "group_size"
    )
    positioned_df = ranked_df.select(
        "row", "stratum", col("rank").alias("turn"), fractional_rank.alias("at")
    )
    interleaved_df = rank_by_uniform_key(
        checkpointed(positioned_df), [], "at", ["stratum", "turn"]
    )
    return interleaved_df.withColumn(
        "shard", expr(f"rank * {n_shards} div group_size")
    ).select(
        "row.*",
        col("shard").cast("int"),
        expr(f"rank - (shard * group_size + {n_shards - 1}) div {n_shards}").alias(
            "slot"
        ),
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int = N_SHARDS, seed: int = 0
) -> None:
    """Write full documents to new `<path>/shard=<n>` partitions, in files sorted by `slot`.

    Only ids and digests are ranked; documents are joined to their shard assignments afterwards.
    """
    row = struct("*")
    keyed_df = docs.drop("shard", "slot").select(
        row.alias("row"), md5(to_json(row)).alias("key")
    )
    assignments_df = assign_shards(
        keyed_df.select("row.doc_id", "row.source", "key"), n_shards, seed
    )
    (
        assignments_df.join(keyed_df.dropDuplicates(["key"]), "key")
        .select("row.*", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
