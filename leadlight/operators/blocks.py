"""Detect skewed groups that are too large for one task and range-partition them into blocks.

A small sample identifies the large groups and supplies their block boundaries (cuts). It only
affects how work is distributed: any boundaries give the same results. Sampling uses a hash of the
relevant columns, so Spark can push the filter below aggregations and apply it during the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from leadlight.functions.draws import draw
from leadlight.sources.storage import checkpointed

# Target rows per block; blocks grow larger if there would otherwise be too many per task. Blocks
# are hash-partitioned, so each task needs several to balance the load.
BLOCK_ROWS = 8192
_BLOCKS_PER_TASK = 16
# Groups with fewer blocks than this are not split.
_LARGE_GROUP_BLOCKS = 8


@dataclass(frozen=True)
class Blocks:
    """Block boundaries for the large groups of a table.

    There are at most `2 * _BLOCKS_PER_TASK` boundaries per shuffle partition regardless of table
    size, so any DataFrame with one row per block or per large group is safe to broadcast.
    """

    by: Sequence[str]
    place: Column
    n_cuts: int = 0
    levels: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order_by: Sequence[Column | str],
        weight: Column | float = 1,
    ) -> "Blocks":
        """Sample boundaries along `order_by` in each large group, counting each row `weight` times."""
        sort_key = struct(*by, *order_by)
        sample_value = draw("cut", *by, *order_by) * (BLOCK_ROWS / weight)
        sampled_keys = rows.filter(sample_value < 1).select(
            sort_key.alias("cut"), sample_value.alias("ticket")
        )
        sample = checkpointed(sampled_keys)
        n_sampled = sample.count()
        if n_sampled < _LARGE_GROUP_BLOCKS:
            return cls(by, sort_key)
        target_blocks = _BLOCKS_PER_TASK * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        group_window = Window.partitionBy(*(col("cut")[name] for name in by))
        boundaries = (
            sample.filter(col("ticket") < target_blocks / n_sampled)
            .limit(2 * target_blocks)
            .withColumn("n_blocks", count("*").over(group_window))
            .filter(col("n_blocks") >= _LARGE_GROUP_BLOCKS)
        )
        levels = checkpointed(
            _build_binary_search_levels(boundaries, most=2 * target_blocks)
        )
        n_boundaries = sum(size for (size,) in levels.select(F.size("cuts")).collect())
        return cls(by, sort_key, n_boundaries, levels)

    def large_groups(self) -> DataFrame:
        """Return the `by` columns and `_n_blocks` for each group that is split."""
        boundaries = self.levels.select(inline("cuts"))
        return boundaries.groupBy(*self.by).agg(count("*").alias("_n_blocks"))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a `_block` ID that increases with the sort order and is constant in unsplit groups."""
        rows = rows.withColumns({"_block": lit(0), "_place": self.place})
        block_id = col("_block")
        # Binary search for the number of boundaries at or before the row, one bit per iteration.
        for bit in reversed(range(self.n_cuts.bit_length())):
            level = self.levels.filter(col("step") == 2**bit).select("cuts").scalar()
            at_or_after_boundary = get(level, block_id) <= col("_place")
            rows = rows.withColumn(
                "_block", 2 * block_id + when(at_or_after_boundary, 1).otherwise(0)
            )
        return rows.drop("_place")


def _build_binary_search_levels(boundaries: DataFrame, most: int) -> DataFrame:
    """Return one row per binary search `step`, with the sorted boundaries it can probe in `cuts`.

    Each step's array is sent to every task, so this layout stores each boundary only once.
    """
    step = col("step")
    steps = [2**bit for bit in range(most.bit_length())]
    return (
        boundaries.agg(sort_array(collect_list("cut")).alias("cuts"))
        .withColumn("step", explode(lit(steps)))
        .withColumn("cuts", F.filter("cuts", lambda _, i: (i + 1) % (2 * step) == step))
    )
