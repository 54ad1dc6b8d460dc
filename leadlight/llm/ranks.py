"""Distributed row numbering for groups that may be too large for a single task."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from leadlight.operators.joins import join_dimension
from leadlight.sources.storage import checkpointed

_BLOCKS_PER_TASK = 8
_NEIGHBOURHOOD_ROWS = 64
# `monotonically_increasing_id` stores the row number within a partition in the lower 33 bits.
_PARTITION_STEP = 2**33


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def rank_by_uniform_key(
    df: DataFrame,
    keys: Sequence[str],
    uniform_col: str,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add `group_size` and a zero-based `rank` per group, ordered by `uniform_col`, `tiebreakers`.

    `uniform_col` must be uniform between 0 and 1, and the grouping `keys` must not be null. Each
    group can then be split into equal blocks, in proportion to its size, without sampling. A row's
    rank is its position in its block plus the block's offset. `df` is scanned multiple times.
    """
    n_rows = df.count()
    if keys:
        sized = join_dimension(
            df, df.groupBy(*keys).agg(count("*").alias("group_size")), keys
        )
    else:
        sized = df.withColumn("group_size", lit(n_rows).cast("long"))
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = ceil(col("group_size") * (_BLOCKS_PER_TASK * n_tasks / max(1, n_rows)))
    bucketed = sized.withColumn("_block", floor(col(uniform_col) * n_blocks))
    window = Window.partitionBy(*keys).orderBy("_block")
    offsets = (
        bucketed.groupBy(*keys, "_block")
        .agg(count("*").alias("_rows"))
        .select(
            *keys,
            "_block",
            (F.sum("_rows").over(window) - col("_rows")).alias("_before"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(uniform_col, *tiebreakers)
    )
    return (
        bucketed.join(offsets, [*keys, "_block"])
        .withColumn("rank", col("_before") + row_number - 1)
        .drop("_block", "_before")
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Sort `df` globally, `materialize` it, and add a zero-based row number as `output_col`.

    Partitions are numbered independently; only their row counts are collected to compute offsets.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        ordered.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = expr(f"int({output_col} div {_PARTITION_STEP})")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    prefix_sums = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offsets = from_json(lit(json.dumps(list(prefix_sums))), "array<long>")
    return numbered.withColumn(
        output_col, get(offsets, partition_id) + col(output_col) % _PARTITION_STEP
    )


def with_neighbours(df: DataFrame, order_by: Sequence[str], value: Column) -> DataFrame:
    """Add the global lag and lead of `value` as the `previous` and `following` columns.

    Rows are numbered and split into small blocks, each extended by one row on either side.
    """
    block_ids = [
        floor((col("_number") + step) / _NEIGHBOURHOOD_ROWS) for step in (0, -1, 1)
    ]
    window = Window.partitionBy("_block").orderBy("_number")
    return (
        with_global_row_number(df, order_by, "_number")
        .withColumn("_block", explode(array_distinct(array(*block_ids))))
        .withColumns(
            {"previous": lag(value).over(window), "following": lead(value).over(window)}
        )
        .filter(col("_block") == block_ids[0])
        .drop("_number", "_block")
    )
