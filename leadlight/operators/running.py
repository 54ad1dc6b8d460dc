"""Running aggregates over groups of any size.

A regular window sorts each group in one task. This module splits large groups into blocks, runs the
window within each block, and combines the result with an offset from the group's preceding blocks.
Rows are still shuffled only once. Ranks, exact quantiles and as-of joins are all built on this.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
)

from leadlight.operators.blocks import Blocks
from leadlight.operators.joins import join_null_safe

AggregateInputs = Mapping[str, Column | str]


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[Column | str],
    *,
    reverse: bool = False,
    sums: AggregateInputs | None = None,
    maxima: AggregateInputs | None = None,
    minima: AggregateInputs | None = None,
    totals: AggregateInputs | None = None,
) -> DataFrame:
    """Add running aggregates to `df`. Each mapping pairs output column names with their inputs.

    `sums`, `maxima` and `minima` cover the group's rows up to and including the current one, sorted
    by `order_cols` ascending with nulls first, or in the opposite order if `reverse` is set.
    `totals` are sums over the whole group. Inputs to sums must not be null. `order_cols` should be
    unique within a group, because a group cannot be split between tied rows.

    `df` is read more than once, so checkpoint it first if it comes from a join.
    """
    direction = desc if reverse else asc
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    aggregates = [
        (name, expr, agg_fn, combine_fn, frame)
        for inputs, agg_fn, combine_fn, frame in (
            (sums, F.sum, _add_offset, running_frame),
            (maxima, F.max, greatest, running_frame),
            (minima, F.min, least, running_frame),
            (totals, F.sum, _add_offset, full_frame),
        )
        for name, expr in (inputs or {}).items()
    ]

    def build_window_aggregates(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return {
            name: agg_fn(expr).over(window.rowsBetween(*frame))
            for name, expr, agg_fn, _, frame in aggregates
        }

    blocks = Blocks.of(df, by, order_cols)
    if not blocks.n_cuts:
        return df.withColumns(build_window_aggregates(*by))

    large_groups_df = (
        join_null_safe(df, broadcast(blocks.large_groups()), by) if by else df
    )
    block_aggregates = (
        blocks.assign(large_groups_df)
        .groupBy(*by, "_block")
        .agg(*(agg_fn(expr).alias(name) for name, expr, agg_fn, _, _ in aggregates))
    )
    group_window = Window.partitionBy(*by).orderBy(direction("_block"))
    offset_exprs = (
        (
            agg_fn(name)
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            if frame == running_frame
            else (
                agg_fn(name).over(group_window.rowsBetween(*full_frame)) - col(name)
            ).alias(name)
        )
        for name, _, agg_fn, _, frame in aggregates
    )
    offsets_df = block_aggregates.select(
        *by, "_block", struct(*offset_exprs).alias("_carried")
    )

    windowed_df = blocks.assign(df).withColumns(build_window_aggregates(*by, "_block"))
    combined_exprs = {
        name: combine_fn(col(name), col("_carried")[name])
        for name, _, _, combine_fn, _ in aggregates
    }
    return (
        join_null_safe(windowed_df, broadcast(offsets_df), [*by, "_block"], "left")
        .withColumns(combined_exprs)
        .drop("_block", "_carried")
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `group_size` and `place`, the 1-based row number per group by ascending `order_cols`."""
    return with_running_aggregates(
        df, by, order_cols, sums={"place": lit(1)}, totals={"group_size": lit(1)}
    )


def _add_offset(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))
