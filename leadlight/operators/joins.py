"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from leadlight.functions.times import truncate_to_day
from leadlight.operators.blocks import Blocks
from leadlight.operators.rows import global_aggregate
from leadlight.sources.storage import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_VALUE = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from `left`."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def can_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan `df` to estimate its size and return whether it is small enough to broadcast."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    row_bytes = octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if it is small enough; otherwise a join will shuffle it.

    Joining a small batch to a stored table then scans that table without shuffling it.
    """
    return broadcast(df) if can_broadcast(df, max_bytes) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a typically small dimension by broadcast, falling back to a salted join if large."""
    dimension = checkpointed(dimension)
    if can_broadcast(dimension, max_bytes):
        return facts.join(broadcast(dimension), list(on), "left")
    return join_dimension_salted(facts, dimension, on)


def join_dimension_salted(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Left-join a large dimension, salting the hot keys of `facts` to spread them across tasks.

    Only the dimension rows of hot keys are replicated. The salt is a hash of the whole fact row,
    so it is stable across task retries; `facts` should include a row ID for an even distribution.

    Hot key detection scans `facts`, or only `sample` if given: a random sample whose `weight` is
    the number of facts each row represents. The sample affects partitioning but not the result.
    """
    on = list(on)
    row_hash = xxhash64(*facts.columns)
    key_source, weight = (facts, 1) if sample is None else (sample, col("weight"))
    blocks = Blocks.of(key_source, on, [row_hash], weight)
    if not blocks.n_cuts:
        return facts.join(dimension, on, "left")
    hot_keys = broadcast(blocks.large_groups())
    n_salts = coalesce("_n_blocks", lit(1))
    salted_facts = join_null_safe(facts, hot_keys, on, "left").select(
        *facts.columns, pmod(row_hash, n_salts).alias("_salt")
    )
    salted_dimension = dimension.join(hot_keys, on, "left").select(
        *dimension.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(salted_dimension, [*on, "_salt"], "left").drop("_salt")


def join_periods(df: DataFrame, time_col: str, periods: DataFrame) -> DataFrame:
    """Range-join each row to the periods where `period_start` <= `time_col` < `period_end`.

    A null `period_end` means the period is open-ended. Periods are exploded to one row per day,
    which turns the range join into an equi-join on the day.
    """
    first_day = greatest(
        truncate_to_day("period_start"),
        global_aggregate(df, F.min(truncate_to_day(time_col))),
    )
    last_day = least(
        truncate_to_day("period_end"),
        global_aggregate(df, F.max(truncate_to_day(time_col))),
    )
    period_days = (
        periods.withColumns({"_first_day": first_day, "_last_day": last_day})
        .filter(col("_first_day") <= col("_last_day"))
        .select(
            *periods.columns, explode(sequence("_first_day", "_last_day")).alias("_day")
        )
    )
    start = col("period_start")
    end = col("period_end")
    return (
        join_dimension(
            df.withColumn("_day", truncate_to_day(time_col)), period_days, ["_day"]
        )
        .filter((col(time_col) >= start) & (end.isNull() | (col(time_col) < end)))
        .drop("_day", "period_start", "period_end")
    )
