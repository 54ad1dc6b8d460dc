"""Small relational operators shared by most jobs."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    lit,
    max_by,
    rank,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

# Maps each output column to an aggregate function and its input expression. The function must
# also be able to merge its own partial results (sum, min or max).
AggregationSpecs = Mapping[str, tuple[Callable[[Column], Column], Column]]


def distinct_within_groups(
    df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Return distinct rows, partitioned and sorted by `group_cols`. Each group must fit one task.

    A plain `distinct` spreads a group across all partitions. Co-locating its rows improves shuffle
    compression, and a later join or aggregation on `group_cols` has little or nothing to shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(*df.columns)
    # Duplicates share a rank, which equals the row number of the first occurrence.
    is_first = row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def deduplicate(
    df: DataFrame, id_col: str, *columns: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Select `id_col` and `columns`, dropping duplicates caused by redelivery.

    Rows with the same `id_col` must be exact duplicates. A plain `distinct` is then enough, and
    Spark runs it as a hash aggregate that starts removing duplicates before the shuffle. Pass some
    of the selected columns as `within` to co-locate rows that share those values instead; see
    `distinct_within_groups`.
    """
    selected_df = df.select(id_col, *columns)
    return (
        distinct_within_groups(selected_df, within)
        if within
        else selected_df.distinct()
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_specs: AggregationSpecs
) -> DataFrame:
    """Group `df` by `key_cols` and apply `agg_specs`."""
    aggregates = (
        agg_fn(expr).alias(name) for name, (agg_fn, expr) in agg_specs.items()
    )
    return df.groupBy(*key_cols).agg(*aggregates)


def unpivot_features(
    df: DataFrame,
    features: Mapping[str, Column] | Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the `keep` columns, `feature` and `value`.

    `features` lists column names or maps feature names to expressions. All must have the same type.
    """
    if isinstance(features, Mapping):
        df = df.select(*keep, *(expr.alias(name) for name, expr in features.items()))
    return df.unpivot(list(keep), list(features), "feature", "value")


def aggregate_columns(
    df: DataFrame,
    name_col: str,
    aggregates: Mapping[str, Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate many columns in one pass and return one row per column and `by` group.

    `aggregates` maps each column name to its aggregate expressions, which must use the same
    aliases for all columns.
    """
    structs = (
        struct(lit(name).alias(name_col), *aggregates[name]) for name in aggregates
    )
    wide_df = df.groupBy(*by).agg(array(*structs).alias("_figures"))
    return wide_df.select(*by, inline("_figures"))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery for use in another DataFrame."""
    return df.agg(aggregate).scalar()


def preview(
    df: DataFrame, order_cols: Sequence[Column | str], n: int = 20
) -> DataFrame:
    """Return the first `n` rows sorted by `order_cols`. Each task keeps only its local top `n`."""
    return df.orderBy(*order_cols).limit(n)


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records of fitted-model metadata. Missing fields are null.

    Unlike `createDataFrame`, this starts no Python workers.
    """
    records_json = lit(json.dumps(records, default=str))
    parsed_records = from_json(
        records_json, ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed_records))
