"""Data profiling statistics, each computed for all requested columns in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import LongType

from leadlight.functions.numeric import finite_or_null, sum_if
from leadlight.operators.joins import join_null_safe
from leadlight.operators.quantiles import quantile, rank_values
from leadlight.operators.rows import aggregate_columns, unpivot_features


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `n_null` per `column_name`. NaN and empty strings are not null."""
    aggregates = {
        name: [count("*").alias("n_rows"), (count("*") - count(name)).alias("n_null")]
        for name in columns
    }
    return aggregate_columns(df, "column_name", aggregates)


def count_values(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` and any `aggregates` over `keep`, per `feature` and `value`.

    Values are cast to strings, and nulls are included.
    """
    unpivoted_df = unpivot_features(
        df, {name: col(name).cast("string") for name in columns}, keep
    )
    return unpivoted_df.groupBy("feature", "value").agg(
        count("*").alias("n"), *aggregates
    )


def count_matches(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Count all rows (`n_rows`) and those where two columns match (`n_match`). Nulls never do."""
    return df.agg(
        count("*").alias("n_rows"),
        count_if(col(left_col) == col(right_col)).alias("n_match"),
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `feature` and a double `value`, keeping only finite values."""
    values = {name: finite_or_null(col(name)).cast("double") for name in columns}
    return unpivot_features(df, values, keep).filter(col("value").isNotNull())


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation and range of finite values per `feature`."""

    def build_aggregates(name: str) -> list[Column]:
        value = finite_or_null(col(name)).cast("double")
        # Sum longs as decimals: doubles lose precision on large integers, depending on row order.
        is_long = df.schema[name].dataType == LongType()
        total = F.sum(col(name).cast("decimal(38, 0)") if is_long else value)
        return [
            count(value).alias("n"),
            count_if(value.isNull()).alias("n_missing"),
            try_divide(total.cast("double"), count(value)).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return aggregate_columns(
        df, "feature", {name: build_aggregates(name) for name in columns}
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count finite values in `n_bins` equal-width bins per `feature`, including empty bins."""
    min_value = col("min_value")
    max_value = col("max_value")
    bin_number = col("bin")
    # Safe to broadcast because there is only one row per column.
    ranges = (
        describe(df, columns)
        .filter(col("n") > 0)
        .select("feature", min_value, max_value)
    )
    raw_bin = floor(n_bins * (col("value") - min_value) / (max_value - min_value))
    clamped_bin = when(max_value == min_value, 0).otherwise(
        least(raw_bin, lit(n_bins - 1))
    )
    counts = (
        unpivot_finite_values(df, columns)
        .join(broadcast(ranges), "feature")
        .groupBy("feature", clamped_bin.cast("int").alias("bin"))
        .agg(count("*").alias("n"))
    )
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
        .join(counts, ["feature", "bin"], "left")
        .select(
            "feature",
            "bin",
            (min_value + bin_number * (max_value - min_value) / n_bins).alias(
                "lower_edge"
            ),
            (min_value + (bin_number + 1) * (max_value - min_value) / n_bins).alias(
                "upper_edge"
            ),
            coalesce("n", lit(0)).alias("n"),
        )
    )


def compute_box_stats(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, min, max, whiskers and the outlier count per group.

    Whiskers end at the outermost values within `iqr_multiplier` interquartile ranges of the box.
    """
    ranked_df = rank_values(df.select(*by, value_col), by, value_col)
    quartiles = ranked_df.groupBy(*by).agg(
        quantile(value_col, 0.25).alias("q1"),
        quantile(value_col, 0.5).alias("median"),
        quantile(value_col, 0.75).alias("q3"),
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = col(value_col).between(col("q1") - margin, col("q3") + margin)
    return (
        join_null_safe(ranked_df.select(*by, value_col, "n_equal"), quartiles, by)
        .groupBy(*by)
        .agg(
            F.sum("n_equal").alias("n"),
            F.min(value_col).alias("min_value"),
            *(first(name).alias(name) for name in ("q1", "median", "q3")),
            F.max(value_col).alias("max_value"),
            F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
            sum_if(~is_inlier, "n_equal").alias("n_outliers"),
        )
    )
