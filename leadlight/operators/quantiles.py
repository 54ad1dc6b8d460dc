"""Exact quantiles for groups of any size.

Spark's `percentile` holds each group's distinct values in the memory of one task. This module
counts and ranks values across the cluster, then computes each quantile with a regular aggregate:

    rank_values(df, ["day"], "latency").groupBy("day").agg(quantile("latency", 0.95))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from leadlight.operators.running import with_running_aggregates
from leadlight.sources.storage import checkpointed


def rank_values(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the count `n_equal` and cumulative count `n_up_to` per group and non-null value.

    Each row also has its group's value count (`n_values`) and sum (`total`).
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    counts = checkpointed(
        non_null_df.groupBy(*by, value_col).agg(count("*").alias("n_equal"))
    )
    totals = {
        "n_values": "n_equal",
        "total": col(value_col).cast("double") * col("n_equal"),
    }
    return with_running_aggregates(
        counts, by, [value_col], sums={"n_up_to": "n_equal"}, totals=totals
    )


def mean() -> Column:
    """Aggregate `rank_values` output to the mean."""
    return F.max(col("total") / col("n_values"))


def sample_stddev(value_col: str) -> Column:
    """Aggregate `rank_values` output to the sample standard deviation (null for a single value)."""
    # Square deviations from the mean, not raw values, for numerical stability at low variance.
    deviation = col(value_col) - col("total") / col("n_values")
    return sqrt(try_divide(F.sum(col("n_equal") * deviation**2), F.sum("n_equal") - 1))


def quantile(value_col: str, p: float) -> Column:
    """Aggregate `rank_values` output to the quantile interpolated at position p * (n - 1)."""
    position = (col("n_values") - 1) * p
    lower = _value_at(value_col, floor(position)).cast("double")
    upper = _value_at(value_col, ceil(position)).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `rank_values` output to the nearest-rank percentile.

    This is the smallest value with at least `percent` % of values at or below it.
    """
    return F.min(
        when(col("n_up_to") * 100 >= col("n_values") * percent, col(value_col))
    )


def _value_at(value_col: str, position: Column) -> Column:
    return F.min(when(col("n_up_to") > position, col(value_col)))
