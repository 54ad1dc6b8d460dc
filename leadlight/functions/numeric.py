"""Expressions and aggregates over values that may be null, NaN or infinite."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    lit,
    when,
    xxhash64,
)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value.cast("double")) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def bin_index(value: Column, bin_edges: Sequence[float]) -> Column:
    """Return the number of ascending `bin_edges` <= `value`, or null for null or NaN input."""
    bin_expr = when(value.isNull() | isnan(value), lit(None).cast("int"))
    for index, edge in enumerate(bin_edges):
        bin_expr = bin_expr.when(value < edge, index)
    return bin_expr.otherwise(len(bin_edges))


def positive_part(value: Column) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def true_fraction(condition: Column) -> Column:
    """Compute the fraction of rows where `condition` is true, ignoring nulls."""
    return avg(condition.cast("int"))


def approx_distinct(value: Column) -> Column:
    """Estimate the distinct non-null count with HyperLogLog (0.8% standard error)."""
    # Hash first because the sketch does not support doubles or empty strings directly.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, lgConfigK=14))
