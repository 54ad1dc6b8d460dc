"""Drift and outlier detection for incoming leads, using the training data as the baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnan, lit, log, when

from leadlight.functions.numeric import bin_index, sum_if
from leadlight.operators.profile import unpivot_finite_values
from leadlight.operators.quantiles import discrete_percentile, rank_values
from leadlight.operators.rows import unpivot_features
from leadlight.policy import DRIFT_BIN_EDGES, OUTLIER_PERCENTILE
from leadlight.schema import NUMERIC_FEATURES


def count_by_bin(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` per `feature` and `bin`.

    Numeric features are binned by `DRIFT_BIN_EDGES`; categorical features get one bin per value.
    Nulls and NaN go into the null bin.
    """
    binned = unpivot_features(
        df, {name: _feature_bin(name) for name in features}, keep=by
    )
    return binned.groupBy(*by, "feature", col("value").alias("bin")).agg(
        count("*").alias("n")
    )


def align_bin_counts(
    current: DataFrame, baseline: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Align two `count_by_bin` results into `n_current` and `n_baseline` for every bin in either."""
    is_current = col("is_current")
    return (
        current.withColumn("is_current", lit(True))
        .unionByName(baseline.withColumn("is_current", lit(False)))
        .groupBy(*by, "bin")
        .agg(
            sum_if(is_current, "n").alias("n_current"),
            sum_if(~is_current, "n").alias("n_baseline"),
        )
    )


def kl_divergence() -> Column:
    """Aggregate `align_bin_counts` output into KL(current || baseline), with add-one smoothing.

    With smoothed counts c and b that total C and B, the sum of p ln(p / q) equals
    sum(c ln(c / b)) / C - ln(C / B). This form needs no join or window to compute the totals.
    """
    current = col("n_current") + 1
    baseline = col("n_baseline") + 1
    total = F.sum(current)
    kl = F.sum(current * log(current / baseline)) / total - log(total / F.sum(baseline))
    return greatest(kl, lit(0.0))


def compute_upper_limits(
    history: DataFrame, percentile: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return each numeric feature's `upper_limit`: the given `percentile` of its finite values."""
    ranked = rank_values(
        unpivot_finite_values(history, NUMERIC_FEATURES), ["feature"], "value"
    )
    return ranked.groupBy("feature").agg(
        discrete_percentile("value", percentile).alias("upper_limit")
    )


def outlier_reason(value: Column, upper_limit: Column) -> Column:
    """Return 'negative' below zero, 'high' above `upper_limit`, or null if in range or missing."""
    return when(value < 0, "negative").when(
        ~isnan(value) & (value > upper_limit), "high"
    )


def _feature_bin(feature: str) -> Column:
    if feature in DRIFT_BIN_EDGES:
        return bin_index(col(feature), DRIFT_BIN_EDGES[feature]).cast("string")
    return col(feature)
