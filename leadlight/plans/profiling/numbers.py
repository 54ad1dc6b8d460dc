"""Numeric feature distributions: summary statistics, box-plot statistics and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

from leadlight.functions.scores import is_labelled
from leadlight.operators.profile import (
    compute_box_stats,
    describe,
    unpivot_finite_values,
    compute_histograms,
)
from leadlight.schema import LABEL, NUMERIC_FEATURES
from leadlight.sources.tables import read_table


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of the three numeric features."""
    return describe(read_table(spark, data_dir, "leads"), NUMERIC_FEATURES)


def browse_time_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of browsing time for each label."""
    return compute_box_stats(
        read_table(spark, data_dir, "leads"), "browse_time", by=[LABEL]
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, *, n_bins: int = 20
) -> DataFrame:
    """Build equal-width histograms of the three numeric features."""
    return compute_histograms(
        read_table(spark, data_dir, "leads"), NUMERIC_FEATURES, n_bins
    )


def approx_numeric_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate quantiles of the numeric features by label, in one pass and without a sort.

    Each estimate is a value from its group, with a rank error of at most n / `accuracy`.
    """
    labelled_leads = read_table(spark, data_dir, "leads").filter(is_labelled())
    estimates = percentile_approx("value", [pct / 100 for pct in percents], accuracy)
    quantiles = (
        unpivot_finite_values(labelled_leads, NUMERIC_FEATURES, keep=[LABEL])
        .groupBy("feature", LABEL)
        .agg(count("*").alias("n"), estimates.alias("estimate"))
    )
    return (
        quantiles.withColumn("pct", lit(list(percents)))
        .select("feature", LABEL, "n", inline(arrays_zip("pct", "estimate")))
        .select("feature", LABEL, "pct", "n", "estimate")
    )
