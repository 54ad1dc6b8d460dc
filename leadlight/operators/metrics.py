"""Binary classification metrics, computed for any number of groups at once.

Inputs must have a non-null score and a `contacted` label of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from leadlight.functions.numeric import sum_if
from leadlight.operators.blocks import Blocks
from leadlight.policy import CONTACT_THRESHOLD
from leadlight.schema import LABEL
from leadlight.sources.storage import checkpointed

REPORT_COLUMNS = (
    "tp",
    "fp",
    "tn",
    "fn",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
)


def evaluate(scored_df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `n_positive`, `n_negative`, the exact `auc` and `REPORT_COLUMNS` per group.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half. It is null if a class is absent. It is derived from counts per distinct
    score, without materialising pairs or binning scores.
    """
    counts = checkpointed(scored_df.groupBy(*by, score_col).agg(*_class_counts()))
    counts_with_block = Blocks.of(counts, by, [score_col]).assign(counts)
    block_stats = (
        counts_with_block.withColumn(
            "won", _concordant_pairs([*by, "_block"], score_col)
        )
        .groupBy(*by, "_block")
        .agg(
            *_sums_or_zero("won", "positives", "negatives"),
            *_confusion_counts(score_col),
        )
    )
    # A block's positives also form concordant pairs with all negatives in lower-scoring blocks.
    cross_block_pairs = col("positives") * _negatives_below(by, "_block")
    summary = (
        block_stats.withColumn("won", col("won") + cross_block_pairs)
        .groupBy(*by)
        .agg(_auc().alias("auc"), *_sums_or_zero("tp", "fp", "tn", "fn"))
    )
    return _with_rates(summary)


def compute_classification_metrics(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all `evaluate` metrics except `auc` in a single aggregation."""
    indicators_df = scored_df.withColumns(
        {"positives": col(LABEL), "negatives": 1 - col(LABEL)}
    )
    return _with_rates(indicators_df.groupBy(*by).agg(*_confusion_counts(score_col)))


def approx_auc(
    scored_df: DataFrame, score_col: str, by: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Compute `approx_auc` and exact `n_positive` and `n_negative` per group, without a full sort.

    Each class is summarised by `n_quantiles` evenly spaced quantiles from a mergeable sketch, and
    the AUC is computed from the two summaries. A summary's error is at most half a quantile step
    plus the sketch's error, so the result is within 1.2 / `n_quantiles` of the exact AUC for any
    score distribution.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    summaries = scored_df.groupBy(*by, LABEL).agg(
        count("*").alias("n"),
        percentile_approx(score_col, probabilities, 10 * n_quantiles).alias("points"),
    )
    class_sizes = [
        F.max(when(col(LABEL) == label, col("n")).otherwise(0)).alias(name)
        for name, label in (("n_positive", 1), ("n_negative", 0))
    ]
    # Each group has at most 2 * `n_quantiles` rows from here on, so a regular window is safe.
    return (
        summaries.withColumn(score_col, explode("points"))
        .groupBy(*by, score_col)
        .agg(*_class_counts(), *class_sizes)
        .withColumn("won", _concordant_pairs(by, score_col))
        .groupBy(*by)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            _auc().alias("approx_auc"),
        )
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


def _sums_or_zero(*columns: str) -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]


def _negatives_below(by: Sequence[str], order_col: str) -> Column:
    # Cast to double because pair counts overflow 64 bits long before row counts do.
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (F.sum("negatives").over(running_window) - col("negatives")).cast("double")


def _concordant_pairs(by: Sequence[str], score_col: str) -> Column:
    return col("positives") * (_negatives_below(by, score_col) + col("negatives") / 2)


def _auc() -> Column:
    return try_divide(
        F.sum("won"), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _confusion_counts(score_col: str) -> list[Column]:
    predicted_positive = col(score_col) > CONTACT_THRESHOLD
    return [
        sum_if(predicted_positive, "positives").alias("tp"),
        sum_if(predicted_positive, "negatives").alias("fp"),
        sum_if(~predicted_positive, "negatives").alias("tn"),
        sum_if(~predicted_positive, "positives").alias("fn"),
    ]


def _with_rates(confusion_df: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (col(name) for name in ("tp", "fp", "tn", "fn"))
    positives, negatives = tp + fn, tn + fp
    n = positives + negatives

    def precision(n_correct: Column, n_incorrect: Column) -> Column:
        return coalesce(try_divide(n_correct, n_correct + n_incorrect), lit(0.0))

    weighted_precision_sum = positives * precision(tp, fp) + negatives * precision(
        tn, fn
    )
    accuracy = try_divide(tp + tn, n)
    return confusion_df.withColumns(
        {
            "n": n,
            "n_positive": positives,
            "n_negative": negatives,
            "accuracy": accuracy,
            "weighted_precision": try_divide(weighted_precision_sum, n),
            # Recall weighted by class support simplifies to accuracy.
            "weighted_recall": accuracy,
        }
    )
