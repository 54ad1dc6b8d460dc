"""Ranking and classification metrics per model version, covering live and shadow scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
)

from leadlight.functions.numeric import sum_if
from leadlight.functions.scores import count_thresholds_exceeded
from leadlight.functions.times import truncate_to_week
from leadlight.operators.metrics import (
    REPORT_COLUMNS,
    approx_auc,
    compute_classification_metrics,
    evaluate,
)
from leadlight.operators.score_log import get_labelled_scores
from leadlight.schema import LABEL
from leadlight.sources.tables import read_table


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model version."""
    metrics = evaluate(
        _read_labelled_scores(spark, data_dir), "score", by=["model_version"]
    )
    return metrics.select("model_version", "n_positive", "n_negative", "auc")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's confusion matrix, accuracy and class-weighted precision and recall."""
    metrics = compute_classification_metrics(
        _read_labelled_scores(spark, data_dir), "score", by=["model_version"]
    )
    return metrics.select("model_version", *REPORT_COLUMNS)


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each version's weekly AUC to within 0.003 without sorting the score log."""
    score_log = read_table(spark, data_dir, "score_log")
    scores = get_labelled_scores(
        score_log, "model_version", truncate_to_week("received_at").alias("week_start")
    )
    return approx_auc(scores, "score", by=["model_version", "week_start"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate per version and threshold (0 to 100%)."""
    # Pre-aggregate so only about 200 rows per version are exploded across the thresholds.
    n_exceeded = count_thresholds_exceeded(col("score")).alias("n_exceeded")
    counts = (
        _read_labelled_scores(spark, data_dir)
        .groupBy("model_version", LABEL, n_exceeded)
        .count()
    )
    is_flagged = col("threshold_pct") < col("n_exceeded")
    is_positive = col(LABEL) == 1
    n_flagged = sum_if(is_flagged, "count")
    tp = sum_if(is_flagged & is_positive, "count")
    return (
        counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy("model_version", "threshold_pct")
        .agg(
            n_flagged.alias("n_flagged"),
            tp.alias("tp"),
            try_divide(tp, n_flagged).alias("flagged_precision"),
            try_divide(tp, sum_if(is_positive, "count")).alias("recall"),
            try_divide(n_flagged - tp, sum_if(~is_positive, "count")).alias(
                "false_positive_rate"
            ),
        )
    )


def conversion_by_score_bucket(
    spark: SparkSession, data_dir: str, *, n_buckets: int = 10
) -> DataFrame:
    """Compare mean score and actual contact rate in equal-width score buckets for each version."""
    bucket = least(floor(col("score") * n_buckets), lit(n_buckets - 1)).cast("int")
    return (
        _read_labelled_scores(spark, data_dir)
        .groupBy("model_version", bucket.alias("bucket"))
        .agg(
            count("*").alias("n"),
            F.sum(LABEL).alias("n_contacted"),
            avg(LABEL).alias("conversion_rate"),
            avg("score").alias("mean_score"),
        )
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(
        read_table(spark, data_dir, "score_log"), "model_version"
    )
