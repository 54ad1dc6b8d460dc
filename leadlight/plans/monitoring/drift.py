"""Detect drift between incoming leads and training data, and evaluate retraining triggers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
)

from leadlight import policy
from leadlight.functions.scores import is_live
from leadlight.functions.times import truncate_to_day
from leadlight.operators.drift import (
    count_by_bin,
    kl_divergence,
    align_bin_counts,
    compute_upper_limits,
    outlier_reason,
)
from leadlight.operators.joins import join_dimension
from leadlight.operators.metrics import evaluate
from leadlight.operators.rows import (
    from_records,
    global_aggregate,
    unpivot_features,
    deduplicate,
)
from leadlight.operators.score_log import get_labelled_scores
from leadlight.parallel import run_parallel_steps
from leadlight.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from leadlight.sources.storage import checkpointed, new_temp_path, write_record
from leadlight.sources.tables import read_table, write_alerts


def drift_kl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_kl: float = policy.DRIFT_KL_THRESHOLD,
) -> DataFrame:
    """Measure feature drift using KL divergence and write an alert for each drifted feature."""
    divergences = _compute_kl_divergences(_compute_aligned_bins(spark, data_dir))
    drift = checkpointed(divergences.withColumn("drifted", col("kl") > max_kl))
    write_alerts(drift.filter("drifted"), out_dir or new_temp_path(spark, "drift"))
    return drift


def new_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Find categorical values in the feed, such as channels or cities, not seen in training."""
    feed = read_table(spark, data_dir, "lead_feed")
    seen = unpivot_features(read_table(spark, data_dir, "leads"), features).distinct()
    incoming = unpivot_features(
        feed, features, keep=["message_id", "prospect_id", "arrived_at"]
    )
    # Filter out known values first, so deduplication shuffles only the few unseen ones.
    joined = join_dimension(
        incoming, seen.withColumn("seen", lit(True)), ["feature", "value"]
    )
    unseen = (
        joined.filter((col("value") != "") & col("seen").isNull())
        .distinct()
        .groupBy("feature", "value")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("prospect_id").alias("n_prospects"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    share = (
        col("n_messages") / global_aggregate(feed, count_distinct("message_id"))
    ).alias("share")
    return unseen.select(
        "feature", "value", "n_messages", share, "n_prospects", "first_arrived_at"
    )


def unusual_browsing_leads(
    spark: SparkSession, data_dir: str, *, percentile: int = policy.OUTLIER_PERCENTILE
) -> DataFrame:
    """Find incoming leads with outliers in their browsing features.

    A value is an outlier if it is negative or above the training data's `percentile` (default 99).
    """
    # Safe to broadcast: one row per numeric feature.
    limits = compute_upper_limits(read_table(spark, data_dir, "leads"), percentile)
    reason = outlier_reason(col("value"), col("upper_limit")).alias("reason")
    feed = read_table(spark, data_dir, "lead_feed")
    return (
        unpivot_features(feed, NUMERIC_FEATURES, keep=["message_id", "prospect_id"])
        .join(broadcast(limits), "feature", "left")
        .select("message_id", "feature", "prospect_id", "value", "upper_limit", reason)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def retraining_triggers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_auc: float = policy.RETRAIN_AUC_THRESHOLD,
    max_kl: float = policy.DRIFT_KL_THRESHOLD,
    auc_days: int = 7,
) -> DataFrame:
    """Decide whether to retrain based on recent live AUC, drift, and new channels or cities.

    The decision and its signals are written to `decision.json` for a scheduler to read.
    """
    auc, bins = run_parallel_steps(
        spark,
        lambda: _compute_recent_auc(read_table(spark, data_dir, "score_log"), auc_days),
        lambda: checkpointed(_compute_aligned_bins(spark, data_dir)),
    )
    kl = _compute_kl_divergences(bins).agg(F.max("kl")).first()[0]
    unseen = bins.filter((col("n_baseline") == 0) & (col("bin") != ""))
    new_channels, new_cities = unseen.agg(
        count_if(col("feature") == "capture_channel").cast("double"),
        count_if(col("feature") == "city").cast("double"),
    ).first()

    signals = [
        {"signal": "auc", "figure": auc, "fired": auc is not None and auc < min_auc},
        {"signal": "drift", "figure": kl, "fired": kl is not None and kl > max_kl},
        {"signal": "new_channels", "figure": new_channels, "fired": new_channels > 0},
        {"signal": "new_cities", "figure": new_cities, "fired": new_cities > 0},
    ]
    should_retrain = any(signal["fired"] for signal in signals)
    path = f"{out_dir or new_temp_path(spark, 'triggers')}/decision.json"
    write_record(spark, path, {"retrain": should_retrain, "signals": signals})
    decision = from_records(
        spark, signals, "signal string, figure double, fired boolean"
    )
    return decision.withColumn("retrain", lit(should_retrain))


def _compute_recent_auc(score_log: DataFrame, days: int) -> float | None:
    last_day = score_log.agg(F.max(truncate_to_day("received_at"))).first()[0]
    # A literal cutoff enables predicate pushdown, so the scan skips older log data.
    cutoff = date_sub(lit(last_day), days - 1).cast("timestamp_ntz")
    recent = score_log.filter(is_live() & (col("received_at") >= cutoff))
    return evaluate(get_labelled_scores(recent), "score").first().auc


def _compute_aligned_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = deduplicate(
        read_table(spark, data_dir, "lead_feed"), "message_id", *FEATURES
    )
    baseline = count_by_bin(read_table(spark, data_dir, "leads"), FEATURES)
    return align_bin_counts(count_by_bin(messages, FEATURES), baseline, ["feature"])


def _compute_kl_divergences(bins: DataFrame) -> DataFrame:
    return bins.groupBy("feature").agg(
        count("*").alias("n_bins"), kl_divergence().alias("kl")
    )
