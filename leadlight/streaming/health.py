"""Streaming metrics for scoring service health and the data quality of incoming leads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    lit,
    percentile_approx,
)

from leadlight.functions.numeric import approx_distinct, sum_if
from leadlight.functions.scores import is_live, latency_ms
from leadlight.functions.times import (
    truncate_to_day,
    truncate_to_minutes,
    seconds_between,
)
from leadlight.operators.drift import count_by_bin, kl_divergence, align_bin_counts
from leadlight.operators.rows import global_aggregate
from leadlight.policy import DRIFT_KL_THRESHOLD
from leadlight.sources.incremental import KeyedTable
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_deduplicated_batches,
    run_update_batches,
    stream_table,
)

_PERCENTILES = (50, 95, 99)
_DAILY_STATE_PARTITIONS = 8


def stream_throughput_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Monitor the scoring service's throughput, error rate and lag per minute.

    `lag_seconds` is the time from the minute's latest event to its latest scoring attempt.
    `worst_delay_seconds` is the maximum delay of any single event.
    """
    out_dir = out_dir or new_temp_path(spark, "throughput")
    metrics_table = KeyedTable(
        spark,
        f"{out_dir}/minutes",
        "minute_start timestamp_ntz, n_attempts bigint, per_second double, n_failed bigint, "
        "error_rate double, lag_seconds double, worst_delay_seconds double, "
        "last_received timestamp_ntz, last_event timestamp_ntz",
        ["minute_start"],
    )
    aggregations = {
        "n_attempts": (F.sum, lit(1)),
        "n_failed": (F.sum, col("error_code").isNotNull().cast("int")),
        "worst_delay_seconds": (
            F.max,
            seconds_between(col("event_time"), col("received_at")),
        ),
        "last_received": (F.max, col("received_at")),
        "last_event": (F.max, col("event_time")),
    }
    derived_metrics = {
        "per_second": col("n_attempts") / 60,
        "error_rate": col("n_failed") / col("n_attempts"),
        "lag_seconds": seconds_between(col("last_event"), col("last_received")),
    }

    def upsert_metrics(batch: DataFrame, batch_id: int) -> None:
        attempts = batch.withColumn("minute_start", truncate_to_minutes("received_at"))
        metrics_table.apply(
            batch_id,
            metrics_table.folded(attempts, batch_id, aggregations).withColumns(
                derived_metrics
            ),
        )

    score_log = stream_table(spark, data_dir, "score_log", pace)
    timings = score_log.select("score_id", "error_code", "event_time", "received_at")
    run_deduplicated_batches(
        timings, "score_id", "received_at", upsert_metrics, out_dir, pace
    )
    return metrics_table.read().drop("last_received", "last_event")


def stream_quality_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    features: Sequence[str] = ("total_visits", "browse_time"),
    max_kl: float = DRIFT_KL_THRESHOLD,
) -> DataFrame:
    """Monitor daily null rates of incoming leads and their drift from the historical baseline.

    Counts per day and bin are stored alongside the metrics, so a late row updates its day's
    metrics without rereading that day's messages.
    """
    out_dir = out_dir or new_temp_path(spark, "quality")
    baseline = checkpointed(
        count_by_bin(read_table(spark, data_dir, "leads"), features)
    )
    key_columns = ["event_day", "feature"]
    key_schema = "event_day date, feature string"
    bin_schema = f"{key_schema}, bin string, n bigint"
    metrics_schema = (
        f"{key_schema}, n bigint, null_rate double, kl double, alert boolean"
    )
    bin_table = KeyedTable(spark, f"{out_dir}/bins", bin_schema, [*key_columns, "bin"])
    metrics_table = KeyedTable(spark, f"{out_dir}/days", metrics_schema, key_columns)

    def upsert_metrics(messages: DataFrame, batch_id: int) -> None:
        batch_counts = count_by_bin(messages, features, by=["event_day"])
        bin_table.apply(
            batch_id, bin_table.folded(batch_counts, batch_id, {"n": (F.sum, col("n"))})
        )

        affected_days = global_aggregate(messages, collect_set("event_day"))
        current_counts = bin_table.read().filter(
            array_contains(affected_days, col("event_day"))
        )
        daily_baseline = baseline.withColumn("days", affected_days).select(
            *baseline.columns, explode("days").alias("event_day")
        )
        aligned_counts = align_bin_counts(current_counts, daily_baseline, key_columns)
        daily_metrics = aligned_counts.groupBy(*key_columns).agg(
            F.sum("n_current").alias("n"),
            (sum_if(col("bin").isNull(), "n_current") / F.sum("n_current")).alias(
                "null_rate"
            ),
            kl_divergence().alias("kl"),
        )
        metrics_table.apply(
            batch_id, daily_metrics.withColumn("alert", col("kl") > max_kl)
        )

    dated_messages = (
        stream_table(spark, data_dir, "lead_feed", pace)
        .filter(col("event_time").isNotNull())
        .select(
            "message_id",
            "arrived_at",
            truncate_to_day("event_time").alias("event_day"),
            *features,
        )
    )
    run_deduplicated_batches(
        dated_messages, "message_id", "arrived_at", upsert_metrics, out_dir, pace
    )
    return metrics_table.read()


def stream_approx_serving_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain approximate daily distinct prospect counts and latency percentiles for a dashboard.

    The state store holds two small sketches per day, regardless of traffic volume. Every delivered
    row is counted, including duplicates.
    """
    out_dir = out_dir or new_temp_path(spark, "serving_health")
    metrics_table = KeyedTable(
        spark,
        f"{out_dir}/days",
        "score_day date, n_rows bigint, approx_prospects bigint, n_timed bigint, "
        + ", ".join(f"p{pct}_ms double" for pct in _PERCENTILES),
        ["score_day"],
    )
    latency_percentiles = percentile_approx(
        latency_ms(), [pct / 100 for pct in _PERCENTILES], 2_000
    )
    daily_metrics = (
        stream_table(spark, data_dir, "score_log", pace)
        .filter(is_live())
        .groupBy(truncate_to_day("received_at").alias("score_day"))
        .agg(
            count("*").alias("n_rows"),
            approx_distinct(col("prospect_id")).alias("approx_prospects"),
            count(latency_ms()).alias("n_timed"),
            *(
                latency_percentiles[i].alias(f"p{pct}_ms")
                for i, pct in enumerate(_PERCENTILES)
            ),
        )
    )

    def upsert_metrics(updates: DataFrame, batch_id: int) -> None:
        metrics_table.apply(batch_id, updates)

    run_update_batches(
        daily_metrics,
        upsert_metrics,
        out_dir,
        pace,
        state_partitions=_DAILY_STATE_PARTITIONS,
    )
    return metrics_table.read()
