"""Canary traffic assignment and conversion checks for each rollout step."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from leadlight import policy
from leadlight.functions.draws import assign_canary_arm
from leadlight.functions.numeric import sum_if
from leadlight.functions.scores import has_score, is_high_priority, is_labelled, is_live
from leadlight.operators.joins import join_periods
from leadlight.operators.rows import deduplicate
from leadlight.schema import LABEL
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table, write_alerts


def canary_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[int] = policy.CANARY_STEPS,
    seed: int = policy.SEED,
) -> DataFrame:
    """Assign each prospect in the feed to the champion or the challenger at every traffic step.

    Assignment is deterministic given the prospect ID and seed. A prospect in the challenger arm
    stays there as traffic increases.
    """
    feed = read_table(spark, data_dir, "lead_feed").filter(
        col("prospect_id").isNotNull()
    )
    return (
        feed.groupBy("prospect_id")
        .agg(count_distinct("message_id").alias("n_messages"))
        .select(
            "prospect_id", explode(lit(list(steps))).alias("traffic_pct"), "n_messages"
        )
        .withColumn("arm", assign_canary_arm(col("traffic_pct"), seed))
    )


def canary_traffic_audit(
    spark: SparkSession, data_dir: str, *, tolerance_pct: int = 5
) -> DataFrame:
    """Check that each canary step reached its planned share of prospects without arm overlap.

    `n_in_both_arms` counts prospects scored by both models during a step, which contaminate its
    A/B test. `on_plan` is true if the observed share is within `tolerance_pct` percentage points
    of the planned share, and null if the step had no traffic.
    """
    canary_steps = _read_canary_steps(spark, data_dir)
    live_attempts = read_table(spark, data_dir, "score_log").filter(is_live())
    counts = (
        _join_canary_attempts(live_attempts, canary_steps)
        .groupBy("release_id", "prospect_id")
        .agg(
            F.max("is_challenger").alias("ever"), F.min("is_challenger").alias("always")
        )
        .groupBy("release_id")
        .agg(
            count("*").alias("n_prospects"),
            count_if("ever").alias("n_challenger"),
            count_if(col("ever") & ~col("always")).alias("n_in_both_arms"),
        )
    )
    observed_pct = try_divide(100 * col("n_challenger"), "n_prospects")
    return _with_counts(canary_steps, counts).select(
        "release_id",
        "model_version",
        "traffic_pct",
        "n_prospects",
        "n_challenger",
        observed_pct.alias("observed_pct"),
        "n_in_both_arms",
        (F.abs(observed_pct - col("traffic_pct")) <= tolerance_pct).alias("on_plan"),
    )


def ab_test_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    critical_z: float = 1.96,
) -> DataFrame:
    """Test each canary step for lower high-priority lead conversion in the challenger arm.

    Arms are compared at the prospect level with a pooled two-proportion z-test. A 'rollback'
    decision writes an alert and is applied by `enforce_rollbacks`.
    """
    canary_steps = _read_canary_steps(spark, data_dir)
    counts = (
        _join_canary_attempts(
            _read_high_priority_outcomes(spark, data_dir), canary_steps, LABEL
        )
        .groupBy("release_id", "is_challenger", "prospect_id")
        .agg(F.max(LABEL).alias(LABEL))
        .groupBy("release_id")
        .agg(
            *_conversion_counts("new", col("is_challenger")),
            *_conversion_counts("old", ~col("is_challenger")),
        )
    )
    n_new, n_old = col("n_new"), col("n_old")
    pooled_rate = try_divide(col("won_new") + col("won_old"), n_new + n_old)
    variance = sum(
        try_divide(pooled_rate * (1 - pooled_rate), n) for n in (n_new, n_old)
    )
    z = try_divide(_conversion_rate("new") - _conversion_rate("old"), sqrt(variance))
    decision = when(z.isNull(), "undecided").when(z < -critical_z, "rollback")
    results = _with_counts(canary_steps, counts).select(
        "release_id",
        "model_version",
        n_new.alias("challenger_n"),
        _conversion_rate("new").alias("challenger_rate"),
        n_old.alias("champion_n"),
        _conversion_rate("old").alias("champion_rate"),
        z.alias("z"),
        decision.otherwise("continue").alias("decision"),
    )
    return _write_verdict_alerts(results, out_dir)


def post_deploy_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hours: int = 24,
    least_percent: int = 90,
) -> DataFrame:
    """Compare conversion before and after each full deployment to decide whether to roll back.

    The decision is 'rollback' if the conversion rate of high-priority leads in the `hours` after
    deployment is below `least_percent` % of the rate in the `hours` before it. That decision
    writes an alert and is applied by `enforce_rollbacks`.
    """
    deployments = read_table(spark, data_dir, "model_releases").filter(
        col("stage") == "full"
    )
    started_at = col("started_at")
    interval = lit(timedelta(hours=hours))
    period_bounds = {
        "period_start": started_at - interval,
        "period_end": started_at + interval,
    }
    outcomes = _read_high_priority_outcomes(spark, data_dir).select(
        "score_id", "received_at", LABEL
    )
    period_outcomes = join_periods(
        outcomes, "received_at", deployments.withColumns(period_bounds)
    )
    is_after = (col("received_at") >= started_at).alias("is_after")
    counts = (
        deduplicate(period_outcomes, "score_id", "release_id", is_after, LABEL)
        .groupBy("release_id")
        .agg(
            *_conversion_counts("before", ~col("is_after")),
            *_conversion_counts("after", col("is_after")),
        )
    )
    # Cross-multiply as decimals to compare the two rates exactly.
    scaled_rate_after = col("won_after").cast("decimal(38, 0)") * col("n_before")
    scaled_rate_before = col("won_before").cast("decimal(38, 0)") * col("n_after")
    decision = (
        when(least("n_before", "n_after") == 0, "undecided")
        .when(scaled_rate_after * 100 < scaled_rate_before * least_percent, "rollback")
        .otherwise("complete")
    )
    results = _with_counts(deployments, counts).select(
        "release_id",
        "model_version",
        "n_before",
        _conversion_rate("before").alias("rate_before"),
        "n_after",
        _conversion_rate("after").alias("rate_after"),
        decision.alias("decision"),
    )
    return _write_verdict_alerts(results, out_dir)


def with_release_periods(releases: DataFrame) -> DataFrame:
    """Add `period_start` and `period_end`: a rollout step lasts until a later one starts."""
    # There is only one row per distinct start time, so an unpartitioned window is safe.
    start_times = releases.select("started_at").distinct()
    periods = start_times.select(
        "started_at",
        col("started_at").alias("period_start"),
        lead("started_at").over(Window.orderBy("started_at")).alias("period_end"),
    )
    return releases.join(periods, "started_at")


def _write_verdict_alerts(results: DataFrame, out_dir: str | None) -> DataFrame:
    results = checkpointed(results)
    rollbacks = results.filter(col("decision") == "rollback")
    write_alerts(rollbacks, out_dir or new_temp_path(results.sparkSession, "rollout"))
    return results


def _read_canary_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = with_release_periods(read_table(spark, data_dir, "model_releases"))
    return steps.filter(col("stage") == "canary")


def _join_canary_attempts(
    attempts: DataFrame, canary_steps: DataFrame, *columns: str
) -> DataFrame:
    """Join scoring attempts to canary steps by time, adding `is_challenger`; keep `columns`."""
    prospect_attempts = attempts.filter(col("prospect_id").isNotNull()).select(
        "prospect_id", "received_at", col("model_version").alias("scored_by"), *columns
    )
    is_challenger = col("scored_by") == col("model_version")
    return join_periods(prospect_attempts, "received_at", canary_steps).withColumn(
        "is_challenger", is_challenger
    )


def _read_high_priority_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = read_table(spark, data_dir, "score_log")
    return score_log.filter(
        is_live() & has_score() & is_high_priority(col("score")) & is_labelled()
    )


def _conversion_counts(group: str, condition: Column) -> list[Column]:
    return [
        count_if(condition).alias(f"n_{group}"),
        sum_if(condition, LABEL).alias(f"won_{group}"),
    ]


def _conversion_rate(group: str) -> Column:
    return try_divide(f"won_{group}", f"n_{group}")


def _with_counts(releases: DataFrame, counts: DataFrame) -> DataFrame:
    return releases.join(counts, "release_id", "left").fillna(0)
