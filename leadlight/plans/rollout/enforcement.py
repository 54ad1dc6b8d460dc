"""Rollout enforcement: apply each step to the model registry and roll back failed steps."""

from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from leadlight.models.registry import ModelRegistry
from leadlight.operators.rows import from_records
from leadlight.parallel import in_parallel
from leadlight.plans.rollout.canary import ab_test_conversion, post_deploy_check
from leadlight.sources.storage import exists, new_temp_path, publish_record
from leadlight.sources.tables import read_table


def enforce_rollbacks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roll_back: bool = True,
) -> DataFrame:
    """Roll back failed canaries and deployments, writing one alert for each.

    `out_dir` is the model registry used for serving; alerts go to its `alerts` directory. If
    `roll_back` is false, failed steps only alert. Every registry change records its cause, so the
    job is idempotent and can run on a schedule. Returns each step with its resulting state.
    """
    registry = ModelRegistry(spark, out_dir or new_temp_path(spark, "registry"))
    # Collect to the driver: there is only one row per step, and steps must be applied in order.
    checks = [ab_test_conversion, post_deploy_check]
    check_results = in_parallel(
        spark, lambda check: check(spark, data_dir).collect(), checks
    )
    results_by_release = {
        row.release_id: row.asDict() for rows in check_results for row in rows
    }
    releases = read_table(spark, data_dir, "model_releases").filter(
        "stage IN ('canary', 'full')"
    )

    records = []
    for step in releases.orderBy("started_at", "release_id").collect():
        record = step.asDict() | results_by_release[step.release_id]
        alert_path = f"{registry.path}/alerts/step-{step.release_id}.json"
        failed = record["decision"] == "rollback"
        if failed and not exists(spark, alert_path):
            publish_record(spark, alert_path, record)
        outcome = _apply_release_step(registry, step, failed, roll_back)
        records.append(record | outcome | {"n_alerts": int(exists(spark, alert_path))})
    return from_records(
        spark,
        records,
        "release_id bigint, model_version string, stage string, decision string, action string, "
        "production_version string, canary_pct bigint, n_alerts bigint",
    )


def _apply_release_step(
    registry: ModelRegistry, step: Row, failed: bool, roll_back: bool
) -> dict[str, Any]:
    """Apply a step, and optionally roll it back if it failed and has not been superseded."""
    start_cause, failure_cause = (
        f"step {step.release_id} {event}" for event in ("begins", "fails")
    )
    is_canary = step.stage == "canary"
    if not registry.caused_by(start_cause):
        if is_canary:
            registry.set_canary(step.model_version, step.traffic_pct, start_cause)
        else:
            registry.release(step.model_version, start_cause)

    state = registry.caused_by(start_cause)
    action = "alert_only" if failed else "none"
    if failed and roll_back and registry.rollout() == state:
        if is_canary:
            registry.set_canary(None, 0, failure_cause)
        elif registry.previous() not in (None, step.model_version):
            registry.roll_back(failure_cause)
    if rollback_state := registry.caused_by(failure_cause):
        state = rollback_state
        action = "withdraw_canary" if is_canary else "restore_previous"
    return {
        "action": action,
        "production_version": state.version,
        "canary_pct": state.canary_pct,
    }
