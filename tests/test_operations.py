"""Tests for rollback enforcement, priority thresholds, CRM sync and pseudonymization."""

import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from leadlight.models.registry import ModelRegistry
from leadlight.plans.curation.pseudonyms import pseudonym, pseudonymize_history
from leadlight.plans.rollout.enforcement import enforce_rollbacks
from leadlight.plans.routing import crm
from leadlight.plans.routing.definition import ThresholdHistory, redefine_high_priority
from leadlight.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    append_to_tables,
    read_json_records,
    get_physical_plan,
)


def rollout(base_dir, *steps: tuple[str, str, bool], first_id: int = 0) -> str:
    """Write releases ten days apart with their score logs and return the data directory.

    Each step is (version, stage, should_fail). A failing step's version has no conversions.
    """
    releases, score_log = [], []
    for release_id, (version, stage, should_fail) in enumerate(steps, first_id):
        start_fields = {"traffic_pct": 25, "started_at": at(days=10 * release_id)}
        releases.append(
            {
                "release_id": release_id,
                "model_version": version,
                "stage": stage,
                **start_fields,
            }
        )
        arms = [
            ("other", 1, 1 if stage == "canary" else -1),
            (version, int(not should_fail), 1),
        ]
        for i, (arm_version, label, hour) in enumerate(arms * 10):
            high_score = {
                "score_id": 100 * release_id + i,
                "serving": "live",
                "score": 0.9,
            }
            outcome = {
                "prospect_id": str(i),
                "model_version": arm_version,
                "contacted": label,
            }
            score_log.append(
                high_score
                | outcome
                | {"received_at": at(days=10 * release_id, hours=hour)}
            )
    return append_to_tables(base_dir, model_releases=releases, score_log=score_log)


def test_rollbacks_and_alerts_are_idempotent(spark, tmp_path):
    expected = [
        ("v1", "canary", False, "none", None, 25),
        ("v1", "full", True, "alert_only", "v1", 0),
        ("v2", "canary", True, "withdraw_canary", "v1", 0),
        ("v2", "canary", False, "none", "v1", 25),
        ("v2", "full", True, "restore_previous", "v1", 0),
        ("v3", "full", True, "restore_previous", "v1", 0),
        ("v4", "full", False, "none", "v4", 0),
        ("v4", "full", True, "alert_only", "v4", 0),
    ]
    data_dir = rollout(tmp_path, *(step[:3] for step in expected))
    registry_dir = tmp_path / "registry"
    for _ in range(2):
        assert_same_rows(
            enforce_rollbacks(spark, data_dir, str(registry_dir)).drop(
                "model_version", "stage", "decision"
            ),
            [
                (release_id, *step[3:], int(step[2]))
                for release_id, step in enumerate(expected)
            ],
        )
        assert len(read_json_records(registry_dir / "releases")) == len(expected) + 3
        assert [
            alert["release_id"] for alert in read_json_records(registry_dir / "alerts")
        ] == [1, 2, 4, 5, 7]


def test_rollback_can_be_deferred_and_does_not_override_later_release(spark, tmp_path):
    data_dir = rollout(tmp_path, ("v1", "full", False), ("v2", "full", True))
    registry = ModelRegistry(spark, f"{tmp_path}/registry")

    def run_enforcement(**options):
        actions_df = enforce_rollbacks(spark, data_dir, registry.path, **options)
        return actions_df.collect()[-1].action, registry.production()

    assert run_enforcement(roll_back=False) == ("alert_only", "v2")
    assert run_enforcement() == ("restore_previous", "v1")
    registry.release("v2")
    assert run_enforcement() == ("restore_previous", "v2")


def test_threshold_selection_is_exact_and_idempotent(spark, tmp_path):
    outcomes = [(0.9, 1)] * 22 + [(0.6, 0)] * 3 + [(0.29, 0)]
    score_log = [
        dict(
            score_id=i, prospect_id=str(i), serving="live", score=score, contacted=label
        )
        for i, (score, label) in enumerate(outcomes)
    ]
    data_dir = append_to_tables(tmp_path, score_log=score_log)

    def update_threshold(**options):
        rows = redefine_high_priority(
            spark, data_dir, str(tmp_path), **options
        ).collect()
        assert (
            ThresholdHistory(spark, str(tmp_path)).threshold_pct()
            == rows[0].threshold_pct
        )
        return rows[0].threshold_pct, [
            row.movement for row in rows if row.movement != "unchanged"
        ]

    assert update_threshold() == update_threshold() == (29, ["promoted"] * 3)
    assert pq.read_table(tmp_path / "queues" / "priority=high").num_rows == 25
    assert update_threshold(precision_pct=88.1) == (60, [])
    assert update_threshold(threshold_pct=90) == (90, ["demoted"] * 22)
    for subdir in ("definitions", "retraining_triggers"):
        records = read_json_records(tmp_path / subdir)
        assert [tuple(record.values()) for record in records] == [
            (29, 70),
            (60, 29),
            (90, 60),
        ]


def test_incremental_crm_sync_matches_reference_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def sync(**options):
        return crm.sync_crm_changes(spark, awkward_dir, str(tmp_path), **options)

    initial_count = sync(last_day=at().date()).count()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(crm, "publish_record", lambda *_: 1 / 0)
        sync()
    assert sync(last_day=at().date()).count() == initial_count > 0
    sync(last_day=at(days=1).date())
    assert sync().count() > initial_count
    assert_matches_sql(sync(), crm.sync_crm_changes, awkward_dir)


def test_late_arriving_score_is_sent_in_next_sync(spark, tmp_path):
    def append_and_sync(day, score):
        attempt = {
            "score_id": day,
            "prospect_id": "p",
            "serving": "live",
            "received_at": at(),
        }
        data_dir = append_to_tables(tmp_path, score_log=[attempt | {"score": score}])
        return crm.sync_crm_changes(
            spark, data_dir, data_dir, last_day=at(days=day).date()
        )

    append_and_sync(0, 0.9)
    assert_same_rows(
        append_and_sync(1, 0.7).select("sync_day", "operation", "previous_score"),
        [(at().date(), "insert", None), (at(days=1).date(), "delete", 0.9)],
    )


# Dummy HMAC keys for testing only.
@pytest.mark.parametrize("key", ["sésame", "longer than one block " * 9])
def test_export_replaces_prospect_ids_with_hmac_pseudonyms(
    spark, awkward, awkward_dir, tmp_path, key
):
    def compute_hmac(text):
        return (
            None
            if text is None
            else hmac.digest(key.encode(), text.encode(), "sha256").hex()
        )

    tables = ("leads", "score_log", "site_activity", "agent_contacts")
    sorted_leads = sorted(awkward["leads"], key=lambda row: row["record_id"])
    latest_record_ids = {
        row["prospect_id"]: row["record_id"] for row in sorted_leads
    } | {None: None}
    result_df = pseudonymize_history(spark, awkward_dir, str(tmp_path), key=key)
    expected = set()
    for name in tables:
        source_df = read_table(spark, awkward_dir, name).drop("lead_number").distinct()
        exported_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert_same_rows(exported_df.drop("prospect_id"), source_df.drop("prospect_id"))
        for row in source_df.collect():
            expected.add(
                (
                    name,
                    row[0],
                    compute_hmac(row.prospect_id),
                    latest_record_ids.get(row.prospect_id),
                )
            )
    assert_same_rows(result_df, expected)
    assert "0x" not in get_physical_plan(
        source_df.select(pseudonym(spark, col("prospect_id"), key))
    )
