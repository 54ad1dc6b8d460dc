"""Tests for the persisted outputs and rerun behaviour of batch jobs."""

import pyarrow.parquet as pq
import pytest

from leadlight.plans.curation import lead_updates, score_warehouse, selection
from leadlight.plans.monitoring.drift import drift_kl, retraining_triggers
from leadlight.plans.rollout.canary import ab_test_conversion, post_deploy_check
from leadlight.plans.rollout.shadow import promotion_gate
from leadlight.plans.routing.queues import email_campaign_audience, route_leads
from leadlight.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    crash_in_second_batch,
    append_to_tables,
    read_json_records,
)


def test_feed_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    state_table = lead_updates.ProspectStateTable(spark, str(tmp_path))
    state_table.start_from(read_table(spark, awkward_dir, "leads"))
    feed_df = read_table(spark, awkward_dir, "lead_feed")
    for batch_filter in (
        "message_id >= 120",
        "message_id < 50",
        "message_id BETWEEN 30 AND 150",
    ):
        state_table.merge(feed_df.filter(batch_filter))
    state_table.start_from(read_table(spark, awkward_dir, "leads"))
    assert_matches_sql(
        state_table.read(), lead_updates.upsert_leads_from_feed, awkward_dir
    )


def test_backfill_updates_only_labels_and_is_idempotent(spark, awkward_dir, tmp_path):
    labels_df = lead_updates.backfill_contact_labels(spark, awkward_dir, str(tmp_path))
    lead_updates.backfill_contact_labels(spark, awkward_dir, str(tmp_path))
    stored_df = lead_updates.get_relabelled_leads_table(spark, str(tmp_path)).read()
    leads_df = read_table(spark, awkward_dir, "leads")
    assert_same_rows(stored_df.drop("contacted"), leads_df.drop("contacted"))
    assert_same_rows(
        *(df.select("record_id", "contacted") for df in (stored_df, labels_df))
    )
    updated_ids = pq.read_table(tmp_path / "leads" / "changes")["record_id"].to_pylist()
    assert_same_rows(zip(updated_ids), labels_df.filter("changed").select("record_id"))


@pytest.mark.parametrize("n_writes", [1, 2])
def test_warehouse_resumes_after_failure_and_ignores_replayed_increment(
    spark, awkward_dir, tmp_path, n_writes
):
    with crash_in_second_batch(after_writes=n_writes):
        score_warehouse.load_score_warehouse(
            spark, awkward_dir, str(tmp_path), n_increments=5
        )
    score_warehouse.load_score_warehouse(
        spark, awkward_dir, str(tmp_path), n_increments=2
    )
    warehouse = score_warehouse.ScoreWarehouse(spark, str(tmp_path))
    warehouse.load(read_table(spark, awkward_dir, "score_log").filter("score_id < 100"))
    assert_matches_sql(
        warehouse.read(), score_warehouse.load_score_warehouse, awkward_dir
    )


def test_late_arriving_row_updates_only_its_event_day(spark, tmp_path):
    def make_attempt(score_id, event_day, received_day):
        timestamps = {
            "event_time": at(days=event_day),
            "received_at": at(days=received_day),
        }
        return {
            "score_id": score_id,
            "model_version": "v1",
            "serving": "live",
            **timestamps,
        }

    output_dir = tmp_path / "out"
    data_dir = append_to_tables(
        tmp_path, score_log=[make_attempt(day, day, day) for day in range(3)]
    )
    score_warehouse.load_score_warehouse(
        spark, data_dir, str(output_dir), n_increments=1
    )
    append_to_tables(tmp_path, score_log=[make_attempt(9, event_day=0, received_day=9)])
    for _ in range(2):
        score_warehouse.load_score_warehouse(spark, data_dir, str(output_dir))
    (updated_row,) = pq.read_table(output_dir / "daily" / "changes").to_pylist()
    assert (updated_row["event_day"], updated_row["n_attempts"]) == (at().date(), 2)


def test_warehouse_loads_attempts_arriving_behind_watermark(spark, tmp_path):
    def load_and_count(*attempts):
        base_fields = {
            "model_version": "v1",
            "serving": "live",
            "event_time": at(),
            "prospect_id": "p",
        }
        score_log = [
            base_fields | {"score_id": score_id, "received_at": at(minutes=minute)}
            for score_id, minute in attempts
        ]
        data_dir = append_to_tables(tmp_path, score_log=score_log)
        daily_df = score_warehouse.load_score_warehouse(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(daily_df, score_warehouse.load_score_warehouse, data_dir)
        return daily_df.first().n_attempts

    assert load_and_count((1, 10)) == 1
    assert load_and_count((2, 9), (3, 20)) == 3
    before_watermark = (4, -9 * 24 * 60)
    at_watermark = (5, 20)
    assert load_and_count(before_watermark) == 4
    assert load_and_count(at_watermark) == 5
    assert load_and_count((2, 9), (3, 20)) == 5


def test_extract_drops_days_outside_training_window(spark, tmp_path):
    for record_id, day in enumerate((0, 1, 30)):
        lead = {"record_id": record_id, "contacted": 0, "created_at": at(days=day)}
        selection.training_window_extract(
            spark, append_to_tables(tmp_path, leads=[lead]), str(tmp_path)
        )
    assert sorted(
        pq.read_table(tmp_path / "training_window")["record_id"].to_pylist()
    ) == [1, 2]


def test_validation_reports_flags_and_logs_unusable_features(
    spark, tmp_path, capsys, caplog
):
    lead = {
        "record_id": 1,
        "total_visits": -1,
        "browse_time": 3,
        "city": " ",
        "country": "Select",
    }
    selection.validate_training_rows(spark, append_to_tables(tmp_path, leads=[lead]))
    assert "blank_category" in capsys.readouterr().out
    logged_features = {
        record.args[0] for record in caplog.records if record.name == selection.__name__
    }
    assert {"total_visits", "city", "status_tag"} <= logged_features
    assert not {"browse_time", "country"} & logged_features


def test_each_queue_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    routed_df = route_leads(spark, awkward_dir, str(tmp_path))
    for queue in ("high", "regular"):
        queue_df = spark.read.parquet(str(tmp_path / "queues" / f"priority={queue}"))
        assert_same_rows(
            queue_df, routed_df.filter(routed_df.priority == queue).drop("priority")
        )


def test_campaign_audience_overwrites_previous_output(
    spark, tiny_dir, empty_dir, tmp_path
):
    assert email_campaign_audience(spark, tiny_dir, str(tmp_path)).count() > 0
    email_campaign_audience(spark, empty_dir, str(tmp_path))
    assert pq.read_table(tmp_path / "audience").num_rows == 0


def test_drifted_features_raise_alerts(spark, sample_dir, tmp_path):
    drifted_df = drift_kl(spark, sample_dir, str(tmp_path)).filter("drifted")
    assert 0 < drifted_df.count() < 10
    assert_same_rows(
        (alert.values() for alert in read_json_records(tmp_path / "alerts")), drifted_df
    )


def test_retraining_decision_is_persisted_for_scheduler(spark, tiny_dir, tmp_path):
    signals_df = retraining_triggers(spark, tiny_dir, str(tmp_path))
    (decision,) = read_json_records(tmp_path)
    assert decision["retrain"] is signals_df.first().retrain
    assert_same_rows(
        (signal.values() for signal in decision["signals"]), signals_df.drop("retrain")
    )


def test_promotion_gate_uses_exclusive_thresholds_and_alerts_unless_deploying(
    spark, tmp_path
):
    # Number of negatives (out of 20) that the single positive outranks, so AUC = count / 20.
    concordant_pairs = {"good": 18, "at upper": 17, "at lower": 16, "bad": 15}
    attempts = [
        {
            "model_version": version,
            "serving": "shadow",
            "score": score,
            "contacted": label,
        }
        for version, n_concordant in concordant_pairs.items()
        for score, label in [
            (0.5, 1),
            *((0.1 if i < n_concordant else 0.9, 0) for i in range(20)),
        ]
    ]
    data_dir = append_to_tables(
        tmp_path,
        score_log=[{"score_id": i, **attempt} for i, attempt in enumerate(attempts)],
        model_releases=[
            {"model_version": version, "stage": "shadow"}
            for version in concordant_pairs
        ],
    )
    decisions_df = promotion_gate(spark, data_dir, str(tmp_path)).select(
        "model_version", "decision"
    )
    assert dict(decisions_df.collect()) == {
        "good": "deploy",
        "at upper": "keep_current",
        "at lower": "keep_current",
        "bad": "retrain",
    }
    alerted_versions = {
        alert["model_version"] for alert in read_json_records(tmp_path / "alerts")
    }
    assert alerted_versions == set(concordant_pairs) - {"good"}


@pytest.mark.parametrize(
    ("new_contacts", "after_deploy", "at_canary"),
    [
        (63, "complete", "continue"),
        (62, "rollback", "continue"),
        (50, "rollback", "rollback"),
    ],
)
def test_conversion_drop_triggers_rollback_decision(
    spark, tmp_path, new_contacts, after_deploy, at_canary
):
    attempts = [
        {
            "score_id": hour * 1000 + i,
            "prospect_id": f"p{i}",
            "contacted": int(i < n_contacts),
            "model_version": version,
            "serving": "live",
            "score": 0.9,
            "received_at": at(hours=hour),
        }
        for version, hour, n_contacts in (("old", 1, 70), ("new", 2, new_contacts))
        for i in range(100)
    ]

    def run_check(check, stage, hour):
        release = dict(
            release_id=1, model_version="new", stage=stage, started_at=at(hours=hour)
        )
        data_dir = append_to_tables(
            tmp_path / stage, score_log=attempts, model_releases=[release]
        )
        decision = check(spark, data_dir, data_dir).first().decision
        assert len(read_json_records(tmp_path / stage / "alerts")) == (
            decision == "rollback"
        )
        return decision

    assert run_check(post_deploy_check, "full", 2) == after_deploy
    assert run_check(ab_test_conversion, "canary", 0) == at_canary
