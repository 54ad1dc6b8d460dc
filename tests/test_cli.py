"""Test CLI commands in the sequences an operator would run them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadlight import cli
from leadlight.catalog import jobs
from leadlight.plans.ingest.exports import unpack_exports
from tests.support import read_json_records


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_prepare_train_stream_and_monitor(spark, run, tiny_dir, tmp_path):
    model_dir = tmp_path / "model"
    scores_dir = tmp_path / "scores"
    assert "training:" in run(
        "prepare", unpack_exports(spark, tiny_dir), tmp_path, "--files", 3
    )
    metrics_path = tmp_path / "metrics.json"
    assert "auc" in run(
        "train", tmp_path / "training", model_dir, metrics_path, "--trees", 5
    )
    assert set(read_json_records(tmp_path)[0]) == {
        "auc",
        "accuracy",
        "precision",
        "recall",
    }

    run("stream", model_dir, tmp_path / "stream", scores_dir, "--catch-up")
    n_staged = pq.read_table(tmp_path / "stream").num_rows
    output = run(
        "monitor",
        scores_dir,
        "--sql",
        "SELECT concat('n=', count(*)) FROM scored_leads",
    )
    assert f"n={n_staged} " in output

    run("score", model_dir, tmp_path / "stream", tmp_path / "batch")
    assert pq.read_table(tmp_path / "batch" / "scored_leads").num_rows == n_staged


def test_stages_can_run_individually(spark, run, tiny_dir, tmp_path):
    exports = unpack_exports(spark, tiny_dir)
    assert "action_match" in run("explore", exports)
    for stage, expected_text in (
        ("prepare", "side"),
        ("train", "auc"),
        ("stream", "probability"),
    ):
        assert expected_text in run("end-to-end", exports, tmp_path, "--stage", stage)


def test_retrain_serve_and_roll_back(run, sample_dir, tmp_path):
    assert "deploy" in run("retrain", sample_dir, tmp_path / "registry")
    run("serve", sample_dir, tmp_path / "registry", tmp_path / "served", "--catch-up")
    assert pq.read_table(tmp_path / "served" / "hot").num_rows > 0
    assert "test_auc" in run(
        "compare", tmp_path / "registry", f"{sample_dir}/leads.parquet"
    )
    with pytest.raises(LookupError, match="no earlier release"):
        run("rollback", tmp_path / "registry")


@pytest.mark.parametrize("job", ["class_balance", "stream_hot_leads_upsert"])
def test_runs_job_by_name(run, tiny_dir, tmp_path, job):
    run("run", job, tiny_dir, tmp_path)
    assert pq.read_table(tmp_path / "result").num_rows > 0


def test_options_are_passed_to_job_and_upserts_are_queryable(run, tiny_dir, tmp_path):
    run("run", "stream_hot_leads_upsert", tiny_dir, tmp_path, "--threshold", 0.2)
    sql = "SELECT min(score) > 0.2 AND min(score) < 0.7 FROM hot_leads"
    assert "true" in run("monitor", tmp_path, "--name", "hot_leads", "--sql", sql)
    assert run("leftovers", tmp_path) == ""
    with pytest.raises(SystemExit, match="no option top_labels"):
        run("run", "class_balance", tiny_dir, tmp_path, "--top-labels", 5)


def test_stored_cutoff_applies_to_routing_and_crm_sync(run, tiny_dir, tmp_path):
    run("redefine", tiny_dir, tmp_path / "rule", "--cutoff", 90)
    run(
        "run",
        "route_leads",
        tiny_dir,
        tmp_path / "routed",
        "--definitions",
        tmp_path / "rule",
    )
    assert (
        min(
            pq.read_table(tmp_path / "routed/queues/priority=high")["score"].to_pylist()
        )
        > 0.9
    )
    run(
        "sync",
        tiny_dir,
        tmp_path,
        "--last-day",
        "2025-04-30",
        "--definitions",
        tmp_path / "rule",
    )
    changes = pq.read_table(tmp_path / "changes").to_pylist()
    assert min(row["score"] for row in changes if row["operation"] == "insert") > 0.9
    assert max(row["sync_day"] for row in changes) <= "2025-04-30"


def test_replay_defaults_to_one_file_every_five_seconds(
    run, tiny_dir, tmp_path, monkeypatch
):
    assert "holdout accuracy" in run(
        "replay", tiny_dir, tmp_path, "--files", 2, "--catch-up"
    )
    monkeypatch.setattr(
        cli, "holdout_stream_replay", lambda *args, **_: print(args[-1])
    )
    assert "files_per_batch=1, interval='5 seconds'" in run(
        "replay", tiny_dir, tmp_path
    )


def test_every_job_is_listed_with_its_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("jobs").splitlines())
    assert descriptions.keys() == jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in descriptions
        if f"| `{name}` | {descriptions[name]} |" not in readme
    ] == []
