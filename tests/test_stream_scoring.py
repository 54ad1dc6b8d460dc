"""Scoring streams produce the batch model's scores exactly once across restarts and deployments."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from leadlight.functions.draws import assign_canary_arm
from leadlight.functions.scores import is_labelled
from leadlight.functions.times import truncate_to_week
from leadlight.models.registry import ModelRegistry
from leadlight.models.scoring import load_model, score, score_with_models
from leadlight.models.training import fit_model, fit_models, forest
from leadlight.operators.leads import is_holdout
from leadlight.plans.rollout.canary import canary_assignment
from leadlight.sources.tables import read_table
from leadlight.sources.topic import decode_messages
from leadlight.streaming import (
    dashboard,
    end_to_end,
    published,
    runner,
    scoring,
    serving,
)
from leadlight.streaming.runner import TriggerConfig
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    assert_same_rows,
    assert_share,
    crash_in_second_batch,
    append_to_tables,
    read_json_records,
    pairwise_auc,
)


def read_decoded_messages(spark, data_dir):
    return decode_messages(read_table(spark, data_dir, "topic_messages"))


def test_resumed_stream_produces_batch_scores_exactly_once(spark, awkward, tmp_path):
    feed = awkward["lead_feed"]
    out_dir = tmp_path / "out"
    data_dir = append_to_tables(tmp_path, leads=awkward["leads"], lead_feed=feed[:80])
    assert (
        scoring.stream_score_leads(
            spark, data_dir, str(out_dir), ONE_FILE_PER_BATCH
        ).count()
        == 80
    )
    append_to_tables(tmp_path, lead_feed=feed[80:100])
    append_to_tables(tmp_path, lead_feed=feed[100:])
    streamed_df = scoring.stream_score_leads(
        spark, data_dir, str(out_dir), ONE_FILE_PER_BATCH, console=True
    )

    model = load_model(scoring.ensure_saved_forest(spark, data_dir, str(out_dir)))
    batch_df = score(model, read_table(spark, data_dir, "lead_feed")).selectExpr(
        "message_id",
        "prospect_id",
        "contacted",
        "double(probability > 0.5)",
        "probability",
    )
    assert_same_rows(streamed_df, batch_df)
    for checkpoint in ("checkpoint", "console_checkpoint"):
        assert len(list(out_dir.glob(f"{checkpoint}/commits/[0-9]*"))) == 3


def test_wide_schema_reader_handles_narrow_and_full_files(spark, awkward_dir, tmp_path):
    job = scoring.stream_read_wide_schema
    trigger = TriggerConfig(files_per_batch=40, interval=None)
    narrow_df = job(spark, awkward_dir, str(tmp_path), trigger)
    assert_matches_sql(narrow_df, job, awkward_dir)
    narrow_rows = narrow_df.collect()

    full_df = read_table(spark, awkward_dir, "leads").drop("record_id", "created_at")
    full_df.write.mode("append").parquet(str(tmp_path / "staged"))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path), trigger), narrow_rows + full_df.collect()
    )


def test_shadow_scores_match_batch_scores_per_model_after_crash(
    spark, awkward_dir, tmp_path
):
    with crash_in_second_batch(after_writes=1):
        scoring.stream_shadow_scoring(
            spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
        )
    streamed_df = scoring.stream_shadow_scoring(
        spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
    )

    registry = ModelRegistry(spark, str(tmp_path / "models"))
    models = {role: registry.load(role) for role in ("champion", "challenger")}
    assert [model.stages[-1].getNumTrees for model in models.values()] == [20, 100]
    batch_df = score_with_models(
        models, read_table(spark, awkward_dir, "lead_feed").distinct()
    )
    decision_exprs = (
        "if(champion > 0.7, 'high', 'regular')",
        "(champion > 0.7) <> (challenger > 0.7)",
    )
    assert_same_rows(
        streamed_df,
        batch_df.selectExpr("message_id", "contacted", *models, *decision_exprs),
    )


def test_messages_are_scored_once_by_assigned_arm_during_canary_ramp_up(
    spark, awkward, tmp_path
):
    feed = awkward["lead_feed"]
    out_dir = str(tmp_path / "out")
    data_dir = append_to_tables(tmp_path, leads=awkward["leads"], lead_feed=feed[:120])
    scoring.stream_canary_scoring(spark, data_dir, out_dir)
    append_to_tables(tmp_path, lead_feed=feed[120:])
    streamed_df = scoring.stream_canary_scoring(
        spark, data_dir, out_dir, traffic_pct=50
    )

    arms = {row[:2]: row.arm for row in canary_assignment(spark, data_dir).collect()}
    models = ModelRegistry(spark, f"{out_dir}/models").load_all(
        ["champion", "challenger"]
    )
    batch_df = score_with_models(models, read_table(spark, data_dir, "lead_feed"))
    messages_by_id = {row.message_id: row for row in batch_df.collect()}
    expected = []
    for position, message in enumerate(feed):
        row, traffic_pct = messages_by_id[message["message_id"]], (
            10 if position < 120 else 50
        )
        arm = (
            "champion"
            if row.prospect_id is None
            else arms[row.prospect_id, traffic_pct]
        )
        priority = "high" if row[arm] > 0.7 else "regular"
        expected.append((row.message_id, traffic_pct, arm, row[arm], priority))
    assert_same_rows(streamed_df.drop("prospect_id", "contacted"), expected)
    assert len({outcome[1:3] for outcome in expected}) == 4


def test_failed_query_stops_concurrent_query(spark):
    def fail_batch(batch_df, batch_id):
        raise ConnectionError("the sink went away")

    rate_df = spark.readStream.format("rate").load()
    healthy_query = (
        rate_df.writeStream.format("noop").trigger(processingTime="1 hour").start()
    )
    with pytest.raises(StreamingQueryException, match="the sink went away"):
        runner.await_termination(
            healthy_query, rate_df.writeStream.foreachBatch(fail_batch).start()
        )
    assert not healthy_query.isActive


def test_replay_scores_holdout_and_stops_only_its_own_query(spark, sample_dir, capsys):
    unrelated_writer = spark.readStream.format("rate").load().writeStream.format("noop")
    unrelated_writer.queryName("bystander").trigger(processingTime="1 hour").start()
    try:
        result_df = scoring.holdout_stream_replay(
            spark, sample_dir, pace=TriggerConfig(50, "1 second")
        )
        assert [query.name for query in spark.streams.active] == ["bystander"]
    finally:
        assert runner.stop_by_name(spark, "bystander")
    assert not runner.stop_by_name(spark, "bystander")

    labelled_df = read_table(spark, sample_dir, "leads").filter(is_labelled())
    model = fit_model(labelled_df.filter(~is_holdout(labelled_df)))
    batch_df = score(model, labelled_df.filter(is_holdout(labelled_df))).select(
        "record_id", "probability"
    )
    assert_same_rows(
        spark.sql("SELECT record_id, probability FROM holdout_scores"), batch_df
    )

    rows = result_df.collect()
    holdout = [row for row in rows if row.side == "holdout"]
    assert len(rows) == labelled_df.count()
    assert_share(len(holdout), len(rows), 0.2)
    assert {row[-3:] for row in rows if row.side == "fit"} == {(None, None, None)}
    assert all(row.hit == (row.prediction == row.contacted) for row in holdout)
    assert pairwise_auc((row.probability, row.contacted) for row in holdout) >= 0.85
    assert (
        f"accuracy: {sum(row.hit for row in holdout) / len(holdout)}"
        in capsys.readouterr().out
    )


def test_named_table_is_queryable_while_stream_is_active(spark, awkward_dir, tmp_path):
    leads_df = read_table(spark, awkward_dir, "leads")
    slow_trigger = TriggerConfig(1, "1000 hours")
    query = scoring.start_replay(
        fit_model(leads_df), leads_df, "live", str(tmp_path), slow_trigger, n_files=4
    )
    try:
        assert "probability" in spark.table("live").columns
        while not query.lastProgress:
            query.awaitTermination(0.2)
        assert (
            0 < spark.sql("SELECT * FROM live").count() < leads_df.count()
            and query.isActive
        )
    finally:
        assert runner.stop_by_name(spark, "live")


def test_serving_recovers_from_crash_between_history_and_hot_table_writes(
    spark, awkward_dir, tmp_path
):
    with crash_in_second_batch(after_writes=1):
        serving.serve_topic_scores(
            spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
        )
    served_df = serving.serve_topic_scores(
        spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
    )

    registry = ModelRegistry(spark, str(tmp_path / "models"))
    batch_df = score(
        registry.load(registry.production()),
        read_decoded_messages(spark, awkward_dir),
        "p",
    )
    expected = []
    for row in batch_df.collect():
        outcome = (row.p, "high", 1, 1) if row.p > 0.7 else (row.p, "regular", 1, 0)
        outcome = outcome if row.status == "ok" else (None, None, 0, 0)
        expected.append(
            (row.topic_offset, row.status, row.prospect_id, row.contacted, *outcome)
        )
    assert_same_rows(served_df, expected)

    rejected_df = batch_df.filter("status <> 'ok'").select(
        "topic_offset", "status", "payload"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(quarantine_df.select(*rejected_df.columns), rejected_df)
    records = read_json_records(tmp_path / "batches")
    assert [record["batch_id"] for record in records] == [0, 1, 2]
    assert sum(record["n_rows"] for record in records) == len(expected)
    assert sum(record["n_errors"] for record in records) == rejected_df.count()
    assert (
        sum(record["n_hot"] for record in records)
        == served_df.filter("n_hot = 1").count()
        > 0
    )


def test_replayed_batch_uses_original_model_after_new_deployment(
    spark, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    model = fit_model(read_table(spark, awkward_dir, "leads"))
    for version in ("first", "second"):
        registry.add(version, model)
    scorer = serving.TopicScorer(spark, registry, str(tmp_path))
    topic_df = runner.stream_table(
        spark, awkward_dir, "topic_messages", ONE_FILE_PER_BATCH
    )
    with pytest.raises(LookupError):
        scorer.serve(topic_df, ONE_FILE_PER_BATCH)

    registry.promote("first")
    with crash_in_second_batch(after_writes=1):
        scorer.serve(topic_df, ONE_FILE_PER_BATCH)
    registry.promote("second")
    scorer.serve(topic_df, ONE_FILE_PER_BATCH)
    versions_used = [
        record["model_version"] for record in read_json_records(tmp_path / "batches")
    ]
    assert versions_used == ["first", "first", "second"]


def test_serving_routes_configured_share_of_prospects_to_canary(
    spark, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    fitted_models = fit_models(
        read_table(spark, awkward_dir, "leads"), [forest(2, 2), forest(3, 3)]
    )
    models = dict(zip(("champion", "challenger"), fitted_models))
    for version, model in models.items():
        registry.add(version, model)
    registry.promote("champion")
    registry.set_canary("challenger", 50)
    scorer = serving.TopicScorer(spark, registry, str(tmp_path), threshold=0.0)
    scorer.handle(read_table(spark, awkward_dir, "topic_messages"), 0)

    leads_df = read_decoded_messages(spark, awkward_dir).filter("status = 'ok'")
    batch_rows = (
        score_with_models(models, leads_df)
        .withColumn("arm", assign_canary_arm(lit(50)))
        .collect()
    )
    assert {row.arm for row in batch_rows} == set(models)
    assert_same_rows(
        scorer.hot.read().select("topic_offset", "model_version", "probability"),
        [(row.topic_offset, row.arm, row[row.arm]) for row in batch_rows],
    )


def test_dashboard_snapshots_are_cumulative_by_week(spark, tiny_dir, tmp_path):
    snapshots_df = dashboard.stream_live_dashboard(spark, tiny_dir, str(tmp_path))
    assert not spark.streams.active
    model = load_model(scoring.ensure_saved_forest(spark, tiny_dir, str(tmp_path)))
    scored_df = score(model, read_table(spark, tiny_dir, "lead_feed").distinct())
    batch_rows = scored_df.withColumn("week", truncate_to_week("arrived_at")).collect()
    expected = []
    for week in {row.week for row in batch_rows}:
        rows = [row for row in batch_rows if row.week <= week]
        hits = [
            (row.probability > 0.5) == row.contacted
            for row in rows
            if row.contacted in (0, 1)
        ]
        prospect_ids = {row.prospect_id for row in rows} - {None}
        n_high = sum(row.probability > 0.7 for row in rows)
        expected.append(
            (
                week,
                len(rows),
                len(prospect_ids),
                len(hits),
                n_high,
                sum(hits) / len(hits),
            )
        )
    assert_same_rows(snapshots_df, expected)
    assert_same_rows(
        dashboard.stream_live_dashboard(spark, tiny_dir, str(tmp_path)), expected
    )


def test_model_is_swapped_once_without_message_loss(spark, sample_dir, tmp_path):
    rows = serving.stream_model_swap(
        spark, sample_dir, str(tmp_path), range_rows=400
    ).collect()
    batch_sizes = [
        record["n_rows"] for record in read_json_records(tmp_path / "batches")
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) <= 400
    old_offsets = [row.topic_offset for row in rows if row.model_used == "old"]
    new_offsets = [row.topic_offset for row in rows if row.model_used == "new"]
    assert max(old_offsets) < min(new_offsets)
    assert pairwise_auc((row.probability, row.contacted) for row in rows) >= 0.85

    registry = ModelRegistry(spark, str(tmp_path / "models"))
    models = {version: registry.load(version) for version in ("old", "new")}
    expected = []
    for row in score_with_models(
        models, read_decoded_messages(spark, sample_dir)
    ).collect():
        version_used = "old" if row.topic_offset <= max(old_offsets) else "new"
        if row.status == "ok":
            expected.append(
                (row.topic_offset, row.contacted, version_used, row[version_used])
            )
    assert_same_rows(rows, expected)
    assert_same_rows(
        serving.stream_model_swap(spark, sample_dir, str(tmp_path)), expected
    )
    assert registry.roll_back() == "old"


def test_partial_result_is_subset_of_final_result(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        published.query_scored_leads(spark, str(tmp_path))
    with crash_in_second_batch(after_writes=1):
        published.monitor_scored_leads(
            spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
        )
    partial_rows = published.query_scored_leads(
        spark.newSession(), str(tmp_path)
    ).collect()
    final_df = published.monitor_scored_leads(
        spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH
    )
    final_rows = final_df.collect()
    assert 0 < len(partial_rows) < len(final_rows)
    assert all(row in final_rows for row in partial_rows)


def test_end_to_end_scores_stream_split_and_is_idempotent(spark, sample_dir, tmp_path):
    out_dir = str(tmp_path)
    rows = end_to_end.csv_to_scores_end_to_end(spark, sample_dir, out_dir).collect()
    streamed_rows = [row for row in rows if row.side == "stream"]
    assert len(streamed_rows) == pq.read_table(tmp_path / "stream").num_rows
    assert (
        len(rows) - len(streamed_rows) == pq.read_table(tmp_path / "training").num_rows
    )
    assert {row[-2:] for row in rows if row.side == "training"} == {(None, None)}
    assert (
        pairwise_auc((row.probability, row.contacted) for row in streamed_rows) >= 0.85
    )

    assert end_to_end.score_prepared(spark, out_dir).count() == len(streamed_rows)
    assert_same_rows(
        end_to_end.csv_to_scores_end_to_end(spark, sample_dir, out_dir), rows
    )
