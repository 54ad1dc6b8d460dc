"""Streaming results match batch results across micro-batch boundaries and crashes between writes."""

from functools import partialmethod

import pytest

from leadlight.models.scoring import load_model, score
from leadlight.operators.leads import get_current_leads
from leadlight.plans.features.activity import behaviour_features
from leadlight.sources.incremental import DailyLog, KeyedTable
from leadlight.sources.tables import read_table
from leadlight.streaming import activity, conversions, health, published, serving
from leadlight.streaming.scoring import ensure_saved_forest
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_matches_sql,
    assert_same_rows,
    at,
    crash_in_second_batch,
    append_to_tables,
)

# Number of tables each job writes per micro-batch.
WRITE_COUNTS_BY_JOB = {
    activity.stream_feature_store: 2,
    activity.stream_visits: 4,
    conversions.stream_hot_lead_conversions: 2,
    health.stream_quality_drift: 3,
    health.stream_throughput_lag: 2,
    published.monitor_scored_leads: 1,
    published.stream_hot_leads_upsert: 1,
    serving.stream_decode_topic: 2,
}


@pytest.mark.parametrize(
    ("job", "n_writes"),
    [
        (job, n + 1)
        for job, writes in WRITE_COUNTS_BY_JOB.items()
        for n in range(writes)
    ],
)
def test_recovers_from_crash_after_any_write_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job, n_writes
):
    with crash_in_second_batch(after_writes=n_writes):
        job(spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path), ONE_FILE_PER_BATCH), job, awkward_dir
    )


@pytest.mark.parametrize("job", [activity.stream_feature_store, activity.stream_visits])
def test_compaction_preserves_results(spark, awkward, tmp_path, monkeypatch, job):
    for table_cls, options in (
        (DailyLog, {"merge_every": 2}),
        (KeyedTable, {"compact_every": 2}),
    ):
        monkeypatch.setattr(
            table_cls, "__init__", partialmethod(table_cls.__init__, **options)
        )
    for part in range(6):
        data_dir = append_to_tables(
            tmp_path, site_activity=awkward["site_activity"][part::6]
        )
    assert_matches_sql(
        job(spark, data_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH), job, data_dir
    )
    assert list(tmp_path.glob("out/seen_ids/_merged/*/0-3"))


def test_activity_scores_match_batch_scores_after_crash(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    with crash_in_second_batch(after_writes=3):
        activity.stream_score_activity(spark, awkward_dir, out_dir, ONE_FILE_PER_BATCH)
    streamed_df = activity.stream_score_activity(
        spark, awkward_dir, out_dir, ONE_FILE_PER_BATCH
    )

    profiles_df = get_current_leads(
        read_table(spark, awkward_dir, "leads"),
        *("capture_channel", "referral_source", "city", "country", "status_tag"),
    )
    features_df = behaviour_features(spark, awkward_dir).join(
        profiles_df, "prospect_id", "left"
    )
    expected_df = score(
        load_model(ensure_saved_forest(spark, awkward_dir, out_dir)), features_df
    )
    priority_expr = "if(probability > 0.7, 'high', 'regular')"
    assert_same_rows(
        streamed_df, expected_df.selectExpr(*streamed_df.columns[:-1], priority_expr)
    )


def test_lead_created_after_stream_start_rescores_prospect(spark, tmp_path):
    numeric_features = {
        "total_visits": 1,
        "browse_time": 1,
        "listings_per_session": 1.0,
    }
    leads = [
        dict(record_id=n, contacted=n % 2, city="ab"[n % 2], **numeric_features)
        for n in range(80)
    ]
    event = {"event_id": 1, "prospect_id": "p", "event_time": at(), "arrived_at": at()}

    def ingest_and_get_priority(**tables):
        data_dir = append_to_tables(tmp_path, **tables)
        (row,) = activity.stream_score_activity(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()
        return row.priority

    prospect_lead = {"prospect_id": "p", "record_id": 100, "city": "a"}
    assert (
        ingest_and_get_priority(leads=[*leads, prospect_lead], site_activity=[event])
        == "regular"
    )
    assert (
        ingest_and_get_priority(leads=[prospect_lead | {"record_id": 101, "city": "b"}])
        == "high"
    )


def test_very_late_event_reads_only_nearby_and_visit_end_partitions(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_visits(events):
        rows = [
            {
                "event_id": minute,
                "prospect_id": prospect_id,
                "event_time": at(minutes=minute),
            }
            for prospect_id, minute in events
        ]
        data_dir = append_to_tables(
            tmp_path, site_activity=[row | {"arrived_at": at()} for row in rows]
        )
        return activity.stream_visits(spark, data_dir, f"{tmp_path}/out")

    crawler_events = [("crawler", minute) for minute in range(0, 9 * 1440, 30)]
    ingest_and_get_visits(
        [*crawler_events, *(("daily", day * 1440 + 1) for day in range(30))]
    )
    days_read = set()
    original_look_back = DailyLog.look_back

    def look_back_spy(log, days, before):
        days_read.update(days)
        return original_look_back(log, days, before)

    monkeypatch.setattr(DailyLog, "look_back", look_back_spy)
    crawler_visits_df = ingest_and_get_visits([("crawler", 45)]).filter(
        "prospect_id = 'crawler'"
    )
    assert_same_rows(crawler_visits_df.select("n_events"), [(len(crawler_events) + 1,)])
    assert days_read == {"unknown", *(str(at(days=day).date()) for day in (0, 1, 8))}


def test_late_events_extend_and_merge_visits_across_midnight(spark, tmp_path):
    def ingest_and_get_visits(*events):
        rows = [
            {
                "event_id": minute,
                "prospect_id": "p",
                "listing_id": listing_id,
                "dwell_seconds": 10,
                "event_time": at(minutes=minute),
                "arrived_at": at(hours=5),
            }
            for minute, listing_id in events
        ]
        data_dir = append_to_tables(tmp_path, site_activity=rows)
        visits_df = activity.stream_visits(spark, data_dir, f"{tmp_path}/out")
        return visits_df.drop("prospect_id", "browse_seconds")

    def visit(start, end, n_events, n_listings):
        return at(minutes=start), at(minutes=end), n_events, n_listings

    assert_same_rows(
        ingest_and_get_visits((-40, 1), (20, 2)),
        [visit(-40, -40, 1, 1), visit(20, 20, 1, 1)],
    )
    assert_same_rows(ingest_and_get_visits((-10, 1), (20, 2)), [visit(-40, 20, 3, 2)])
    assert_same_rows(
        ingest_and_get_visits((50, None), (81, 2)),
        [visit(-40, 50, 4, 2), visit(81, 81, 1, 1)],
    )
    assert_same_rows(
        ingest_and_get_visits((-70, 3)), [visit(-70, 50, 5, 3), visit(81, 81, 1, 1)]
    )
    assert_same_rows(
        ingest_and_get_visits((-70, 3)), [visit(-70, 50, 5, 3), visit(81, 81, 1, 1)]
    )
    assert_same_rows(ingest_and_get_visits((60, 1)), [visit(-70, 81, 7, 3)])


def test_out_of_order_score_does_not_restore_removed_hot_lead(spark, tmp_path):
    def ingest_and_get_hot_scores(hour, score_value):
        attempt = {
            "score_id": hour,
            "prospect_id": "p",
            "serving": "live",
            "score": score_value,
        }
        data_dir = append_to_tables(
            tmp_path, score_log=[attempt | {"received_at": at(hours=hour)}]
        )
        hot_leads_df = published.stream_hot_leads_upsert(
            spark, data_dir, f"{tmp_path}/out"
        )
        return [row.score for row in hot_leads_df.collect()]

    assert ingest_and_get_hot_scores(1, 0.8) == [0.8]
    assert ingest_and_get_hot_scores(2, 0.9) == [0.9]
    assert ingest_and_get_hot_scores(5, 0.7) == []
    assert ingest_and_get_hot_scores(3, 0.99) == []
    assert ingest_and_get_hot_scores(6, 0.75) == [0.75]


def test_conversion_join_matches_regardless_of_arrival_order(spark, tmp_path):
    def ingest_and_get_first_contacts(score_hours, contact_hours):
        hot_score = {"prospect_id": "p", "serving": "live", "score": 0.9}
        data_dir = append_to_tables(
            tmp_path,
            score_log=[
                hot_score | {"score_id": h, "received_at": at(hours=h)}
                for h in score_hours
            ],
            agent_contacts=[
                dict(prospect_id="p", contacted_at=at(hours=h)) for h in contact_hours
            ],
        )
        conversions_df = conversions.stream_hot_lead_conversions(
            spark, data_dir, f"{tmp_path}/out"
        )
        return dict(conversions_df.select("score_id", "first_contact_at").collect())

    assert ingest_and_get_first_contacts([20], [1000]) == {20: None}
    assert ingest_and_get_first_contacts([], [44]) == {20: at(hours=44)}
    assert ingest_and_get_first_contacts([976, 975], [21]) == {
        20: at(hours=21),
        975: None,
        976: at(hours=1000),
    }
