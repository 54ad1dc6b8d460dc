"""Sessionization keeps related rows co-located, even when activity data has duplicates and gaps."""

import re

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from leadlight.operators import visits
from leadlight.operators.rows import distinct_within_groups
from leadlight.plans.features.activity import behaviour_features
from leadlight.sources.tables import read_table
from leadlight.streaming.activity import VisitTable, stream_visits
from tests.support import (
    ONE_FILE_PER_BATCH,
    assert_same_rows,
    at,
    append_to_tables,
    create_df,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def event(event_id, prospect_id, minute, **fields):
    event_time = None if minute is None else at(minutes=minute)
    return dict(
        event_id=event_id,
        prospect_id=prospect_id,
        event_time=event_time,
        arrived_at=at(),
        **fields,
    )


EDGE_CASE_EVENTS = [
    *[event(1, "p", 29, listing_id=7, dwell_seconds=60, activity="viewed")] * 2,
    # A row with the same event ID but different values is not a duplicate.
    event(1, "p", 29, listing_id=8, dwell_seconds=120, activity="viewed"),
    *[event(2, "p", 31, listing_id=7)] * 2,
    event(3, "", 0, dwell_seconds=-5),
    event(4, None, 0, listing_id=7),
    event(5, "p", None, listing_id=9),
]


def count_partitions_per_prospect(df):
    partition_ids_df = df.select("prospect_id", spark_partition_id().alias("partition"))
    return dict(
        partition_ids_df.groupBy("prospect_id")
        .agg(count_distinct("partition"))
        .collect()
    )


def test_distinct_within_groups_deduplicates_rows_including_nulls(spark):
    rows = [(key, value) for key in ("a", "", None) for value in (1, 2, None)]
    df = create_df(spark, "key string, value bigint", rows * 3)
    assert_same_rows(distinct_within_groups(df, ["key"]), rows)
    assert_same_rows(distinct_within_groups(df.limit(0), ["key"]), [])


def test_each_batch_deduplicates_and_colocates_events_by_time_slot(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_add = VisitTable.add

    def add_spy(table, events, batch_id):
        partition_counts.append(count_partitions_per_prospect(events)["busy"])
        return original_add(table, events, batch_id)

    monkeypatch.setattr(VisitTable, "add", add_spy)
    busy_events = [event(100 + n, "busy", n, listing_id=n % 4) for n in range(30)]
    append_to_tables(tmp_path, site_activity=[*EDGE_CASE_EVENTS, *busy_events[:20]])
    data_dir = append_to_tables(
        tmp_path, site_activity=[*EDGE_CASE_EVENTS, *busy_events[10:]]
    )
    assert_same_rows(
        stream_visits(spark, data_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH),
        [
            ("p", at(minutes=29), at(minutes=31), 3, 2, 180),
            ("", at(), at(), 1, 0, 0),
            ("busy", at(), at(minutes=29), 30, 4, 0),
        ],
    )
    assert partition_counts == [1, 1]


def test_listings_span_multiple_partitions_only_for_long_visits(spark, tmp_path):
    brief_events = [event(n, "brief", 20 + n, listing_id=n % 15) for n in range(20)]
    crawler_events = [
        event(100 + n, "crawler", 20 * n, listing_id=n % 150) for n in range(300)
    ]
    events_df = read_table(
        spark,
        append_to_tables(tmp_path, site_activity=brief_events + crawler_events),
        "site_activity",
    )
    sessionized_df = visits.sessionize_spans(visits.events_to_spans(events_df))
    listings_df = visits.visit_listings(
        sessionized_df, visits.get_listing_views(events_df)
    )
    assert_same_rows(
        listings_df.groupBy("prospect_id").count(), [("brief", 15), ("crawler", 150)]
    )
    assert count_partitions_per_prospect(listings_df) == {"brief": 1, "crawler": 8}


def test_event_deduplication_and_slot_aggregation_share_one_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(visits, "checkpointed", lambda df: df)
    sessionized_df, _ = visits.sessionize_activity(
        read_table(spark, awkward_dir, "site_activity")
    )
    exchanges = re.findall(r"Exchange (.*)", get_physical_plan(sessionized_df))
    shuffle_keys = [re.findall(r"(\w+)#", exchange) for exchange in exchanges]
    assert shuffle_keys == [["prospect_id"], ["prospect_id", "slot"]]


def test_behaviour_features_handle_duplicates_nulls_and_empty_input(
    spark, tmp_path, empty_dir
):
    assert_same_rows(
        behaviour_features(
            spark, append_to_tables(tmp_path, site_activity=EDGE_CASE_EVENTS)
        ),
        [("p", 1, 3, 2.0, "viewed"), ("", 1, 0, 0.0, None)],
    )
    assert_same_rows(behaviour_features(spark, empty_dir), [])
