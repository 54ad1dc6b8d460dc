"""Hand-computed boundary cases for ties, thresholds, outlier fences, capacities and late events."""

import math
from datetime import date

import pytest

from leadlight.plans.evaluation.live import gains_by_decile
from leadlight.plans.evaluation.versions import threshold_sweep
from leadlight.plans.features.activity import point_in_time_features
from leadlight.plans.monitoring.service import scoring_error_rates
from leadlight.plans.profiling.numbers import browse_time_box_stats, numeric_histograms
from leadlight.plans.rollout.canary import canary_traffic_audit
from leadlight.plans.routing.assignment import assign_leads_to_agents
from leadlight.plans.routing.queues import (
    email_campaign_audience,
    route_leads,
    top_leads_per_city,
)
from leadlight.streaming.published import stream_hot_leads_upsert
from tests.support import assert_same_rows, at, append_to_tables


def table(columns: str, rows: list[tuple], id_column: str, **defaults) -> list[dict]:
    """Build records with sequential IDs in `id_column` and the shared values in `defaults`."""
    return [
        defaults | dict(zip(columns.split(), row), **{id_column: n})
        for n, row in enumerate(rows)
    ]


def attempts(columns: str, rows: list[tuple]) -> list[dict]:
    """Build score log records, duplicating the first to simulate a redelivery."""
    log = table(
        columns, rows, "score_id", model_version="v1", serving="live", received_at=at()
    )
    return [*log, log[0]]


def test_assigns_top_prospects_to_same_city_agents_up_to_capacity(spark, tmp_path):
    scores = [("b", 0.9), ("a", 0.9), ("c", 0.95), ("d", 0.7), ("e", 0.99), ("e", 0.1)]
    agents = [
        ("A", True, 2),
        ("A", False, 5),
        ("A", True, -1),
        ("A", None, 3),
        (None, True, 5),
    ]
    leads = [
        ("a", "moved away"),
        *((name, "A") for name in "abcde"),
        ("lower case", "a"),
    ]
    data_dir = append_to_tables(
        tmp_path,
        score_log=attempts(
            "prospect_id score", [*scores, ("no lead", 1.0), ("lower case", 1.0)]
        ),
        leads=table("prospect_id city", leads, "record_id"),
        agents=table("city available open_slots", agents, "agent_id"),
    )
    assert_same_rows(
        assign_leads_to_agents(spark, data_dir),
        [
            ("c", "A", 0.95, True, 0),
            ("a", "A", 0.9, True, 0),
            ("b", "A", 0.9, False, None),
            ("no lead", None, 1.0, False, None),
            ("lower case", "a", 1.0, False, None),
        ],
    )


def test_deciles_break_ties_by_id_and_use_only_latest_label(spark, tmp_path):
    log = [
        ("a", 0.9, 0),
        ("b", 0.9, 1),
        ("c", 0.5, 1),
        ("d", 0.1, 0),
        ("e", 1.0, 1),
        ("e", 1.0, 2),
    ]
    data_dir = append_to_tables(
        tmp_path, score_log=attempts("prospect_id score contacted", log)
    )
    assert_same_rows(
        gains_by_decile(spark, data_dir),
        [
            (1, 1, 0, 0.9, 0.0, 0.0),
            (3, 1, 1, 0.9, 0.5, 2.0),
            (6, 1, 1, 0.5, 1.0, 2.0),
            (8, 1, 0, 0.1, 1.0, 0.0),
        ],
    )


def test_score_equal_to_threshold_is_not_flagged(spark, tmp_path):
    log = [(0.7, 1), (0.07, 0), (0.0, 1), (1.0, 0), (1.01, 1), (0.9, None)]
    sweep = threshold_sweep(
        spark, append_to_tables(tmp_path, score_log=attempts("score contacted", log))
    )
    assert_same_rows(
        sweep.drop("model_version"),
        [
            *((pct, 3, 1, 1 / 3, 0.5, 1.0) for pct in range(7)),
            *((pct, 2, 1, 0.5, 0.5, 0.5) for pct in range(7, 70)),
            *((pct, 1, 0, 0.0, 0.0, 0.5) for pct in range(70, 100)),
            (100, 0, 0, None, 0.0, 0.0),
        ],
    )


def test_values_on_iqr_fences_are_whiskers_and_values_beyond_are_outliers(
    spark, tmp_path
):
    leads = [
        *((1, value) for value in (-4, -3, 3, 4, 5, 6, 7, 13, 14, None)),
        (None, 1),
        (None, 2),
    ]
    data_dir = append_to_tables(
        tmp_path, leads=table("contacted browse_time", leads, "record_id")
    )
    assert_same_rows(
        browse_time_box_stats(spark, data_dir),
        [
            (1, 9, -4, 3.0, 5.0, 7.0, 14, -3, 13, 2),
            (None, 2, 1, 1.25, 1.5, 1.75, 2, 1, 2, 0),
        ],
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark, tmp_path):
    visits = list(zip([-10, -9, -8, 29, 30]))
    leads = table(
        "total_visits",
        visits,
        "record_id",
        browse_time=5,
        listings_per_session=math.nan,
    )
    bin_counts = {0: 2, 1: 1, 19: 2}
    assert_same_rows(
        numeric_histograms(spark, append_to_tables(tmp_path, leads=leads)),
        [
            *(
                ("total_visits", n, 2.0 * n - 10, 2.0 * n - 8, bin_counts.get(n, 0))
                for n in range(20)
            ),
            *(("browse_time", n, 5.0, 5.0, 0 if n else 5) for n in range(20)),
        ],
    )


def test_retry_after_midnight_is_attributed_to_request_date(spark, tmp_path):
    log = [
        (1, "timeout", at(minutes=-1), "live"),
        (1, None, at(minutes=1), "live"),
        (2, None, at(hours=-5), "live"),
        (2, "", at(hours=-4), "live"),
        (3, "timeout", at(), "live"),
        (3, "timeout", at(hours=1), "live"),
        (3, None, at(hours=-1), "shadow"),
    ]
    columns = "request_id error_code received_at serving"
    assert_same_rows(
        scoring_error_rates(
            spark, append_to_tables(tmp_path, score_log=attempts(columns, log))
        ),
        [
            (date(2025, 3, 7), 2, 4, 2, 0.5, 2, 0),
            (date(2025, 3, 8), 1, 2, 2, 1.0, 0, 1),
        ],
    )


def test_point_in_time_features_include_events_by_arrival_time_not_event_time(
    spark, tmp_path
):
    events = table(
        "prospect_id activity dwell_seconds event_time arrived_at",
        [
            ("p", "searched", 10, at(hours=1), at(hours=1)),
            ("p", "viewed", -5, at(hours=1), at(hours=2)),
            ("p", "undated", None, None, at(hours=2)),
            ("p", None, 1, at(hours=2), at(hours=2)),
            ("p", "toured", 100, at(minutes=90), at(hours=2, microseconds=1)),
            (None, "anonymous", 7, at(), at()),
        ],
        "event_id",
    )
    log = [("p", at()), ("p", at(hours=2)), ("p", at(hours=3)), (None, at(hours=3))]
    data_dir = append_to_tables(
        tmp_path,
        site_activity=events * 2,
        score_log=attempts("prospect_id received_at", log),
    )
    assert_same_rows(
        point_in_time_features(spark, data_dir),
        [(0, 0, 0, None), (1, 4, 11, "viewed"), (2, 5, 111, "toured"), (3, 0, 0, None)],
    )


def test_canary_traffic_tolerance_is_inclusive(spark, tmp_path):
    steps = [(20, at()), (44, at(hours=1)), (100, at(hours=2))]
    log = [
        *((name, "v1", at()) for name in "abcd"),
        ("a", "v2", at(minutes=59)),
        (None, "v2", at()),
        ("too early", "v2", at(microseconds=-1)),
        ("a", "v2", at(hours=1)),
        ("b", "v1", at(hours=1)),
    ]
    data_dir = append_to_tables(
        tmp_path,
        score_log=attempts("prospect_id model_version received_at", log),
        model_releases=table(
            "traffic_pct started_at",
            steps,
            "release_id",
            model_version="v2",
            stage="canary",
        ),
    )
    assert_same_rows(
        canary_traffic_audit(spark, data_dir).drop("model_version"),
        [
            (0, 20, 4, 1, 25.0, 1, True),
            (1, 44, 2, 1, 50.0, 0, False),
            (2, 100, 0, 0, None, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        assign_leads_to_agents,
        email_campaign_audience,
        route_leads,
        stream_hot_leads_upsert,
        top_leads_per_city,
    ],
)
def test_high_priority_threshold_is_configurable_and_exclusive(spark, tmp_path, job):
    data_dir = append_to_tables(
        tmp_path,
        score_log=attempts("prospect_id score", [("on", 0.5), ("above", 0.51)]),
        leads=table("prospect_id city", [("on", "A"), ("above", "A")], "record_id"),
        cities=[{"city": "A"}],
        agents=[],
        agent_contacts=[],
    )
    rows = [row.asDict() for row in job(spark, data_dir, threshold=0.5).collect()]
    assert [row["prospect_id"] for row in rows if row.get("priority") != "regular"] == [
        "above"
    ]
