"""Test model version comparison, per-lead score explanations and training from raw activity."""

import pytest
from leadlight.models.scoring import load_model, score
from leadlight.plans.training.batch_scores import batch_score_leads
from leadlight.plans.training.contributions import SOURCE_COLUMNS, explain_lead_scores
from leadlight.plans.training.from_activity import (
    build_labelled_visits,
    train_from_activity,
)
from leadlight.plans.training.versions import compare_model_versions
from leadlight.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    assert_share,
    at,
    append_to_tables,
    read_json_records,
    pairwise_auc,
)


def test_contributions_sum_to_saved_model_scores(spark, awkward_dir, tmp_path):
    batch_scores = batch_score_leads(spark, awkward_dir, str(tmp_path))
    explanations = explain_lead_scores(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        explanations.select("message_id", "probability"),
        batch_scores.selectExpr("message_id", "probability[1]"),
    )
    for row in explanations.collect():
        magnitudes = [abs(contribution) for contribution in row.contributions]
        assert row.baseline + sum(row.contributions) == pytest.approx(
            row.probability, abs=1e-12
        )
        assert row.top_feature == SOURCE_COLUMNS[magnitudes.index(max(magnitudes))]


def test_only_predictive_feature_has_nonzero_contribution(spark, tmp_path):
    numeric_values = {"total_visits": 1, "browse_time": 1, "listings_per_session": 1.0}
    leads = [
        dict(record_id=n, contacted=n % 2, city="ab"[n % 2], **numeric_values)
        for n in range(80)
    ]
    feed = [{"message_id": n, "city": "ab"[n]} for n in (0, 1)]
    data_dir = append_to_tables(tmp_path, leads=leads, lead_feed=feed)
    rows = sorted(explain_lead_scores(spark, data_dir).collect())
    for row, sign in zip(rows, (-1, 1), strict=True):
        contributions = {
            name: value
            for name, value in zip(SOURCE_COLUMNS, row.contributions)
            if value
        }
        assert (
            list(contributions) == [row.top_feature] == ["city"]
            and sign * contributions["city"] > 0.3
        )


def test_visit_features_do_not_leak_later_visits_or_post_contact_activity(
    spark, tmp_path
):
    events = [
        ("p", 0, "searched", 1, 100),
        ("p", 30, "viewed", 2, 30),
        ("p", 61, None, 2, 50),
        ("p", 200, "toured", 3, 600),
        ("p", 210, "called", None, 600),
        ("q", 0, None, None, -5),
    ]
    columns = ("prospect_id", "event_id", "activity", "listing_id", "dwell_seconds")
    activity = [
        dict(zip(columns, event), event_time=at(minutes=event[1])) for event in events
    ]
    contacts = [("p", at(minutes=210)), ("p", at(days=9)), ("q", None)]
    data_dir = append_to_tables(
        tmp_path,
        site_activity=activity * 2,
        agent_contacts=[
            {"prospect_id": name, "contacted_at": time} for name, time in contacts
        ],
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("site_activity", "agent_contacts")
    )
    assert_same_rows(
        build_labelled_visits(*tables),
        [
            ("p", at(minutes=30), 1, 2, 2.0, "viewed", 1),
            ("p", at(minutes=61), 2, 3, 1.5, "viewed", 1),
            ("q", at(), 1, 0, 0.0, None, 0),
        ],
    )


def test_holdout_is_split_by_prospect_and_scored_by_saved_model(
    spark, sample_dir, tmp_path
):
    result = train_from_activity(spark, sample_dir, str(tmp_path))
    splits = result.select("prospect_id", "side").distinct().collect()
    assert len(splits) == len(dict(splits))
    assert_share(sum(split == "holdout" for _, split in splits), len(splits), 0.2)
    assert result.filter("(side = 'fit') <> isnull(probability)").isEmpty()

    holdout = result.filter("side = 'holdout'")
    assert_same_rows(
        score(load_model(f"{tmp_path}/model"), holdout.drop("probability")), holdout
    )
    auc = pairwise_auc(holdout.select("probability", "contacted").collect())
    assert read_json_records(tmp_path)[0]["auc"] == pytest.approx(auc) and auc > 0.6
