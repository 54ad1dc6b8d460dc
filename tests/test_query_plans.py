"""Tests for physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from leadlight.models.scoring import score
from leadlight.models.training import fit_model
from leadlight.operators.leads import filter_created_between, training_window
from leadlight.operators.score_log import get_latest_scores
from leadlight.plans.evaluation.versions import classification_report
from leadlight.plans.features.activity import behaviour_features
from leadlight.plans.profiling.numbers import describe_numeric
from leadlight.plans.rollout.shadow import champion_challenger
from leadlight.plans.routing.queues import top_leads_per_city
from leadlight.sources.tables import read_table
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large", "whole_plan_text")


@pytest.fixture
def whole_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_physical_plan(classification_report(spark, tiny_dir))
    assert get_scanned_columns(plan) == [
        {"score_id", "contacted", "model_version", "score"}
    ]
    assert "LessThanOrEqual(score,1.0)" in plan and "In(contacted, [0,1])" in plan


def test_training_window_filter_is_pushed_down(spark, tiny_dir):
    leads_df = read_table(spark, tiny_dir, "leads")
    plan = get_physical_plan(
        filter_created_between(leads_df, *training_window(leads_df))
    )
    assert "GreaterThanOrEqual(created_at," in plan and "LessThan(created_at," in plan


def test_latest_scores_are_partially_aggregated_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        get_latest_scores(read_table(spark, tiny_dir, "score_log"))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max_by"
    )


def test_top_leads_per_city_applies_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(top_leads_per_city(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("job", [describe_numeric, champion_challenger])
def test_report_uses_single_scan(spark, tiny_dir, job):
    assert len(get_scanned_columns(get_physical_plan(job(spark, tiny_dir)))) == 1


def test_behaviour_features_scan_only_listing_columns_after_linking_visits(
    spark, tiny_dir
):
    plan = get_physical_plan(behaviour_features(spark, tiny_dir))
    assert get_scanned_columns(plan) == [{"prospect_id", "listing_id", "event_time"}]


def test_scoring_avoids_shuffles_and_python_udfs(spark, tiny_dir):
    model = fit_model(read_table(spark, tiny_dir, "leads"))
    plan = get_physical_plan(score(model, read_table(spark, tiny_dir, "lead_feed")))
    assert "Exchange" not in plan and "Python" not in plan
