"""Tests for training, retraining, tuning and batch scoring, evaluated on held-out data."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, when

from leadlight.models.features import DEFAULT_FEATURES, get_vector_size
from leadlight.models.registry import ModelRegistry
from leadlight.models.scoring import load_model, score
from leadlight.operators.leads import is_holdout
from leadlight.plans.training import batch_scores, explanation, train
from leadlight.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    assert_share,
    at,
    append_to_tables,
    read_json_records,
    pairwise_auc,
    run_sql,
    get_slot_names,
)


def count(data_dir, from_clause):
    return run_sql(data_dir, f"SELECT count(*) AS n FROM {from_clause}")["n"][0].as_py()


def make_separable_leads(day, n_rows=60, inverted=False, **overrides):
    """Build one day of leads whose browse time perfectly predicts the label, or its inverse."""
    return [
        {
            "record_id": day * 1000 + i,
            "contacted": i % 2,
            "total_visits": 1,
            "browse_time": 100 * ((i + inverted) % 2),
            "listings_per_session": 1.0,
            "created_at": at(days=day),
            **overrides,
        }
        for i in range(n_rows)
    ]


def test_training_reports_metrics_and_saves_accurate_model(spark, sample_dir, tmp_path):
    (report,) = train.train_lead_model(spark, sample_dir, str(tmp_path)).collect()
    assert report.n_labelled == count(sample_dir, "leads WHERE contacted IN (0, 1)")
    assert_share(report.n_holdout, report.n_labelled, 0.2)
    assert report.tp + report.fp + report.tn + report.fn == report.n_holdout
    assert report.auc >= 0.85
    assert report.weighted_recall == report.accuracy >= 0.8
    assert read_json_records(tmp_path) == [
        {
            "auc": report.auc,
            "accuracy": report.accuracy,
            "precision": report.weighted_precision,
            "recall": report.weighted_recall,
        }
    ]
    assert train.train_lead_model(spark, sample_dir, str(tmp_path)).collect() == [
        report
    ]


def test_high_cardinality_features_get_one_vector_slot_per_category(spark, tmp_path):
    numeric_features = {
        "total_visits": 1,
        "browse_time": 1,
        "listings_per_session": 1.0,
    }
    unique_categories = (
        dict.fromkeys(DEFAULT_FEATURES.categorical, str(n)) for n in range(10_700)
    )
    rows = [
        {"contacted": n % 2, **categories, **numeric_features}
        for n, categories in enumerate(unique_categories)
    ]
    data_dir = append_to_tables(
        tmp_path,
        leads=[row | {"record_id": n} for n, row in enumerate(rows)],
        lead_feed=[row | {"message_id": n} for n, row in enumerate(rows[:50])],
    )
    report = train.train_lead_model(spark, data_dir, f"{tmp_path}/all").first()
    n_train = report.n_labelled - report.n_holdout
    assert (
        get_vector_size(load_model(f"{tmp_path}/all/model")) == 3 + 6 * n_train > 50_003
    )
    scored_df = batch_scores.batch_score_leads(spark, data_dir)
    assert scored_df.dropna(subset="probability").count() == 50

    train.train_lead_model(spark, data_dir, f"{tmp_path}/top", top_labels=10)
    assert get_vector_size(load_model(f"{tmp_path}/top/model")) == 3 + 6 * 10


def test_holdout_does_not_leak_into_training(spark, awkward_dir, tmp_path):
    leads_df = read_table(spark, awkward_dir, "leads")
    perturbed_df = leads_df.withColumns(
        {
            column: when(is_holdout(leads_df), value).otherwise(col(column))
            for column, value in {
                "city": "only in the holdout",
                "browse_time": 10**9,
            }.items()
        }
    )
    scores_by_run = []
    for input_df in (leads_df, perturbed_df):
        train.train_and_save(
            input_df, str(tmp_path / "model"), str(tmp_path / "metrics.json")
        )
        model = load_model(str(tmp_path / "model"))
        scores_by_run.append(
            score(model, leads_df).select("record_id", "probability").collect()
        )
    assert_same_rows(*scores_by_run)


def test_training_fails_if_metrics_cannot_be_written(spark, tiny_dir, tmp_path):
    (tmp_path / "metrics.json").mkdir()
    with pytest.raises(Py4JJavaError):
        train.train_lead_model(spark, tiny_dir, str(tmp_path))


def test_daily_retraining_deploys_good_models_and_alerts_on_bad_ones(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))

    def retrain(new_leads):
        data_dir = append_to_tables(tmp_path, leads=new_leads)
        return train.retrain_and_promote(spark, data_dir, registry.path).first()

    first_run = retrain(
        make_separable_leads(0, city="early") + make_separable_leads(1, created_at=None)
    )
    assert (first_run.n_window, first_run.auc, first_run.decision) == (
        60,
        1.0,
        "deploy",
    )

    second_run = retrain(make_separable_leads(30, city="late"))
    assert (second_run.window_start, second_run.window_end) == (
        at(days=1).date(),
        at(days=30).date(),
    )
    assert registry.production() == str(second_run.window_end)
    assert get_slot_names(registry.load(registry.production()))[3:] == [
        ("city", "late")
    ]

    assert registry.roll_back() == str(first_run.window_end)
    assert retrain([]) == second_run
    assert len(registry.versions()) == 2

    low_auc_run = retrain(make_separable_leads(70, browse_time=5))
    single_class_run = retrain(make_separable_leads(110, contacted=1))
    assert [(row.auc, row.decision) for row in (low_auc_run, single_class_run)] == [
        (0.5, "keep_current"),
        (None, "keep_current"),
    ]
    assert [
        alert["auc"] for alert in read_json_records(tmp_path / "registry" / "alerts")
    ] == [0.5, None]
    assert registry.production() == str(first_run.window_end)


def test_retraining_on_sample_data_passes_auc_threshold(spark, sample_dir):
    result = train.retrain_and_promote(spark, sample_dir).first()
    assert_share(result.n_holdout, result.n_window, 0.2)
    assert result.auc > 0.85 and result.decision == "deploy"


def test_retraining_without_leads_keeps_current_model(spark, empty_dir):
    result_df = train.retrain_and_promote(spark, empty_dir)
    assert_same_rows(result_df, [(None, None, 0, 0, None, "keep_current")])


def test_batch_scores_cover_every_message_and_meet_auc_threshold(spark, sample_dir):
    rows = batch_scores.batch_score_leads(spark, sample_dir).collect()
    assert len(rows) == count(sample_dir, "(SELECT DISTINCT message_id FROM lead_feed)")
    for row in rows:
        assert sum(row.probability) == pytest.approx(1) and min(row.probability) >= 0
        assert row.prediction == float(row.probability[1] > 0.5)
        assert row.priority == ("high" if row.probability[1] > 0.7 else "regular")
    assert pairwise_auc((row.probability[1], row.contacted) for row in rows) >= 0.85


def test_ensemble_averages_two_models_that_meet_auc_threshold(spark, sample_dir):
    rows = batch_scores.ensemble_scores(spark, sample_dir).collect()
    for row in rows:
        assert row.probability == (row.forest_probability + row.boosted_probability) / 2
        assert row.prediction == float(row.probability > 0.5)
    for column in ("forest_probability", "boosted_probability", "probability"):
        assert pairwise_auc((row[column], row.contacted) for row in rows) >= 0.85


def test_feature_importances_name_every_vector_slot_and_sum_to_one(spark, sample_dir):
    rows = explanation.feature_importance(spark, sample_dir).collect()
    totals = {row.feature: row.feature_total for row in rows}
    assert len({(row.feature, row.label) for row in rows}) == len(rows)
    assert min(row.importance for row in rows) >= 0
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert sum(totals.values()) == pytest.approx(1)
    assert len(totals) == 9 and "final_action" not in totals
    assert min(totals["status_tag"], totals["browse_time"]) > totals["country"]


def test_explanations_identify_the_only_predictive_category(spark, tmp_path):
    leads = [
        lead | {"city": "Telling" if lead["contacted"] else None, "country": "Same"}
        for lead in make_separable_leads(0, browse_time=5)
    ]
    data_dir = append_to_tables(tmp_path, leads=leads)
    used_features_df = explanation.feature_importance(spark, data_dir).filter(
        "importance > 0"
    )
    assert_same_rows(used_features_df, [("city", "Telling", 1.0, 1.0)])
    trees = explanation.forest_summary(spark, data_dir).collect()
    assert [row.tree for row in trees] == list(range(20))
    assert {row[1:] for row in trees} <= {
        (0, 1, 5, None, None),
        (1, 3, 5, "city", "Telling"),
    }
