"""Forests of different depths share training passes and match independently trained forests."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, when

from leadlight.functions.draws import draw
from leadlight.models import training
from leadlight.models.features import FeatureSpec
from leadlight.models.scoring import load_model, save_model, score_with_models
from leadlight.models.training import build_gbt_pipeline, fit_model, fit_models, forest
from leadlight.models.treetops import find_deepest_compatible_learner

CITY_FEATURE_SPEC = FeatureSpec(("city",))


def make_noisy_leads(spark, n_rows):
    """Generate synthetic leads that yield deep trees where many splits don't change the class."""
    features_df = spark.range(n_rows).select(
        col("id").alias("record_id"),
        (draw("visits", "id") * 90).cast("int").alias("total_visits"),
        (draw("time", "id") * 1_000).cast("int").alias("browse_time"),
        (draw("listings", "id") * 9).alias("listings_per_session"),
        (draw("city", "id") ** 3 * 12).cast("int").cast("string").alias("city"),
    )
    contact_rate = col("browse_time") / 1_500 + when(col("city") == "0", 0.3).otherwise(
        0
    )
    return features_df.withColumn(
        "contacted", (draw("contact", "record_id") < contact_rate).cast("int")
    )


@pytest.fixture
def grown(monkeypatch):
    """Record the tree count and max depth of every RandomForestClassifier.fit call."""
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, features_df):
        fit_calls.append((estimator.getNumTrees(), estimator.getMaxDepth()))
        return original_fit(estimator, features_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    return fit_calls


def collect_tree_nodes(spark, model, path):
    model.stages[-1].save(str(path))
    return spark.read.parquet(f"{path}/data").orderBy("treeID", "nodeData.id").collect()


def test_large_dataset_fits_only_deepest_forest_per_tree_count(spark, grown):
    param_grid = [(2, 2), (2, 4), (3, 4), (3, 2)]
    estimators = [forest(*params) for params in param_grid]
    models = fit_models(make_noisy_leads(spark, 300_000), estimators, CITY_FEATURE_SPEC)
    forests = [model.stages[-1] for model in models]
    assert [
        (fitted.getNumTrees, fitted.getMaxDepth()) for fitted in forests
    ] == param_grid
    assert sorted(grown) == [(2, 4), (3, 4)]


def test_small_dataset_fits_every_forest(spark, grown):
    fit_models(
        make_noisy_leads(spark, 100), [forest(2, 2), forest(2, 4)], CITY_FEATURE_SPEC
    )
    assert sorted(grown) == [(2, 2), (2, 4)]


@pytest.mark.parametrize(("n_trees", "depth"), [(100, 5), (20, 5), (1, 3), (4, 0)])
def test_truncated_forest_matches_independently_trained_forest(
    spark, grown, monkeypatch, tmp_path, n_trees, depth
):
    monkeypatch.setattr(training, "_LEAST_ROWS_TO_CUT_BACK", 0)
    leads_df = make_noisy_leads(spark, 3_000)
    truncated, deep = fit_models(
        leads_df, [forest(n_trees, depth), forest(n_trees, 10)], CITY_FEATURE_SPEC
    )
    assert grown == [(n_trees, 10)]
    baseline = fit_model(leads_df, forest(n_trees, depth), CITY_FEATURE_SPEC)
    assert collect_tree_nodes(spark, truncated, tmp_path / "top") == collect_tree_nodes(
        spark, baseline, tmp_path / "alone"
    )
    assert deep.stages[-1].getMaxDepth() == 10
    assert deep.stages[-1].totalNumNodes > truncated.stages[-1].totalNumNodes

    save_model(spark, truncated, path := str(tmp_path / "model"))
    models = {"top": truncated, "reloaded": load_model(path), "alone": baseline}
    assert {model.stages[-1].getMaxDepth() for model in models.values()} == {depth}
    for row in score_with_models(models, leads_df).collect():
        assert row.top == row.reloaded == row.alone


def test_forests_with_different_random_sampling_do_not_share_training(spark):
    estimators = [
        forest(20, 3),
        forest(21, 9),
        forest(20, 9, seed=1),
        build_gbt_pipeline(20, 9),
    ]
    assert [
        find_deepest_compatible_learner(estimator, estimators, 100)
        for estimator in estimators
    ] == estimators


def test_forest_is_trained_independently_if_a_level_may_need_multiple_passes(spark):
    shallow, deep = estimators = [forest(100, 5), forest(100, 10)]
    assert find_deepest_compatible_learner(shallow, estimators, 50_000) is deep
    assert find_deepest_compatible_learner(shallow, estimators, 500_000) is shallow
