"""Test feature stages, estimators, model persistence and the model registry."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import (
    Bucketizer,
    Imputer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from leadlight.functions.scores import is_labelled
from leadlight.functions.text import null_if_empty
from leadlight.models import training
from leadlight.models.features import (
    DEFAULT_FEATURES,
    FeatureSpec,
    fit_features,
    get_label_table,
)
from leadlight.models.registry import ModelRegistry
from leadlight.models.scoring import load_model, save_model, score, score_with_models
from leadlight.models.training import (
    fit_model,
    fit_models,
    forest,
    build_logistic_regression_pipeline,
)
from leadlight.operators.encoding import NoValidValuesError, valid_value_or_null
from leadlight.operators.metrics import evaluate
from leadlight.plans.features.encodings import assemble_features
from leadlight.plans.training.batch_scores import logistic_regression_scores
from leadlight.policy import VISIT_BIN_EDGES
from leadlight.schema import NUMERIC_FEATURES
from leadlight.sources.tables import read_table
from leadlight.streaming.runner import CATCH_UP_TRIGGER, stream_table
from leadlight.streaming.scoring import score_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    get_slot_names,
)


@pytest.fixture
def few_leads(spark, tmp_path):
    def create_leads(*rows):
        defaults = {
            "contacted": 0,
            "total_visits": 1,
            "browse_time": 1,
            "listings_per_session": 1.0,
        }
        leads = [{"record_id": i, **defaults, **row} for i, row in enumerate(rows)]
        data_dir = tmp_path / f"leads{len(list(tmp_path.iterdir()))}"
        return read_table(spark, append_to_tables(data_dir, leads=leads), "leads")

    return create_leads


@pytest.fixture(scope="module")
def leads(spark, awkward_dir):
    return read_table(spark, awkward_dir, "leads")


@pytest.fixture(scope="module")
def model(leads):
    return fit_model(leads)


def collect_feature_vectors(feature_model, df, order_by="record_id"):
    vectors = feature_model.transform(df).orderBy(order_by).select("features")
    return np.array([row.features.toArray() for row in vectors.collect()])


def scores(model, leads):
    return dict(score(model, leads).select("record_id", "probability").collect())


def test_vector_layout_imputation_and_unseen_values(few_leads):
    feature_model = fit_features(
        few_leads(
            {"total_visits": 9, "browse_time": -1, "city": "b"},
            {
                "total_visits": 10,
                "browse_time": -2,
                "listings_per_session": 2.0,
                "city": "a",
            },
            dict(
                total_visits=-99,
                browse_time=None,
                listings_per_session=math.inf,
                city="",
            ),
        )
    )
    new_leads = few_leads(
        {
            "total_visits": None,
            "browse_time": None,
            "listings_per_session": math.nan,
            "city": "b",
        },
        {"total_visits": 10, "city": "unseen", "country": "unseen"},
        {"total_visits": 300, "city": ""},
    )
    assert get_slot_names(feature_model)[3:] == [("city", "a"), ("city", "b")]
    expected = [[0, -1, 1.5, 0, 1], [1, 1, 1, 0, 0], [8, 1, 1, 0, 0]]
    assert collect_feature_vectors(feature_model, new_leads).tolist() == expected


def test_vectors_match_spark_ml_imputer_indexer_and_encoder(spark, tiny_dir):
    numeric_cols = list(NUMERIC_FEATURES)
    categorical_cols = list(DEFAULT_FEATURES.categorical)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "block")
    )
    reference_pipeline = Pipeline(
        stages=[
            Imputer(inputCols=numeric_cols, outputCols=numeric_cols),
            Bucketizer(
                splits=[0, *VISIT_BIN_EDGES, math.inf],
                inputCol=numeric_cols[0],
                outputCol="bin",
            ),
            StringIndexer(
                inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=["bin", *numeric_cols[1:], *one_hot_cols],
                outputCol="features",
            ),
        ]
    )
    leads, feed = (read_table(spark, tiny_dir, name) for name in ("leads", "lead_feed"))
    cleaned_cols = {name: valid_value_or_null(name) for name in numeric_cols}
    cleaned_cols |= {name: null_if_empty(col(name)) for name in categorical_cols}
    expected = collect_feature_vectors(
        reference_pipeline.fit(leads.withColumns(cleaned_cols)),
        feed.withColumns(cleaned_cols),
        "message_id",
    )
    np.testing.assert_allclose(
        collect_feature_vectors(fit_features(leads), feed, "message_id"), expected
    )


def test_error_names_numeric_feature_without_valid_values(few_leads):
    with pytest.raises(NoValidValuesError, match="in: total_visits$"):
        fit_features(few_leads({"total_visits": -1}, {"total_visits": None}))


@pytest.mark.parametrize("inline_labels", [1, 9])
def test_every_label_gets_a_slot_unless_rare_labels_are_pooled(
    few_leads, inline_labels
):
    frequent_label = "it's = ${odd} \\ __THIS__"
    leads = few_leads(
        *({"city": city} for city in [frequent_label, frequent_label, "a", "b", "c"])
    )
    spec = FeatureSpec(("city",), inline_labels=inline_labels)
    labels = [frequent_label, *"abc"]
    assert get_slot_names(fit_features(leads, spec))[3:] == [
        ("city", label) for label in labels
    ]
    pooled_model = fit_features(leads, replace(spec, top_labels=2))
    assert get_slot_names(pooled_model)[3:] == [("city", frequent_label), ("city", "a")]


def test_vocabulary_lookup_table_produces_same_forest(
    spark, awkward_dir, leads, model, tmp_path
):
    lookup_model = fit_model(leads, spec=FeatureSpec(inline_labels=5))
    save_model(spark, lookup_model, path := str(tmp_path / "model"))
    assert get_label_table(load_model(path)) and get_slot_names(
        load_model(path)
    ) == get_slot_names(model)
    leads_stream = stream_table(spark, awkward_dir, "leads", CATCH_UP_TRIGGER)
    stream_scores = score_stream(
        leads_stream, path, str(tmp_path), CATCH_UP_TRIGGER, ["record_id"]
    )
    assert dict(stream_scores.select("record_id", "probability").collect()) == scores(
        model, leads
    )


def test_vectors_exceeding_inline_label_limit_are_assembled_by_joins(
    spark, awkward_dir, as_if_large
):
    wide_vectors = assemble_features(
        spark, awkward_dir, spec=replace(DEFAULT_FEATURES, inline_labels=5)
    )
    assert_matches_sql(wide_vectors, assemble_features, awkward_dir)


def test_join_encoding_matches_model_stages_for_filled_nulls_and_pooled_labels(
    spark, awkward_dir
):
    spec = FeatureSpec(
        ("city", "status_tag"), {"status_tag": "it's ${odd}"}, top_labels=9
    )
    join_encoded = assemble_features(
        spark, awkward_dir, spec=replace(spec, inline_labels=17)
    )
    assert_same_rows(join_encoded, assemble_features(spark, awkward_dir, spec=spec))
    assert join_encoded.first().width == 3 + 2 * 9


def test_sequential_and_parallel_fits_produce_same_models(leads, monkeypatch):
    estimators = [forest(3, 2), forest(2, 3)]
    numeric_spec = FeatureSpec(categorical=())
    parallel_scores = [
        scores(model, leads) for model in fit_models(leads, estimators, numeric_spec)
    ]
    monkeypatch.setattr(
        training, "in_parallel", lambda spark, fit, items, _: list(map(fit, items))
    )
    sequential_scores = [
        scores(model, leads) for model in fit_models(leads, estimators, numeric_spec)
    ]
    assert sequential_scores == parallel_scores


def test_fit_concurrency_depends_on_row_count_and_cores(spark, monkeypatch):
    monkeypatch.setattr(
        training, "in_parallel", lambda spark, fit, items, max_workers: max_workers
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 400)
    concurrency = [
        training.run_parallel_fits(spark, n_rows, print, [])
        for n_rows in (4 * 10**6, 10**9)
    ]
    assert training.get_num_partitions(4 * 10**6) == 100 and concurrency == [16, 1]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_without_categories_returns_probability(few_leads, label):
    leads = few_leads(*[{"contacted": label}] * 20)
    assert set(scores(fit_model(leads), leads).values()) == {float(label)}


def test_default_forest_has_twenty_trees_of_depth_five(model):
    assert (model.stages[-1].getNumTrees, model.stages[-1].getMaxDepth()) == (20, 5)


@pytest.mark.parametrize("dropped", [[], ["record_id"]])
def test_forest_is_independent_of_partitioning_and_row_order(leads, dropped):
    train_df = leads.drop(*dropped)
    repartitioned_df = train_df.repartition(5).sortWithinPartitions(desc("city"))
    assert scores(fit_model(train_df), leads) == scores(
        fit_model(repartitioned_df), leads
    )


def test_training_keeps_duplicate_rows_without_ids(spark, few_leads):
    n_copies = when(col("contacted") == 1, 25_000).otherwise(5_000)
    leads = few_leads({"contacted": 0}, {"contacted": 1})
    duplicated_leads = leads.withColumn("copy", explode(sequence(lit(1), n_copies)))
    train_df = duplicated_leads.drop("record_id", "copy")
    assert scores(fit_model(train_df), leads)[0] == pytest.approx(25 / 30, abs=0.01)


def test_scores_ignore_label_ids_and_final_action(leads, model):
    masked_leads = leads.withColumns(
        {"contacted": lit(7), "prospect_id": lit("x"), "final_action": lit("y")}
    )
    assert scores(model, masked_leads) == scores(model, leads)
    assert all(0 <= probability <= 1 for probability in scores(model, leads).values())


def test_metrics_match_spark_ml_evaluators(leads, model):
    labelled = leads.filter(is_labelled())
    metrics = evaluate(score(model, labelled), "probability").first()
    predictions = model.transform(labelled)
    auc_evaluator = BinaryClassificationEvaluator(
        labelCol="contacted", rawPredictionCol="probability"
    )
    assert metrics.auc == pytest.approx(auc_evaluator.evaluate(predictions))
    for name, value in {
        "accuracy": metrics.accuracy,
        "weightedPrecision": metrics.weighted_precision,
        "weightedRecall": metrics.weighted_recall,
    }.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="contacted", metricName=name
        )
        assert value == pytest.approx(evaluator.evaluate(predictions))


def test_save_overwrites_only_model_directories(spark, leads, model, tmp_path):
    for _ in range(2):
        save_model(spark, model, str(tmp_path / "model"))
    assert scores(load_model(str(tmp_path / "model")), leads) == scores(model, leads)
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))


def test_saved_models_use_native_spark_format(spark, leads, model, tmp_path):
    leadlight_path = str(tmp_path / "ours")
    native_path = str(tmp_path / "sparks")
    save_model(spark, model, leadlight_path)
    PipelineModel.load(leadlight_path).save(native_path)
    assert scores(load_model(native_path), leads) == scores(model, leads)


def test_multi_model_scoring_matches_individual_scoring(leads, model):
    small_forest, linear_model = fit_models(
        leads,
        [forest(3, 2), build_logistic_regression_pipeline()],
        FeatureSpec(("city",)),
    )
    models = {"small": small_forest, "linear": linear_model, "other_features": model}
    scored = score_with_models(models, leads).select("record_id", *models).collect()
    for name, fitted_model in models.items():
        assert {row.record_id: row[name] for row in scored} == scores(
            fitted_model, leads
        )


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir"])
def test_logistic_regression_converges_to_newtons_method_optimum(
    spark, request, warehouse, tmp_path
):
    data_dir = request.getfixturevalue(warehouse)
    result = logistic_regression_scores(spark, data_dir, str(tmp_path)).orderBy(
        "message_id"
    )
    train_df = read_table(spark, data_dir, "leads").filter(is_labelled())
    feed = read_table(spark, data_dir, "lead_feed").distinct()
    feature_model = fit_features(train_df)
    x, x_feed = collect_feature_vectors(
        feature_model, train_df
    ), collect_feature_vectors(feature_model, feed, "message_id")
    y = np.array([row.contacted for row in train_df.orderBy("record_id").collect()])
    stddev = x.std(axis=0, ddof=1)
    x, x_feed = (np.c_[matrix / stddev, np.ones(len(matrix))] for matrix in (x, x_feed))

    ridge = np.r_[np.full(len(stddev), 2 * 0.005), 0]
    weights = np.zeros(len(stddev) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge)
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge * weights)

    actual = [row.probability for row in result.collect()]
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp(-x_feed @ weights)), rtol=0, atol=1e-5
    )
    reloaded_scores = score(load_model(str(tmp_path / "model")), feed).select(
        *result.columns
    )
    assert_same_rows(reloaded_scores, result)


def test_registry_promotes_and_rolls_back_one_version_at_a_time(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.production() is None
    with pytest.raises(FileNotFoundError):
        registry.promote("a")
    for version in "abc":
        registry.add(version, model, {"name": version})
        registry.promote(version)
    registry.promote("c")
    with pytest.raises(FileExistsError):
        registry.add("a", model)

    assert [registry.production(), registry.roll_back(), registry.roll_back()] == [
        "c",
        "b",
        "a",
    ]
    with pytest.raises(LookupError):
        registry.roll_back()
    assert registry.production() == "a" and registry.was_released("c")
    assert registry.versions() == ["a", "b", "c"] and registry.metrics("b") == {
        "name": "b"
    }
