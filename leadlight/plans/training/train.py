"""One-off training and daily retraining of the contact model."""

from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from leadlight import policy
from leadlight.functions.scores import is_labelled
from leadlight.models.features import DEFAULT_FEATURES, FeatureSpec
from leadlight.models.registry import ModelRegistry
from leadlight.models.scoring import save_model, score
from leadlight.models.training import fit_model
from leadlight.operators.leads import (
    filter_created_between,
    is_holdout,
    training_window,
)
from leadlight.operators.metrics import evaluate
from leadlight.operators.rows import from_records, global_aggregate
from leadlight.parallel import run_parallel_steps
from leadlight.schema import LABEL
from leadlight.sources.storage import checkpointed, new_temp_path, write_record
from leadlight.sources.tables import read_table


def train_and_save(
    leads: DataFrame,
    model_path: str,
    metrics_path: str,
    estimator: Pipeline | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
    seed: int = policy.SEED,
) -> DataFrame:
    """Fit on 80% of the labelled leads, evaluate on the rest, and save the model and metrics.

    Returns one row with the holdout confusion matrix counts and metrics. Raises if a write fails.
    """
    spark = leads.sparkSession
    labelled = leads.filter(is_labelled())
    in_holdout = is_holdout(labelled, seed)
    model = fit_model(labelled.filter(~in_holdout), estimator, spec)
    metrics, _ = run_parallel_steps(
        spark,
        lambda: _evaluate_holdout(model, labelled.filter(in_holdout)),
        lambda: save_model(spark, model, model_path),
    )
    write_record(spark, metrics_path, to_metrics_record(metrics))
    return metrics.select(
        global_aggregate(labelled, count("*")).alias("n_labelled"),
        col("n").alias("n_holdout"),
        *(
            "tp",
            "fp",
            "tn",
            "fn",
            "auc",
            "accuracy",
            "weighted_precision",
            "weighted_recall",
        ),
    )


def fit_and_evaluate(
    labelled: DataFrame, estimator: Pipeline | None, spec: FeatureSpec
) -> tuple[PipelineModel, dict[str, float | None]]:
    """Fit on the training split and return the model with its holdout metrics record."""
    in_holdout = is_holdout(labelled)
    model = fit_model(labelled.filter(~in_holdout), estimator, spec)
    return model, to_metrics_record(
        _evaluate_holdout(model, labelled.filter(in_holdout))
    )


def train_lead_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_labels: int | None = None,
) -> DataFrame:
    """Train the forest on the leads, evaluate it on a holdout, and save the model and metrics."""
    out_dir = out_dir or new_temp_path(spark, "training")
    leads = read_table(spark, data_dir, "leads")
    spec = FeatureSpec(top_labels=top_labels)
    return train_and_save(
        leads, f"{out_dir}/model", f"{out_dir}/metrics.json", spec=spec
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = policy.TRAINING_WINDOW_DAYS,
    deploy_auc: float = policy.DEPLOY_AUC_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Retrain on the last 30 days and deploy only if the holdout AUC exceeds the threshold.

    `out_dir` is the model registry. The candidate is versioned by the window's end date, so a rerun
    reuses it, completes an interrupted deployment and does not undo a rollback. A record is written
    to `alerts` if the candidate fails or cannot be evaluated because a split is missing a class.
    """
    registry = ModelRegistry(spark, out_dir or new_temp_path(spark, "registry"))
    leads = read_table(spark, data_dir, "leads")
    window_start, window_end = training_window(leads, days)
    version = str(window_end)
    if registry.has(version):
        result = registry.metrics(version)
    else:
        recent_leads = filter_created_between(leads, window_start, window_end)
        result = _train_and_register_candidate(
            registry, version, recent_leads, FeatureSpec(top_labels=top_labels)
        )

    passed = result["auc"] is not None and result["auc"] > deploy_auc
    decision = "deploy" if passed else "keep_current"
    result |= {
        "window_start": window_start,
        "window_end": window_end,
        "decision": decision,
    }
    if not passed:
        write_record(spark, f"{registry.path}/alerts/{version}.json", result)
    elif not registry.was_released(version):
        registry.promote(version)
    return from_records(
        spark,
        [result],
        "window_start date, window_end date, n_window bigint, n_holdout bigint, auc double, "
        "decision string",
    )


def _train_and_register_candidate(
    registry: ModelRegistry, version: str, leads: DataFrame, spec: FeatureSpec
) -> dict[str, Any]:
    """Train and register a version unless a split lacks a class. Return row counts and metrics."""
    labelled = leads.filter(is_labelled())
    in_holdout = is_holdout(labelled)
    n_window, n_holdout, n_split_class_pairs = labelled.agg(
        count("*"), count_if(in_holdout), count_distinct(in_holdout, LABEL)
    ).first()
    result = {"n_window": n_window, "n_holdout": n_holdout, "auc": None}
    if n_split_class_pairs == 4:
        model, metrics = fit_and_evaluate(labelled, None, spec)
        result |= metrics
        training_metadata = {"training_data": "training_window", "n_labelled": n_window}
        registry.add(version, model, result, training_metadata)
    return result


def _evaluate_holdout(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    return checkpointed(evaluate(score(model, holdout), "probability"))


def to_metrics_record(metrics: DataFrame) -> dict[str, float | None]:
    """Extract the four metrics saved with a model from the single-row output of `evaluate`."""
    row = metrics.first()
    return {
        "auc": row.auc,
        "accuracy": row.accuracy,
        "precision": row.weighted_precision,
        "recall": row.weighted_recall,
    }
