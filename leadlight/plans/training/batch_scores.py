"""Batch scoring with the random forest and alternative models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leadlight.functions.draws import draw
from leadlight.functions.scores import (
    is_labelled,
    prediction,
    priority,
    probability_pair,
)
from leadlight.models.features import FeatureSpec
from leadlight.models.scoring import load_model, save_model, score, score_with_models
from leadlight.models.sequence import (
    SEGMENT_LENGTH,
    SequenceModel,
    TrainingConfig,
    build_action_segments,
)
from leadlight.models.training import (
    build_gbt_pipeline,
    fit_model,
    fit_models,
    forest,
    build_logistic_regression_pipeline,
)
from leadlight.operators.joins import join_dimension_salted
from leadlight.operators.leads import get_current_leads
from leadlight.operators.metrics import evaluate
from leadlight.operators.rows import deduplicate
from leadlight.operators.visits import filter_trackable_events
from leadlight.parallel import ensure_parallelism
from leadlight.policy import HIGH_PRIORITY_THRESHOLD, HOLDOUT_FRACTION
from leadlight.schema import LABEL, WORKING_COLUMNS
from leadlight.sources.storage import checkpointed, new_temp_path, write_record
from leadlight.sources.tables import read_table, write_table


def batch_score_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Train, save and reload a random forest, then score the feed into the `scored_leads` table.

    `probability` holds the class probabilities [no contact, contact].
    """
    out_dir = out_dir or new_temp_path(spark, "batch_scores")
    leads = read_table(spark, data_dir, "leads")
    spec = FeatureSpec(top_labels=top_labels)
    save_model(spark, fit_model(leads, spec=spec), model_path := f"{out_dir}/model")
    return score_table(
        _read_feed_messages(spark, data_dir),
        model_path,
        out_dir,
        ["message_id"],
        threshold,
    )


def score_table(
    leads: DataFrame,
    model_path: str,
    out_dir: str,
    passthrough_columns: Sequence[str],
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Score leads with a saved model and write them to `<out_dir>/scored_leads`.

    `passthrough_columns` are copied to the output unchanged.
    """
    contact_probability = col("probability")
    scored_leads = score(load_model(model_path), leads).select(
        *passthrough_columns,
        "prospect_id",
        LABEL,
        probability_pair(contact_probability).alias("probability"),
        prediction(contact_probability).alias("prediction"),
        priority(contact_probability, threshold).alias("priority"),
    )
    return write_table(scored_leads, f"{out_dir}/scored_leads")


def logistic_regression_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_labels: int | None = None,
) -> DataFrame:
    """Train and save a logistic regression on scaled features, then score the feed with it."""
    leads = read_table(spark, data_dir, "leads")
    spec = FeatureSpec(top_labels=top_labels)
    model = fit_model(leads, build_logistic_regression_pipeline(), spec)
    save_model(spark, model, f"{out_dir or new_temp_path(spark, 'logistic')}/model")
    return score(model, _read_feed_messages(spark, data_dir)).select(
        "message_id", LABEL, "probability"
    )


def ensemble_scores(
    spark: SparkSession, data_dir: str, *, top_labels: int | None = None
) -> DataFrame:
    """Score the feed by averaging random forest and gradient-boosted tree probabilities."""
    leads = read_table(spark, data_dir, "leads")
    spec = FeatureSpec(top_labels=top_labels)
    forest_model, gbt_model = fit_models(leads, [forest(), build_gbt_pipeline()], spec)
    models = {"forest_probability": forest_model, "boosted_probability": gbt_model}
    mean_probability = sum(col(name) for name in models) / len(models)
    scored_messages = score_with_models(models, _read_feed_messages(spark, data_dir))
    return scored_messages.select("message_id", LABEL, *models).withColumns(
        {"probability": mean_probability, "prediction": prediction(mean_probability)}
    )


def sequence_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: TrainingConfig = TrainingConfig(),
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Predict contact from each prospect's sequence of site actions with a recurrent network.

    Labels come from each prospect's current lead. `side` is the data split: 'fit' or 'holdout' for
    labelled prospects, otherwise 'unlabelled'. Saves the model and its holdout metrics.
    """
    out_dir = out_dir or new_temp_path(spark, "sequence")
    activity = filter_trackable_events(read_table(spark, data_dir, "site_activity"))
    events = deduplicate(activity, "event_id", "prospect_id", "event_time", "activity")
    segments = checkpointed(build_action_segments(events, segment_length))
    split = when(
        draw("holdout", "prospect_id") < HOLDOUT_FRACTION, "holdout"
    ).otherwise("fit")
    labels = checkpointed(
        get_current_leads(read_table(spark, data_dir, "leads"), LABEL)
        .filter(is_labelled())
        .select("prospect_id", LABEL, split.alias("side"))
    )
    train_segments = join_dimension_salted(segments, labels, ["prospect_id"]).filter(
        col("side") == "fit"
    )
    model = SequenceModel.fit(checkpointed(train_segments), training)
    model.save(spark, f"{out_dir}/model.json")

    scored_prospects = checkpointed(
        model.score(segments).join(labels, "prospect_id", "left")
    )
    holdout_metrics = evaluate(
        scored_prospects.filter(col("side") == "holdout"), "probability"
    )
    write_record(spark, f"{out_dir}/metrics.json", holdout_metrics.first().asDict())
    return scored_prospects.fillna({"side": "unlabelled"}).select(
        "prospect_id",
        "n_events",
        LABEL,
        "side",
        "probability",
        prediction(col("probability")).alias("prediction"),
    )


def _read_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = ensure_parallelism(read_table(spark, data_dir, "lead_feed"), "message_id")
    return deduplicate(feed, "message_id", *WORKING_COLUMNS)
