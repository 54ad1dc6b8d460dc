"""Streaming lead scoring from file sources."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from leadlight.functions.draws import assign_canary_arm
from leadlight.functions.numeric import true_fraction
from leadlight.functions.scores import (
    is_high_priority,
    is_labelled,
    prediction,
    priority,
)
from leadlight.models.features import FeatureSpec
from leadlight.models.registry import ModelRegistry, fit_missing_versions
from leadlight.models.scoring import load_model, score, score_with_models
from leadlight.models.training import fit_model, fit_models, forest
from leadlight.operators.leads import (
    filter_created_between,
    is_holdout,
    training_window,
)
from leadlight.parallel import in_parallel, ensure_parallelism
from leadlight.policy import CANARY_STEPS, HIGH_PRIORITY_THRESHOLD, N_STAGED_FILES
from leadlight.schema import EXPORT_SCHEMA, FEATURES, LABEL, WORKING_COLUMNS
from leadlight.sources.incremental import DailyLog
from leadlight.sources.storage import exists, new_temp_path
from leadlight.sources.tables import read_folders, read_table, stage_files, write_table
from leadlight.streaming import runner
from leadlight.streaming.runner import CATCH_UP_TRIGGER, LIVE_TRIGGER, TriggerConfig

SCORED_LEADS_TABLE = "scored_leads"
REPLAY_TRIGGER = TriggerConfig(files_per_batch=1, interval="5 seconds")

_REPLAYED_HOLDOUT_SQL = """
    SELECT record_id, prospect_id, contacted, 'holdout' AS side, probability, prediction,
           prediction = contacted AS hit
    FROM IDENTIFIER(:view)
"""


def scored_leads(
    model: PipelineModel, leads_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each lead's `keep` columns, prospect ID, label, `prediction` and `probability`."""
    prediction_col = prediction(col("probability")).alias("prediction")
    return score(model, leads_df).select(
        *keep, "prospect_id", LABEL, prediction_col, "probability"
    )


def score_stream(
    leads_df: DataFrame,
    model_path: str,
    out_dir: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    keep: Sequence[str] = (),
    console: bool = False,
) -> DataFrame:
    """Score streaming leads with a saved model, writing exactly once to `<out_dir>/scored_leads`.

    Scoring is stateless and needs no shuffle. If `console` is set, scores also go to the console
    sink. Returns the output table after the stream terminates.
    """
    scores_df = scored_leads(load_model(model_path), leads_df, keep)
    queries = [runner.append_to_files(scores_df, out_dir, SCORED_LEADS_TABLE, pace)]
    if console:
        console_writer = scores_df.writeStream.format("console").option(
            "truncate", False
        )
        queries.append(
            runner.start(console_writer, f"{out_dir}/console_checkpoint", pace)
        )
    runner.await_termination(*queries)
    return runner.read_committed_rows(
        leads_df.sparkSession, out_dir, SCORED_LEADS_TABLE, scores_df.schema
    )


def score_folder(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    out_dir: str,
    pace: TriggerConfig = LIVE_TRIGGER,
    console: bool = False,
) -> DataFrame:
    """Score Parquet files arriving in a directory, in either the 13- or 37-column schema."""
    leads_df = runner.stream_files(spark, input_path, EXPORT_SCHEMA, pace)
    return score_stream(leads_df, model_path, out_dir, pace, ["lead_number"], console)


def stream_score_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    console: bool = False,
    top_labels: int | None = None,
) -> DataFrame:
    """Score the lead feed as a stream with a saved random forest, trained on the first run."""
    out_dir = out_dir or new_temp_path(spark, "stream_scores")
    model_path = ensure_saved_forest(spark, data_dir, out_dir, top_labels)
    feed_df = runner.stream_table(spark, data_dir, "lead_feed", pace)
    return score_stream(feed_df, model_path, out_dir, pace, ["message_id"], console)


def ensure_saved_forest(
    spark: SparkSession, data_dir: str, out_dir: str, top_labels: int | None = None
) -> str:
    """Return the path of the stream's random forest, training it on all leads if it is missing."""
    registry = ModelRegistry(spark, f"{out_dir}/models")
    fit_missing_versions(
        registry, {"forest": read_table(spark, data_dir, "leads")}, top_labels
    )
    return registry.model_path("forest")


def stream_shadow_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Run a larger challenger forest in shadow mode. Only the champion's score sets the priority."""
    out_dir = out_dir or new_temp_path(spark, "shadow_scores")
    registry = ModelRegistry(spark, f"{out_dir}/models")
    estimators = {"champion": forest(), "challenger": forest(n_trees=100, max_depth=10)}
    if missing := {
        role: estimator
        for role, estimator in estimators.items()
        if not registry.has(role)
    }:
        leads_df = read_table(spark, data_dir, "leads")
        spec = FeatureSpec(top_labels=top_labels)
        fitted_models = fit_models(leads_df, list(missing.values()), spec)
        in_parallel(
            spark,
            lambda entry: registry.add(*entry),
            zip(missing, fitted_models, strict=True),
        )
    models = {
        f"{role}_probability": model
        for role, model in registry.load_all(estimators).items()
    }

    comparison_log = DailyLog(
        spark,
        f"{out_dir}/comparisons",
        "message_id bigint, contacted bigint, champion_probability double, "
        "challenger_probability double, priority string, disagree boolean",
        "arrived_at",
    )
    champion, challenger = (col(name) for name in models)
    comparison_cols = {
        "priority": priority(champion, threshold),
        "disagree": is_high_priority(champion, threshold)
        != is_high_priority(challenger, threshold),
    }

    def compare_models(batch_df: DataFrame, batch_id: int) -> None:
        new_df = comparison_log.unseen(
            ensure_parallelism(batch_df, "message_id"), "message_id", batch_id
        )
        comparison_log.append(
            score_with_models(models, new_df).withColumns(comparison_cols), batch_id
        )

    feed_df = runner.stream_table(spark, data_dir, "lead_feed", pace)
    input_df = feed_df.select("message_id", "arrived_at", LABEL, *FEATURES)
    runner.run_batches(input_df, compare_models, out_dir, pace)
    return comparison_log.read()


def stream_canary_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    traffic_pct: int = CANARY_STEPS[0],
    threshold: float = HIGH_PRIORITY_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Route `traffic_pct` percent of prospects to a retrained forest and the rest to the champion.

    The first run trains the champion on all leads and the challenger on the last 30 days. To ramp
    up or roll back the canary, resume the stream with a different `traffic_pct`.
    """
    out_dir = out_dir or new_temp_path(spark, "canary_scores")
    registry = ModelRegistry(spark, f"{out_dir}/models")
    leads_df = read_table(spark, data_dir, "leads")
    training_sets = {
        "champion": leads_df,
        "challenger": filter_created_between(leads_df, *training_window(leads_df)),
    }
    fit_missing_versions(registry, training_sets, top_labels)

    feed_df = runner.stream_table(spark, data_dir, "lead_feed", pace)
    arm = assign_canary_arm(lit(traffic_pct))
    probability = when(arm == "challenger", col("challenger")).otherwise(
        col("champion")
    )
    scores_df = (
        score_with_models(registry.load_all(training_sets), feed_df)
        .withColumns(
            {"traffic_pct": lit(traffic_pct), "arm": arm, "probability": probability}
        )
        .select("message_id", "prospect_id", LABEL, "traffic_pct", "arm", "probability")
        .withColumn("priority", priority(col("probability"), threshold))
    )
    runner.await_termination(
        runner.append_to_files(scores_df, out_dir, SCORED_LEADS_TABLE, pace)
    )
    return runner.read_committed_rows(
        spark, out_dir, SCORED_LEADS_TABLE, scores_df.schema
    )


def stream_read_wide_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    n_files: int = N_STAGED_FILES,
) -> DataFrame:
    """Stage the feed's 13 working columns as files and stream them with the 37-column schema."""
    out_dir = out_dir or new_temp_path(spark, "wide_leads")
    narrow_df = read_table(spark, data_dir, "lead_feed").select(*WORKING_COLUMNS)
    wide_df = runner.stream_files(
        spark, _stage_if_absent(narrow_df, out_dir, n_files), EXPORT_SCHEMA, pace
    )
    runner.await_termination(runner.append_to_files(wide_df, out_dir, "leads", pace))
    return runner.read_committed_rows(spark, out_dir, "leads", EXPORT_SCHEMA)


def start_replay(
    model: PipelineModel,
    leads_df: DataFrame,
    name: str,
    out_dir: str,
    pace: TriggerConfig = REPLAY_TRIGGER,
    n_files: int = N_STAGED_FILES,
) -> StreamingQuery:
    """Stage `leads_df` as files and start a streaming query named `name` to score them.

    A temp view with the same name is available immediately and shows the scores of all completed
    batches. It is backed by files, so unlike a memory sink it is not limited by driver memory.
    """
    spark = leads_df.sparkSession
    table_path = f"{out_dir}/{SCORED_LEADS_TABLE}"
    stream_df = runner.stream_files(
        spark, _stage_if_absent(leads_df, out_dir, n_files), leads_df.schema, pace
    )
    scores_df = scored_leads(model, stream_df, keep=["record_id"])

    def refresh_view() -> None:
        stored_df = read_folders(
            spark, scores_df.schema, [table_path] if exists(spark, table_path) else []
        )
        stored_df.select(*scores_df.columns).createOrReplaceTempView(name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{table_path}/batch_id={batch_id}")
        refresh_view()

    refresh_view()
    writer = scores_df.writeStream.queryName(name).foreachBatch(write_batch)
    return runner.start(writer, f"{out_dir}/checkpoint", pace)


def holdout_stream_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    view: str = "holdout_scores",
    n_files: int = N_STAGED_FILES,
    top_labels: int | None = None,
) -> DataFrame:
    """Train on 80% of the leads, stream the holdout set into a view, and query it with SQL.

    Prints the holdout accuracy and returns all labelled leads, with scores for the holdout rows.
    The `replay` command runs this with `REPLAY_TRIGGER`, which is slow enough to follow live.
    """
    leads_df = read_table(spark, data_dir, "leads")
    labelled_df = leads_df.filter(is_labelled()).select("record_id", *WORKING_COLUMNS)
    train_df = labelled_df.filter(~is_holdout(labelled_df))
    holdout_df = labelled_df.filter(is_holdout(labelled_df))
    out_dir = out_dir or new_temp_path(spark, "replay")
    model = fit_model(train_df, spec=FeatureSpec(top_labels=top_labels))
    query = start_replay(model, holdout_df, view, out_dir, pace, n_files)
    try:
        query.processAllAvailable()
        replayed_df = spark.sql(_REPLAYED_HOLDOUT_SQL, args={"view": view})
        print(
            f"holdout accuracy: {replayed_df.agg(true_fraction(col('hit'))).first()[0]}"
        )
    finally:
        runner.stop_by_name(spark, view)
    unscored_df = train_df.select(
        "record_id", "prospect_id", LABEL, lit("fit").alias("side")
    )
    return replayed_df.unionByName(unscored_df, allowMissingColumns=True)


def _stage_if_absent(df: DataFrame, out_dir: str, n_files: int) -> str:
    """Stage `df` unless a checkpoint exists, as a resumed stream would reprocess restaged files."""
    staging_dir = f"{out_dir}/staged"
    if not exists(df.sparkSession, f"{out_dir}/checkpoint"):
        stage_files(df, staging_dir, n_files)
    return staging_dir
