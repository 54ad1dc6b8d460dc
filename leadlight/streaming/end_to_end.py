"""End-to-end pipeline from raw CSV to scored leads: preparation, training and stream scoring.

The stages communicate only through files in one output directory, so each can be rerun
independently from the previous stage's output.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadlight.models.features import FeatureSpec
from leadlight.plans.ingest.exports import unpack_exports
from leadlight.plans.ingest.prepare import prepare_exports
from leadlight.plans.training.train import train_and_save
from leadlight.schema import LABEL, WORKING_SCHEMA
from leadlight.sources.storage import list_names, new_temp_path, working_folder
from leadlight.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig
from leadlight.streaming.scoring import score_folder


def train_prepared(
    spark: SparkSession, out_dir: str, top_labels: int | None = None
) -> DataFrame:
    """Second stage: train on the prepared table, saving `model` and `metrics.json` beside it."""
    leads = _read_training_table(spark, out_dir)
    spec = FeatureSpec(top_labels=top_labels)
    return train_and_save(
        leads, f"{out_dir}/model", f"{out_dir}/metrics.json", spec=spec
    )


def score_prepared(
    spark: SparkSession, out_dir: str, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Third stage: stream the staged files and score them with the saved model.

    The output directory is named by a fingerprint of the staged files and the model. A rerun with
    the same inputs resumes; if either was replaced, it starts over to avoid mixing in stale output.
    """
    staging_dir = f"{out_dir}/stream"
    model_path = f"{out_dir}/model"
    input_names = list_names(spark, staging_dir) + list_names(
        spark, f"{model_path}/stages"
    )
    fingerprint = hashlib.sha256("/".join(input_names).encode()).hexdigest()[:12]
    return score_folder(
        spark, model_path, staging_dir, f"{out_dir}/scoring/{fingerprint}", pace
    )


def run_all_stages(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    top_labels: int | None = None,
) -> DataFrame:
    """Run all three stages and return every prepared row. Only the stream split has scores."""
    prepare_exports(spark, csv_path, out_dir)
    train_prepared(spark, out_dir, top_labels)
    scored_leads = score_prepared(spark, out_dir, pace).withColumn(
        "side", lit("stream")
    )
    training_leads = _read_training_table(spark, out_dir).select(
        "prospect_id", "lead_number", LABEL, lit("training").alias("side")
    )
    return training_leads.unionByName(scored_leads, allowMissingColumns=True)


def csv_to_scores_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    top_labels: int | None = None,
) -> DataFrame:
    """Prepare the archived exports, train on one split and score the other as a stream."""
    out_dir = out_dir or new_temp_path(spark, "end_to_end")
    with working_folder(spark, "exports") as temp_dir:
        csv_path = unpack_exports(spark, data_dir, temp_dir)
        return run_all_stages(spark, csv_path, out_dir, pace, top_labels)


def _read_training_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(WORKING_SCHEMA).parquet(f"{out_dir}/training")
