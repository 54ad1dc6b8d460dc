"""Evaluation of candidate models on their shadow-mode scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from leadlight import policy
from leadlight.functions.scores import has_score, priority
from leadlight.operators.metrics import evaluate
from leadlight.operators.score_log import RECENCY_ORDER, get_labelled_scores
from leadlight.schema import LABEL
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table, write_alerts


def promotion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deploy_auc: float = policy.DEPLOY_AUC_THRESHOLD,
    retrain_auc: float = policy.RETRAIN_AUC_THRESHOLD,
) -> DataFrame:
    """Decide from each candidate's shadow AUC whether to deploy, retrain or keep the current model.

    Writes an alert for every candidate that is not approved for deployment.
    """
    releases = read_table(spark, data_dir, "model_releases")
    candidates = (
        releases.filter(col("stage") == "shadow").select("model_version").distinct()
    )
    shadow_log = read_table(spark, data_dir, "score_log").filter(
        col("serving") == "shadow"
    )
    metrics = evaluate(
        get_labelled_scores(shadow_log, "model_version"), "score", by=["model_version"]
    )
    auc = col("auc")
    decision = when(auc > deploy_auc, "deploy").when(auc < retrain_auc, "retrain")
    results = checkpointed(
        candidates.join(metrics, "model_version", "left").select(
            "model_version",
            coalesce("n", lit(0)).alias("n"),
            auc,
            decision.otherwise("keep_current").alias("decision"),
        )
    )
    rejected_candidates = results.filter(col("decision") != "deploy")
    write_alerts(rejected_candidates, out_dir or new_temp_path(spark, "gate"))
    return results


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's and the shadow model's decisions on the same requests."""

    def get_latest_attempt(serving_mode: str) -> Column:
        recency = when(col("serving") == serving_mode, struct(*RECENCY_ORDER))
        return max_by(struct("model_version", "score", LABEL), recency)

    # Select each request's live and shadow attempts in one aggregation to avoid a self-join.
    requests = (
        read_table(spark, data_dir, "score_log")
        .filter(has_score())
        .groupBy("request_id")
        .agg(
            get_latest_attempt("live").alias("champion"),
            get_latest_attempt("shadow").alias("challenger"),
        )
    )
    champion = col("champion")
    challenger = col("challenger")
    return (
        requests.filter(champion.isNotNull() & challenger.isNotNull())
        .groupBy(
            champion["model_version"].alias("champion_version"),
            challenger["model_version"].alias("challenger_version"),
            priority(champion["score"]).alias("champion_priority"),
            priority(challenger["score"]).alias("challenger_priority"),
        )
        .agg(
            count("*").alias("n_requests"),
            count_if(champion[LABEL].isin(0, 1)).alias("n_labelled"),
            count_if(champion[LABEL] == 1).alias("n_contacted"),
            avg(F.abs(champion["score"] - challenger["score"])).alias("mean_abs_gap"),
        )
    )
