"""Evaluate live scores by week, score decile and prospect segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnan,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
)

from leadlight.functions.numeric import sum_if
from leadlight.functions.scores import (
    is_high_priority,
    is_labelled,
    is_live,
    prediction,
)
from leadlight.functions.times import truncate_to_week
from leadlight.operators.joins import join_dimension_salted
from leadlight.operators.leads import get_current_leads
from leadlight.operators.metrics import evaluate
from leadlight.operators.rows import unpivot_features
from leadlight.operators.running import with_row_number
from leadlight.operators.score_log import get_labelled_scores, get_latest_scores
from leadlight.schema import LABEL, NUMERIC_FEATURES
from leadlight.sources.storage import checkpointed
from leadlight.sources.tables import read_table

SEGMENT_COLUMNS = ("capture_channel", "referral_source", "city", "country")


def weekly_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly predicted and actual contact rates, and the high-priority conversion rate."""
    scores = get_labelled_scores(
        _read_live_score_log(spark, data_dir),
        truncate_to_week("received_at").alias("week_start"),
    )
    label_if_high = when(is_high_priority(col("score")), col(LABEL))
    return scores.groupBy("week_start").agg(
        count("*").alias("n"),
        avg("score").alias("predicted_rate"),
        avg(LABEL).alias("actual_rate"),
        count(label_if_high).alias("n_high"),
        avg(label_if_high).alias("high_conversion_rate"),
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift per score decile, with the highest scores in decile 1."""
    prospects = get_latest_scores(_read_live_score_log(spark, data_dir), LABEL).filter(
        is_labelled()
    )
    scores = checkpointed(prospects.select("score", "score_id", LABEL))
    ranked = with_row_number(scores, [], [-col("score"), "score_id"])
    deciles = ranked.groupBy(
        expr("1 + 10 * (place - 1) div group_size").alias("tenth")
    ).agg(
        count("*").alias("prospects"),
        F.sum(LABEL).alias("contacts"),
        F.min("score").alias("lowest"),
    )
    # Gain and lift need totals across all deciles, so replicate each row to all ten groups.
    in_decile = col("tenth") == col("decile")
    up_to_decile = col("tenth") <= col("decile")
    n = sum_if(in_decile, "prospects")
    n_contacted = sum_if(in_decile, "contacts")
    overall_rate = F.sum("contacts") / F.sum("prospects")
    return (
        deciles.withColumn("decile", explode(sequence(lit(1), lit(10))))
        .groupBy("decile")
        .agg(
            n.alias("n"),
            n_contacted.alias("n_contacted"),
            F.min(when(in_decile, col("lowest"))).alias("min_score"),
            try_divide(sum_if(up_to_decile, "contacts"), F.sum("contacts")).alias(
                "cumulative_gain"
            ),
            try_divide(try_divide(n_contacted, n), overall_rate).alias("lift"),
        )
        .filter(col("n") > 0)
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live score performance across channels, referral sources, cities and countries."""
    scores = get_labelled_scores(
        _read_live_score_log(spark, data_dir), "prospect_id"
    ).dropna()
    profiles = get_current_leads(read_table(spark, data_dir, "leads"), *SEGMENT_COLUMNS)
    matched = join_dimension_salted(scores, profiles, ["prospect_id"]).filter(
        col("record_id").isNotNull()
    )
    segmented = unpivot_features(matched, SEGMENT_COLUMNS, keep=["score", LABEL])
    metrics = evaluate(segmented, "score", by=["feature", "value"])
    contact_rate = (col("n_positive") / col("n")).alias("contact_rate")
    return metrics.select("feature", "value", "n", contact_rate, "accuracy", "auc")


def sparse_profile_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live accuracy and Brier score by visit history and missing numeric feature count."""
    score = col("score")
    label = col(LABEL)
    visits = col("total_visits")
    # Pre-aggregate by prospect so the join is one-to-one, even for frequently scored prospects.
    per_prospect = (
        get_labelled_scores(_read_live_score_log(spark, data_dir), "prospect_id")
        .groupBy("prospect_id")
        .agg(
            count("*").alias("scores"),
            count_if(prediction(score) == label).alias("hits"),
            F.sum((score - label) ** 2).alias("squared_error"),
        )
    )
    profiles = get_current_leads(
        read_table(spark, data_dir, "leads"), *NUMERIC_FEATURES
    )
    history_segment = (
        when(col("record_id").isNull(), "no_profile")
        .when(visits > 1, "established")
        .when(visits >= 0, "cold")
        .otherwise("unknown")
    )
    n_missing = sum(
        (isnull(name) | isnan(name)).cast("int") for name in NUMERIC_FEATURES
    )
    return (
        per_prospect.join(profiles, "prospect_id", "left")
        .groupBy(history_segment.alias("history"), n_missing.alias("n_missing"))
        .agg(
            F.sum("scores").alias("n"),
            (F.sum("hits") / F.sum("scores")).alias("accuracy"),
            (F.sum("squared_error") / F.sum("scores")).alias("brier"),
        )
    )


def _read_live_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log").filter(is_live())
