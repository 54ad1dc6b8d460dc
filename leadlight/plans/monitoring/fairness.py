"""Audit score fairness across geographic and demographic groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, try_divide, when

from leadlight.functions.numeric import true_fraction
from leadlight.functions.scores import is_high_priority, known_label
from leadlight.operators.joins import join_null_safe, join_dimension
from leadlight.operators.leads import get_current_leads
from leadlight.operators.profile import count_values
from leadlight.operators.quantiles import quantile, rank_values
from leadlight.operators.rows import global_aggregate
from leadlight.operators.score_log import get_latest_scores
from leadlight.schema import LABEL
from leadlight.sources.storage import checkpointed
from leadlight.sources.tables import read_table

DEMOGRAPHIC_COLUMNS = ("country", "occupation", "specialization", "lead_profile")


def city_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's latest scores with its historical lead share and contact rate."""
    prospects = checkpointed(
        get_current_leads(read_table(spark, data_dir, "leads"), "city", LABEL)
        .join(
            get_latest_scores(read_table(spark, data_dir, "score_log")),
            "prospect_id",
            "left",
        )
        .select("city", LABEL, "score")
    )
    city_stats = prospects.groupBy("city").agg(
        count("*").alias("n_leads"),
        avg(known_label()).alias("contact_rate"),
        count("score").alias("n_scored"),
        avg("score").alias("mean_score"),
        true_fraction(is_high_priority(col("score"))).alias("high_rate"),
    )
    medians = (
        rank_values(prospects, ["city"], "score")
        .groupBy("city")
        .agg(quantile("score", 0.5).alias("median_score"))
    )
    return join_null_safe(city_stats, medians, ["city"], "left").select(
        "city",
        "n_leads",
        (col("n_leads") / global_aggregate(prospects, count("*"))).alias("lead_share"),
        "contact_rate",
        "n_scored",
        "mean_score",
        "median_score",
        "high_rate",
    )


def disparate_impact_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each sales region's high-priority rate to the highest regional rate.

    Prospects with no lead record or no mapped city are grouped in a null region with a null ratio.
    """
    scores_with_city = get_latest_scores(read_table(spark, data_dir, "score_log")).join(
        get_current_leads(read_table(spark, data_dir, "leads"), "city"),
        "prospect_id",
        "left",
    )
    region_lookup = read_table(spark, data_dir, "cities").select("city", "sales_region")
    regions = checkpointed(
        join_dimension(scores_with_city, region_lookup, ["city"])
        .groupBy("sales_region")
        .agg(count("*").alias("n"), *_score_aggregates())
    )
    rate = when(col("sales_region").isNotNull(), col("high_rate"))
    return regions.withColumn(
        "impact_ratio", try_divide(rate, global_aggregate(regions, F.max(rate)))
    )


def disparate_impact_by_demographic(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = DEMOGRAPHIC_COLUMNS,
    min_prospects: int = 30,
    min_ratio: float = 0.8,
) -> DataFrame:
    """Compute each demographic group's disparate impact ratio from its high-priority rate.

    A group is `adverse` if its rate is below `min_ratio` times the highest rate for the same
    feature. Null values and groups smaller than `min_prospects` are reported but not compared.
    """
    prospects = get_latest_scores(read_table(spark, data_dir, "score_log")).join(
        get_current_leads(read_table(spark, data_dir, "leads"), *features),
        "prospect_id",
    )
    groups = checkpointed(
        count_values(prospects, features, *_score_aggregates(), keep=["score"])
    )
    rate = when(
        col("value").isNotNull() & (col("n") >= min_prospects), col("high_rate")
    )
    # Safe to broadcast: one row per feature.
    max_rates = groups.groupBy("feature").agg(F.max(rate).alias("best_rate"))
    ratio = try_divide(rate, "best_rate")
    return (
        groups.join(broadcast(max_rates), "feature")
        .withColumns(
            {"impact_ratio": ratio, "adverse": (ratio < min_ratio).eqNullSafe(True)}
        )
        .drop("best_rate")
    )


def _score_aggregates() -> list[Column]:
    is_high = is_high_priority(col("score"))
    return [
        count_if(is_high).alias("n_high"),
        true_fraction(is_high).alias("high_rate"),
        avg("score").alias("mean_score"),
    ]
