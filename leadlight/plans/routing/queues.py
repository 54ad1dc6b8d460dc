"""Queues, call lists and campaign audiences based on each prospect's latest live score."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from leadlight.functions.scores import priority
from leadlight.functions.text import is_yes
from leadlight.operators.leads import get_current_leads
from leadlight.operators.score_log import get_hot_prospects, get_latest_scores
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.sources.storage import new_temp_path
from leadlight.sources.tables import read_table, write_table


def route_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Route each prospect to the high-priority or the regular queue.

    The queues are written as the partitions `queues/priority=high` and `queues/priority=regular`.
    """
    routed_leads = get_latest_scores(
        read_table(spark, data_dir, "score_log"), "model_version"
    ).select(
        "prospect_id",
        "score_id",
        "model_version",
        "score",
        "received_at",
        priority(col("score"), threshold).alias("priority"),
    )
    return write_table(
        routed_leads,
        f"{out_dir or new_temp_path(spark, 'routing')}/queues",
        ["priority"],
    )


def top_leads_per_city(
    spark: SparkSession,
    data_dir: str,
    *,
    n_places: int = 10,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Build a call list of the top high-priority prospects for each city in the `cities` table.

    Prospects who opted out of calls are excluded.
    """
    leads = _read_hot_leads(
        spark, data_dir, threshold, "city", "lead_number", "opt_out_call"
    )
    # Spark also applies the rank limit before the shuffle, so even for a large city each task
    # shuffles only its top rows.
    rank = row_number().over(
        Window.partitionBy("city").orderBy(desc("score"), "prospect_id")
    )
    top_leads = (
        leads.filter(~is_yes(col("opt_out_call")))
        .withColumn("place", rank)
        .filter(col("place") <= n_places)
    )
    call_list = top_leads.join(
        read_table(spark, data_dir, "cities").select("city"), "city"
    )
    return call_list.select("city", "place", "prospect_id", "lead_number", "score")


def email_campaign_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Write the `audience` table: high-priority leads with no email opt-out or agent contact."""
    contacted_prospects = (
        read_table(spark, data_dir, "agent_contacts").select("prospect_id").distinct()
    )
    audience = (
        _read_hot_leads(
            spark, data_dir, threshold, "lead_number", "city", "opt_out_email"
        )
        .filter(~is_yes(col("opt_out_email")))
        .join(contacted_prospects, "prospect_id", "left_anti")
        .select("prospect_id", "lead_number", "city", "score")
    )
    return write_table(
        audience, f"{out_dir or new_temp_path(spark, 'campaign')}/audience"
    )


def _read_hot_leads(
    spark: SparkSession, data_dir: str, threshold: float, *columns: str
) -> DataFrame:
    # Both sides already have one row per prospect and are partitioned by the join key.
    current_leads = get_current_leads(read_table(spark, data_dir, "leads"), *columns)
    hot_prospects = get_hot_prospects(
        read_table(spark, data_dir, "score_log"), threshold
    )
    return hot_prospects.join(current_leads, "prospect_id")
