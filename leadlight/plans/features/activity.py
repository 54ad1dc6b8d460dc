"""Features derived from raw website and app activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from leadlight.functions.numeric import positive_part
from leadlight.functions.scores import is_live
from leadlight.operators import visits
from leadlight.operators.asof import aggregate_as_of
from leadlight.operators.rows import deduplicate
from leadlight.sources.tables import read_table


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each prospect's visit count, minutes on site, listings per visit and last action."""
    visit_slots, listings = visits.sessionize_activity(
        read_table(spark, data_dir, "site_activity")
    )
    # Only a visit's first time slot starts at or before visit_start, so each visit counts once.
    totals = (
        visit_slots.unionByName(listings, allowMissingColumns=True)
        .groupBy("prospect_id")
        .agg(
            count_if(col("slot") <= col("visit_start")).alias("total_visits"),
            count("listing_id").alias("n_listings"),
            F.sum("browse_seconds").alias("browse_seconds"),
            F.max("latest_action").alias("latest_action"),
        )
    )
    return visits.with_behaviour_features(totals).select(
        "prospect_id", *visits.BEHAVIOUR_FEATURES
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a prospect's activity features as of each live scoring attempt.

    Events are included by arrival time rather than event time to prevent data leakage.
    """
    live_attempts = read_table(spark, data_dir, "score_log").filter(is_live())
    events = deduplicate(
        read_table(spark, data_dir, "site_activity"),
        "event_id",
        "prospect_id",
        "activity",
        "dwell_seconds",
        "event_time",
        "arrived_at",
    )
    features = aggregate_as_of(
        deduplicate(live_attempts, "score_id", "prospect_id", "received_at"),
        events,
        "prospect_id",
        "received_at",
        "arrived_at",
        sums={
            "n_events": lit(1),
            "browse_seconds": positive_part(col("dwell_seconds")),
        },
        maxima={"latest_action": visits.timestamped_action()},
    )
    last_action = col("latest_action.activity").alias("last_action")
    return features.select("score_id", "n_events", "browse_seconds", last_action)
