"""Lead funnel reporting for captured, scored, high-priority and converted prospects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from leadlight.functions.scores import is_high_priority
from leadlight.functions.times import seconds_between, truncate_to_week
from leadlight.operators.joins import join_null_safe
from leadlight.operators.quantiles import quantile, rank_values
from leadlight.operators.score_log import get_live_prospect_scores
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table, write_table

_GROUP_COLUMNS = ("level", "capture_week", "capture_channel")
_GROUPING_SETS = {
    "week_channel": ("capture_week", "capture_channel"),
    "week": ("capture_week",),
    "channel": ("capture_channel",),
    "all": (),
}


def lead_funnel_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Count prospects at each funnel stage by week and channel, with totals.

    A prospect is attributed to the week and channel of its earliest lead. It counts as converted
    if its first contact was at or after its first high-priority score; `median_hours` is the exact
    median time between the two. The result is written to the `funnel` table.
    """
    grouping_keys = (
        struct(
            lit(level).alias("level"),
            *(
                when(lit(name in columns), col(name)).alias(name)
                for name in _GROUP_COLUMNS[1:]
            ),
        )
        for level, columns in _GROUPING_SETS.items()
    )
    prospects = checkpointed(_build_prospect_funnel(spark, data_dir, threshold))
    exploded = prospects.select(
        inline(array(*grouping_keys)), "scored", "hot", "contacted", "hours"
    )
    counts = exploded.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("n_prospects"),
        *(
            count_if(stage).alias(f"n_{stage}")
            for stage in ("scored", "hot", "contacted")
        ),
        count("hours").alias("n_converted"),
    )
    ranked_hours = rank_values(exploded, _GROUP_COLUMNS, "hours")
    medians = ranked_hours.groupBy(*_GROUP_COLUMNS).agg(
        quantile("hours", 0.5).alias("median_hours")
    )
    funnel = join_null_safe(counts, medians, _GROUP_COLUMNS, "left")
    return write_table(funnel, f"{out_dir or new_temp_path(spark, 'funnel')}/funnel")


def _build_prospect_funnel(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    """Return each prospect's capture week and channel, funnel stage flags and hours to contact."""
    leads = read_table(spark, data_dir, "leads").filter(col("prospect_id").isNotNull())
    capture = struct(
        truncate_to_week("created_at").alias("capture_week"), "capture_channel"
    )
    sort_key = struct(isnull("created_at"), "created_at", "record_id")
    captured = leads.groupBy("prospect_id").agg(
        min_by(capture, sort_key).alias("first")
    )
    scores = get_live_prospect_scores(read_table(spark, data_dir, "score_log"))
    scored = scores.groupBy("prospect_id").agg(
        lit(True).alias("scored"),
        F.min(
            when(is_high_priority(col("score"), threshold), col("received_at"))
        ).alias("hot_at"),
    )
    contacts = read_table(spark, data_dir, "agent_contacts")
    contacted = contacts.groupBy("prospect_id").agg(
        F.min("contacted_at").alias("contacted_at")
    )
    seconds_to_contact = seconds_between(col("hot_at"), col("contacted_at"))
    return (
        captured.join(scored, "prospect_id", "left")
        .join(contacted, "prospect_id", "left")
        .select(
            "first.*",
            "scored",
            col("hot_at").isNotNull().alias("hot"),
            col("contacted_at").isNotNull().alias("contacted"),
            when(seconds_to_contact >= 0, seconds_to_contact / 3600).alias("hours"),
        )
    )
