"""Sessionization of site activity into visits: event sequences with no gap over 30 minutes.

A prospect's events in the same *slot* (a 30-minute tumbling window) always belong to one visit.
Events are therefore pre-aggregated into one *span* per slot before any window function runs. The
window then processes at most 48 rows per prospect per day, even for a crawler. Stored visits have
the same schema as spans, so a streaming job can extend them with the same code.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from leadlight.functions.numeric import positive_part
from leadlight.functions.times import truncate_to_minutes, seconds_between
from leadlight.operators.rows import (
    AggregationSpecs,
    distinct_within_groups,
    deduplicate,
)
from leadlight.sources.storage import checkpointed

VISIT_GAP_MINUTES = 30
SECONDS_TYPE = "decimal(38, 0)"
SLOT_KEY = ("prospect_id", "slot")
VISIT_KEY = ("prospect_id", "visit_start", "visit_end")
BEHAVIOUR_FEATURES = (
    "total_visits",
    "browse_time",
    "listings_per_session",
    "last_action",
)


def filter_trackable_events(activity: DataFrame) -> DataFrame:
    """Keep events that can be sessionized: those with a prospect id and an event time."""
    return activity.filter(
        col("prospect_id").isNotNull() & col("event_time").isNotNull()
    )


def timestamped_action() -> Column:
    """Wrap `activity` in a struct whose maximum is the latest action. Null if it is missing."""
    return when(
        col("activity").isNotNull(), struct("event_time", "event_id", "activity")
    )


def time_slot(time_col: str) -> Column:
    """Truncate a timestamp to the start of its 30-minute slot."""
    return truncate_to_minutes(time_col, every=VISIT_GAP_MINUTES).alias("slot")


def browse_seconds() -> Column:
    """Return an event's positive dwell time, cast to a wide decimal so sums cannot overflow."""
    return positive_part(col("dwell_seconds")).cast(SECONDS_TYPE)


def events_to_spans(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert each event to a single-event span, including any `extra_cols`."""
    return events.select(
        *extra_cols,
        "prospect_id",
        col("event_time").alias("visit_start"),
        col("event_time").alias("visit_end"),
        lit(1).cast("bigint").alias("n_events"),
        browse_seconds().alias("browse_seconds"),
    )


def get_listing_views(events: DataFrame) -> DataFrame:
    """Return the `prospect_id`, `slot` and `listing_id` of each listing view."""
    listing_events = events.filter(col("listing_id").isNotNull())
    return listing_events.select("prospect_id", time_slot("event_time"), "listing_id")


def sessionize_spans(spans: DataFrame, *maxima: str) -> DataFrame:
    """Aggregate spans by prospect and starting `slot`, and add the boundaries of each slot's visit.

    Each slot also keeps the maximum of every column named in `maxima`. Spans that are already
    partitioned by `SLOT_KEY` should include their `slot` column to avoid a shuffle.
    """
    slot = "slot" if "slot" in spans.columns else time_slot("visit_start")
    slots = spans.groupBy("prospect_id", slot).agg(
        F.min("visit_start").alias("start"),
        F.max("visit_end").alias("end"),
        F.sum("n_events").alias("n_events"),
        F.sum("browse_seconds").alias("browse_seconds"),
        *(F.max(name).alias(name) for name in maxima),
    )
    prospect_window = Window.partitionBy("prospect_id").orderBy("slot")
    previous_end = F.max("end").over(
        prospect_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = col("start") - previous_end <= lit(
        timedelta(minutes=VISIT_GAP_MINUTES)
    )
    visit_window = Window.partitionBy("prospect_id", "visit_start")
    return (
        slots.withColumn("opening", when(~is_same_visit.eqNullSafe(True), col("start")))
        .withColumn("visit_start", F.max("opening").over(prospect_window))
        .withColumn("visit_end", F.max("end").over(visit_window))
        .select(*VISIT_KEY, "slot", "n_events", "browse_seconds", *maxima)
    )


def visit_listings(sessionized_spans: DataFrame, listing_views: DataFrame) -> DataFrame:
    """Return one row per visit and distinct `listing_id`.

    The visit key is salted with one bucket per half hour of duration. A short visit's listings stay
    in one partition, while a crawler's very long visit is spread across all tasks to avoid skew.
    """
    visit_views = distinct_within_groups(listing_views, SLOT_KEY).join(
        sessionized_spans, list(SLOT_KEY)
    )
    duration_seconds = seconds_between(col("visit_start"), col("visit_end"))
    salt = pmod(
        xxhash64("listing_id"), 1 + floor(duration_seconds / (60 * VISIT_GAP_MINUTES))
    )
    return distinct_within_groups(
        visit_views.select(*VISIT_KEY, "listing_id"), [*VISIT_KEY, salt]
    )


def sessionize_activity(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sessionize raw site activity.

    Returns the outputs of `sessionize_spans` (with `latest_action` per slot) and `visit_listings`.
    """
    trackable_events = filter_trackable_events(activity)
    # Duplicates would only inflate the sums; listings are deduplicated separately.
    columns = (
        "prospect_id",
        time_slot("event_time"),
        "event_time",
        "dwell_seconds",
        "activity",
    )
    events = deduplicate(trackable_events, "event_id", *columns, within=SLOT_KEY)
    spans = events_to_spans(
        events, col("slot"), timestamped_action().alias("latest_action")
    )
    sessionized_spans = checkpointed(sessionize_spans(spans, "latest_action"))
    return sessionized_spans, visit_listings(
        sessionized_spans, get_listing_views(trackable_events)
    )


def summarise_visits(
    sessionized_spans: DataFrame, listings: DataFrame, *maxima: str
) -> DataFrame:
    """Compute `n_events`, `n_listings`, `browse_seconds` and any `maxima` per visit."""
    return (
        sessionized_spans.unionByName(listings, allowMissingColumns=True)
        .groupBy(*VISIT_KEY)
        .agg(
            F.sum("n_events").alias("n_events"),
            count("listing_id").alias("n_listings"),
            F.sum("browse_seconds").alias("browse_seconds"),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def contributions(visits: DataFrame, events: DataFrame, weight: Column) -> DataFrame:
    """Return the deltas to prospect totals from `visits` (scaled by `weight`) and `events`."""
    visit_deltas = visits.select(
        "prospect_id",
        weight.cast("bigint").alias("total_visits"),
        (weight * col("n_listings")).alias("n_listings"),
        (weight * col("browse_seconds")).alias("browse_seconds"),
    )
    event_deltas = events.select(
        "prospect_id", timestamped_action().alias("latest_action")
    )
    return visit_deltas.unionByName(event_deltas, allowMissingColumns=True)


def get_total_aggregations() -> AggregationSpecs:
    """Return the aggregation specs that combine `contributions` into per-prospect totals."""
    sums = {
        name: (F.sum, col(name))
        for name in ("total_visits", "n_listings", "browse_seconds")
    }
    return {**sums, "latest_action": (F.max, col("latest_action"))}


def with_behaviour_features(totals: DataFrame) -> DataFrame:
    """Derive the model's remaining `BEHAVIOUR_FEATURES` from per-prospect totals."""
    return totals.withColumns(
        {
            "browse_time": expr("browse_seconds div 60"),
            "listings_per_session": col("n_listings") / col("total_visits"),
            "last_action": col("latest_action.activity"),
        }
    )
