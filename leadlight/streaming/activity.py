"""Real-time features and scores from the stream of website and app activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, exists, lit, struct, when

from leadlight.functions.scores import priority
from leadlight.functions.times import truncate_to_day
from leadlight.models.features import DEFAULT_FEATURES
from leadlight.models.scoring import load_model, score
from leadlight.operators import visits
from leadlight.operators.joins import broadcast_if_small
from leadlight.parallel import run_parallel_steps
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.sources.incremental import (
    DailyKeyedTable,
    DailyLog,
    KeyedTable,
    collect_distinct_days,
)
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_deduplicated_batches,
    stream_table,
)
from leadlight.streaming.scoring import ensure_saved_forest

_VISIT_KEY_SCHEMA = (
    "prospect_id string, visit_start timestamp_ntz, visit_end timestamp_ntz"
)
_BROWSE_SECONDS_FIELD = f"browse_seconds {visits.SECONDS_TYPE}"
_LATEST_ACTION_FIELD = (
    "latest_action struct<event_time timestamp_ntz, event_id bigint, activity string>"
)


class VisitTable:
    """Incrementally sessionized visits, which events in any order can start, extend or merge.

    Spark's `session_window` is unsuitable: it emits a visit only after the watermark has passed
    it, and a single future-dated event would advance the watermark past all open visits.
    Visits are partitioned by end date, so a batch reads only the partitions near its events.
    The rare visits that span several days are also recorded in an index of their end dates.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self._visits = DailyKeyedTable(
            spark,
            f"{out_dir}/visits",
            f"{_VISIT_KEY_SCHEMA}, n_events bigint, n_listings bigint, {_BROWSE_SECONDS_FIELD}",
            visits.VISIT_KEY,
            "visit_end",
        )
        self._listings = DailyLog(
            spark,
            f"{out_dir}/visit_listings",
            "prospect_id string, visit_start timestamp_ntz, listing_id bigint, last_day date",
            "last_day",
        )
        long_visit_schema = "prospect_id string, first_day date, last_day date"
        self._long_visits = DailyLog(
            spark, f"{out_dir}/long_visits", long_visit_schema, "undated"
        )

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Merge `events` into the stored visits. The events must not have been added before.

        Returns the changed visits, with `change` -1 for the old version and 1 for the new one.
        """
        old_visits, old_listings = self._within_reach(events, batch_id)
        spans = visits.events_to_spans(events).unionByName(
            old_visits.drop("n_listings")
        )
        listing_views = visits.get_listing_views(events).unionByName(
            old_listings.select(
                "prospect_id", visits.time_slot("visit_start"), "listing_id"
            )
        )
        sessionized = checkpointed(visits.sessionize_spans(spans))
        listings = checkpointed(visits.visit_listings(sessionized, listing_views))
        changes = checkpointed(
            _diff_rows(visits.summarise_visits(sessionized, listings), old_visits)
        )

        dated_listings = listings.withColumn("last_day", col("visit_end").cast("date"))
        new_listings = dated_listings.join(
            old_listings, old_listings.columns, "left_anti"
        )
        added = changes.filter("change > 0")
        removed = changes.filter("change < 0")
        long_visits = added.select(
            "prospect_id",
            truncate_to_day("visit_start").alias("first_day"),
            truncate_to_day("visit_end").alias("last_day"),
            lit(None).alias("undated"),
        ).filter(datediff("last_day", "first_day") > 1)
        run_parallel_steps(
            self.spark,
            lambda: self._long_visits.append(long_visits, batch_id),
            lambda: self._listings.append(new_listings, batch_id),
            lambda: self._visits.apply(batch_id, upserts=added, deletes=removed),
        )
        return changes

    def read(self) -> DataFrame:
        """Return all visits, including those still open."""
        return _cast_seconds_to_bigint(self._visits.read())

    def _within_reach(
        self, events: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored visits that `events` could extend or merge, and their listing views."""
        prospects = events.select("prospect_id").distinct()
        days = set()
        if batch_id > 0:
            prospects = broadcast_if_small(checkpointed(prospects))
            event_time = col("event_time")
            gap = lit(timedelta(minutes=visits.VISIT_GAP_MINUTES))
            days = collect_distinct_days(
                events,
                event_time - gap,
                event_time + gap,
                date_add(event_time + gap, 1),
            )
            days |= self._ends_of_long_visits(prospects, days, batch_id)
        old_visits = self._visits.rows_of(prospects, days, before=batch_id)
        old_listings = self._listings.look_back(days, batch_id)
        return checkpointed(old_visits), old_listings.join(
            prospects, "prospect_id", "left_semi"
        )

    def _ends_of_long_visits(
        self, prospects: DataFrame, days: set[str], batch_id: int
    ) -> set[str]:
        """Return the end dates of long visits by `prospects` that overlap any of `days`."""
        if not (days and (index_partitions := self._long_visits.days())):
            return set()
        affected_days = lit(sorted(days)).cast("array<date>")
        first_day = col("first_day")
        last_day = col("last_day")
        overlapping_visits = (
            self._long_visits.look_back(index_partitions, batch_id)
            .filter(exists(affected_days, lambda day: day.between(first_day, last_day)))
            .join(prospects, "prospect_id", "left_semi")
            .groupBy("prospect_id", "first_day")
            .agg(F.max("last_day").alias("last_day"))
        )
        return collect_distinct_days(overlapping_visits, last_day)


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Sessionize the activity stream into visits, dropping events over `max_delay_hours` late."""
    out_dir = out_dir or new_temp_path(spark, "visits")
    table = VisitTable(spark, out_dir)
    is_on_time = col("arrived_at") - col("event_time") <= lit(
        timedelta(hours=max_delay_hours)
    )
    events = (
        visits.filter_trackable_events(_read_activity_stream(spark, data_dir, pace))
        .filter(is_on_time)
        .drop("activity")
    )
    slot_key = ["prospect_id", visits.time_slot("event_time")]
    run_deduplicated_batches(
        events, "event_id", "arrived_at", table.add, out_dir, pace, within=slot_key
    )
    return table.read()


def stream_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each prospect's running activity counters as a real-time feature table."""
    out_dir = out_dir or new_temp_path(spark, "feature_store")
    table = KeyedTable(
        spark,
        f"{out_dir}/features",
        f"prospect_id string, n_events bigint, n_listing_events bigint, {_BROWSE_SECONDS_FIELD}, "
        f"first_seen timestamp_ntz, last_seen timestamp_ntz, {_LATEST_ACTION_FIELD}",
        ["prospect_id"],
    )
    aggregations = {
        "n_events": (F.sum, lit(1)),
        "n_listing_events": (F.sum, col("listing_id").isNotNull().cast("int")),
        "browse_seconds": (F.sum, visits.browse_seconds()),
        "first_seen": (F.min, col("event_time")),
        "last_seen": (F.max, col("event_time")),
        "latest_action": (F.max, visits.timestamped_action()),
    }

    def upsert_features(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, table.folded(batch, batch_id, aggregations))

    events = _read_activity_stream(spark, data_dir, pace).filter(
        col("prospect_id").isNotNull()
    )
    run_deduplicated_batches(
        events, "event_id", "arrived_at", upsert_features, out_dir, pace
    )
    features = table.read().withColumn("last_action", col("latest_action.activity"))
    return _cast_seconds_to_bigint(features.drop("latest_action"))


def stream_score_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Rescore prospects as their activity arrives, using running features and their lead profile.

    The first run trains the model. Leads are also streamed, and each prospect's current profile
    is stored with its aggregates, so a new or updated lead also triggers rescoring.
    """
    out_dir = out_dir or new_temp_path(spark, "activity_scores")
    model = load_model(ensure_saved_forest(spark, data_dir, out_dir, top_labels))
    profile_columns = [
        name for name in DEFAULT_FEATURES.categorical if name != "last_action"
    ]
    profile_schema = ", ".join(
        ["record_id bigint", *(f"{name} string" for name in profile_columns)]
    )
    visit_table = VisitTable(spark, out_dir)
    score_table = KeyedTable(
        spark,
        f"{out_dir}/scores",
        "prospect_id string, total_visits bigint, browse_time bigint, listings_per_session double, "
        "last_action string, probability double, priority string, "
        f"n_listings bigint, {_BROWSE_SECONDS_FIELD}, {_LATEST_ACTION_FIELD}, profile struct<{profile_schema}>",
        ["prospect_id"],
    )
    aggregations = {
        **visits.get_total_aggregations(),
        "profile": (F.max, col("profile")),
    }
    is_lead = col("profile").isNotNull()
    is_active = col("total_visits").isNotNull()
    probability = when(is_active, col("probability"))
    score_columns = {
        "probability": probability,
        "priority": priority(probability, threshold),
    }

    def rescore_prospects(batch: DataFrame, batch_id: int) -> None:
        events = batch.filter(~is_lead)
        leads = batch.filter(is_lead).select("prospect_id", "profile")
        deltas = visits.contributions(
            visit_table.add(events, batch_id), events, col("change")
        )
        totals = score_table.folded(
            deltas.unionByName(leads, allowMissingColumns=True), batch_id, aggregations
        )
        features = visits.with_behaviour_features(totals).select("*", "profile.*")
        score_table.apply(batch_id, score(model, features).withColumns(score_columns))

    profiles = stream_table(spark, data_dir, "leads", pace).select(
        "prospect_id", struct("record_id", *profile_columns).alias("profile")
    )
    input_stream = visits.filter_trackable_events(
        _read_activity_stream(spark, data_dir, pace)
    ).unionByName(profiles.dropna(subset="prospect_id"), allowMissingColumns=True)
    run_deduplicated_batches(
        input_stream, "event_id", "arrived_at", rescore_prospects, out_dir, pace
    )
    return (
        score_table.read()
        .filter(is_active)
        .select("prospect_id", *visits.BEHAVIOUR_FEATURES, *score_columns)
    )


def _cast_seconds_to_bigint(df: DataFrame) -> DataFrame:
    """Cast `browse_seconds` to bigint, yielding null on overflow."""
    return df.withColumn("browse_seconds", col("browse_seconds").try_cast("bigint"))


def _read_activity_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "site_activity", pace).drop("platform")


def _diff_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the rows found only in `new` (`change` = 1) or only in `old` (`change` = -1)."""
    if old.isEmpty():
        return new.withColumn("change", lit(1).cast("bigint"))
    combined = new.withColumn("change", lit(1)).unionByName(
        old.withColumn("change", lit(-1))
    )
    return (
        combined.groupBy(*new.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
