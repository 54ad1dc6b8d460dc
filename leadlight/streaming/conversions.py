"""Conversion tracking that joins the stream of high scores to the stream of agent contacts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadlight.functions.scores import has_score, is_high_priority, is_live
from leadlight.operators.asof import with_first_contact
from leadlight.operators.joins import broadcast_if_small
from leadlight.parallel import run_parallel_steps
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.sources.incremental import (
    DailyKeyedTable,
    DailyLog,
    collect_distinct_days,
)
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_batches,
    stream_table,
)

# A contact converts scores from the preceding 24 hours, so a match spans at most two calendar days.
_CONVERSION_WINDOW = timedelta(hours=24)
_SCORE_COLUMNS = ("score_id", "prospect_id", "received_at")


class ConversionTable:
    """Table of high scores, each joined to the first contact in the following 24 hours.

    A stream-stream join would drop rows behind the watermark and produce every score-contact pair
    for a high-volume prospect. Instead, both sides are stored in daily partitions, and each batch
    recomputes matches only for the scores it can affect.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        contact_schema = "prospect_id string, contacted_at timestamp_ntz"
        self._contacts = DailyLog(
            spark, f"{out_dir}/contacts", contact_schema, "contacted_at"
        )
        self._conversions = DailyKeyedTable(
            spark,
            f"{out_dir}/conversions",
            "score_id bigint, prospect_id string, received_at timestamp_ntz, "
            "first_contact_at timestamp_ntz, converted boolean",
            ["score_id"],
            "received_at",
        )

    def add(self, scores: DataFrame, contacts: DataFrame, batch_id: int) -> None:
        """Merge one batch of scores and contacts. Duplicates of earlier rows have no effect."""
        received_at = col("received_at")
        first_contact_at = col("first_contact_at")
        window_end = received_at + lit(_CONVERSION_WINDOW)
        scores_to_match = scores.select(*_SCORE_COLUMNS)
        candidate_contacts = contacts
        if batch_id > 0:
            affected_scores = self._scores_before(contacts, batch_id)
            scores_to_match = checkpointed(
                scores_to_match.unionByName(affected_scores).distinct()
            )
            stored_contacts = self._contacts.look_back(
                collect_distinct_days(scores_to_match, received_at, window_end),
                batch_id,
            )
            relevant_contacts = stored_contacts.join(
                _select_distinct_prospects(scores_to_match), "prospect_id", "left_semi"
            )
            candidate_contacts = checkpointed(contacts.unionByName(relevant_contacts))

        is_in_window = (first_contact_at <= window_end).eqNullSafe(True)
        matched = with_first_contact(
            scores_to_match, "received_at", candidate_contacts
        ).withColumns(
            {
                "first_contact_at": when(is_in_window, first_contact_at),
                "converted": is_in_window,
            }
        )
        run_parallel_steps(
            self.spark,
            lambda: self._conversions.apply(batch_id, matched),
            lambda: self._contacts.append(contacts, batch_id),
        )

    def read(self) -> DataFrame:
        """Return all high scores, including those whose conversion window is still open."""
        return self._conversions.read()

    def _scores_before(self, contacts: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored scores that `contacts` could convert."""
        contacted_at = col("contacted_at")
        days = collect_distinct_days(
            contacts, contacted_at - lit(_CONVERSION_WINDOW), contacted_at
        )
        stored_scores = self._conversions.rows_of(
            _select_distinct_prospects(contacts), days, before=batch_id
        )
        return stored_scores.select(*_SCORE_COLUMNS)


def stream_hot_lead_conversions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Track which high scores led to a contact within 24 hours, regardless of arrival order."""
    out_dir = out_dir or new_temp_path(spark, "conversions")
    table = ConversionTable(spark, out_dir)
    score_log = stream_table(spark, data_dir, "score_log", pace)
    is_hot = is_live() & has_score() & is_high_priority(col("score"), threshold)
    scores = score_log.filter(is_hot).select(*_SCORE_COLUMNS)
    raw_contacts = stream_table(spark, data_dir, "agent_contacts", pace)
    contacts = raw_contacts.select("prospect_id", "contacted_at").dropna()

    def upsert_conversions(batch: DataFrame, batch_id: int) -> None:
        deduplicated = checkpointed(batch.distinct())
        is_score = col("score_id").isNotNull()
        table.add(
            deduplicated.filter(is_score),
            deduplicated.filter(~is_score).select(*contacts.columns),
            batch_id,
        )

    run_batches(
        scores.unionByName(contacts, allowMissingColumns=True),
        upsert_conversions,
        out_dir,
        pace,
    )
    return table.read()


def _select_distinct_prospects(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df.select("prospect_id").distinct())
