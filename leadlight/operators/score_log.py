"""Views of the scoring log used by evaluation, monitoring and routing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leadlight.functions.scores import has_score, is_high_priority, is_labelled, is_live
from leadlight.operators.rows import get_latest_per_key, deduplicate
from leadlight.schema import LABEL

# Sort key that orders scoring attempts from oldest to newest.
RECENCY_ORDER = ("received_at", "score_id")


def get_labelled_scores(score_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return id, score, label and `columns` of validly scored, labelled attempts, deduplicated."""
    labelled_df = score_log.filter(has_score() & is_labelled())
    return deduplicate(labelled_df, "score_id", "score", LABEL, *columns)


def get_live_prospect_scores(score_log: DataFrame) -> DataFrame:
    """Return the attempts eligible for routing: live, with a valid score and a prospect id."""
    return score_log.filter(is_live() & has_score() & col("prospect_id").isNotNull())


def get_latest_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return each prospect's latest valid live score, with the attempt's id, time and `columns`."""
    scores = get_live_prospect_scores(score_log).select(
        "prospect_id", *RECENCY_ORDER, "score", *columns
    )
    return get_latest_per_key(scores, ["prospect_id"], RECENCY_ORDER)


def get_hot_prospects(score_log: DataFrame, threshold: float) -> DataFrame:
    """Return `prospect_id` and `score` for prospects whose latest live score is high-priority."""
    high_priority_df = get_latest_scores(score_log).filter(
        is_high_priority(col("score"), threshold)
    )
    return high_priority_df.select("prospect_id", "score")
