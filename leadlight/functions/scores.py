"""Column expressions for labels and scores: validity, prediction, priority and latency."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, rint, when

from leadlight.functions.times import millis_between
from leadlight.policy import CONTACT_THRESHOLD, HIGH_PRIORITY_THRESHOLD
from leadlight.schema import LABEL


def is_labelled() -> Column:
    """Check whether the row has a known outcome (a label of 0 or 1)."""
    return col(LABEL).isin(0, 1)


def known_label() -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    return when(is_labelled(), col(LABEL))


def has_score() -> Column:
    """Check whether the logged score is a valid probability: in [0, 1] and not null or NaN."""
    return col("score").between(0.0, 1.0)


def is_live() -> Column:
    """Check whether the scoring attempt was served live rather than in shadow mode."""
    return col("serving") == "live"


def prediction(probability: Column) -> Column:
    """Return 1.0 if the probability exceeds `CONTACT_THRESHOLD`, else 0.0. Nulls propagate."""
    return (probability > CONTACT_THRESHOLD).cast("double")


def probability_pair(probability: Column) -> Column:
    """Return the class probabilities as a [no contact, contact] array."""
    return array(1 - probability, probability)


def is_high_priority(
    probability: Column, threshold: float = HIGH_PRIORITY_THRESHOLD
) -> Column:
    """Check whether the probability exceeds the high-priority threshold."""
    return probability > threshold


def priority(probability: Column, threshold: float = HIGH_PRIORITY_THRESHOLD) -> Column:
    """Map a probability to 'high' or 'regular' priority. Nulls propagate."""
    return when(is_high_priority(probability, threshold), "high").when(
        probability.isNotNull(), "regular"
    )


def count_thresholds_exceeded(probability: Column) -> Column:
    """Count the thresholds (0%, 1%, 2%, ...) that the probability strictly exceeds."""
    # All thresholds below the nearest one are exceeded, so only the nearest needs a comparison.
    nearest_pct = rint(probability * 100).cast("int")
    return nearest_pct + (probability > nearest_pct / 100).cast("int")


def latency_ms() -> Column:
    """Return scoring latency in milliseconds; null for failed attempts and negative durations."""
    received_at = col("received_at")
    scored_at = col("scored_at")
    return when(
        col("error_code").isNull() & (scored_at >= received_at),
        millis_between(received_at, scored_at),
    )
