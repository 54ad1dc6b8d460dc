"""Selection and versioning of the high-priority score threshold."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadlight.functions.scores import count_thresholds_exceeded, is_live, priority
from leadlight.operators.score_log import get_labelled_scores, get_latest_scores
from leadlight.policy import HIGH_PRIORITY_THRESHOLD, TARGET_PRECISION_PCT
from leadlight.schema import LABEL
from leadlight.sources.storage import (
    list_names,
    new_temp_path,
    publish_record,
    read_record,
    write_record,
)
from leadlight.sources.tables import read_table, write_table

_DEFAULT_THRESHOLD_PCT = round(100 * HIGH_PRIORITY_THRESHOLD)


class ThresholdHistory:
    """History of the high-priority threshold, stored as numbered records under `definitions`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def threshold_pct(self) -> int:
        """Return the current threshold as a percentage."""
        if not (filenames := self._names()):
            return _DEFAULT_THRESHOLD_PCT
        return read_record(self.spark, f"{self.path}/definitions/{filenames[-1]}")[
            "threshold_pct"
        ]

    def redefine(self, threshold_pct: int) -> None:
        """Set the threshold. If it changed, also write a record under `retraining_triggers`."""
        filenames = self._names()
        previous_pct = self.threshold_pct()
        record = {"threshold_pct": threshold_pct, "previous_pct": previous_pct}
        filename = f"{len(filenames) + 1:08d}.json"
        if threshold_pct != previous_pct:
            write_record(
                self.spark, f"{self.path}/retraining_triggers/{filename}", record
            )
        if threshold_pct != previous_pct or not filenames:
            publish_record(self.spark, f"{self.path}/definitions/{filename}", record)

    def _names(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/definitions")


def find_min_threshold_for_precision(score_log: DataFrame, precision_pct: float) -> int:
    """Return the lowest threshold at which live scores reach `precision_pct` % precision.

    The result is an integer percentage. Falls back to the default threshold if none qualifies.
    """
    labelled_scores = get_labelled_scores(score_log.filter(is_live()))
    # Safe to collect: at most 101 score buckets for each of the two labels.
    counts = (
        labelled_scores.groupBy(count_thresholds_exceeded(col("score")), LABEL)
        .count()
        .collect()
    )
    for threshold_pct in range(100):
        label_counts = Counter()
        for n_exceeded, label, n in counts:
            label_counts[label] += n * (threshold_pct < n_exceeded)
        if (
            label_counts.total()
            and 100 * label_counts[1]
            >= Fraction(str(precision_pct)) * label_counts.total()
        ):
            return threshold_pct
    return _DEFAULT_THRESHOLD_PCT


def redefine_high_priority(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    precision_pct: float = TARGET_PRECISION_PCT,
    threshold_pct: int | None = None,
) -> DataFrame:
    """Select a high-priority threshold from logged outcomes, save it and reroute all prospects.

    Pass `threshold_pct` to set the threshold explicitly. `out_dir` stores the new `queues` and the
    `ThresholdHistory`, which routing and serving commands read via `--definitions`. Returns each
    prospect's priority under the default and new thresholds.
    """
    out_dir = out_dir or new_temp_path(spark, "routing")
    score_log = read_table(spark, data_dir, "score_log")
    if threshold_pct is None:
        threshold_pct = find_min_threshold_for_precision(score_log, precision_pct)
    ThresholdHistory(spark, out_dir).redefine(threshold_pct)

    score = col("score")
    new_priority = col("priority")
    rerouted_leads = get_latest_scores(score_log, "model_version").withColumn(
        "priority", priority(score, threshold_pct / 100)
    )
    priority_change = when(new_priority == priority(score), "unchanged").when(
        new_priority == "high", "promoted"
    )
    return write_table(rerouted_leads, f"{out_dir}/queues", ["priority"]).select(
        "prospect_id",
        "score_id",
        "score",
        lit(threshold_pct).alias("threshold_pct"),
        priority(score).alias("old_priority"),
        new_priority.alias("new_priority"),
        priority_change.otherwise("demoted").alias("movement"),
    )
