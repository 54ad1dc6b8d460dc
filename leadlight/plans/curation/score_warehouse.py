"""The daily score table for analytics, loaded incrementally from the scoring log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from leadlight.functions.scores import has_score, is_high_priority
from leadlight.functions.times import truncate_to_day
from leadlight.operators.joins import broadcast_if_small, join_null_safe
from leadlight.plans.curation.increments import split_by_time
from leadlight.sources.incremental import DailyLog, KeyedTable, collect_distinct_days
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_batches,
    stream_table,
)

_KEY_COLUMNS = ("event_day", "model_version", "serving")
_KEY_SCHEMA = "event_day date, model_version string, serving string"
_COUNT_COLUMNS = ("n_attempts", "n_prospects", "n_scored", "n_high")


class ScoreWarehouse:
    """Daily metrics per model version and serving mode, with the underlying scoring attempts.

    Attempts are partitioned by event day. An increment updates the days it touches, however old,
    counting only attempts with a new id and prospects that have not been counted yet.
    """

    def __init__(self, spark: SparkSession, path: str):
        attempt_schema = (
            f"score_id bigint, {_KEY_SCHEMA}, prospect_id string, score double"
        )
        counts_schema = ", ".join(
            [_KEY_SCHEMA, *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        self._attempts = DailyLog(
            spark, f"{path}/attempts", attempt_schema, "event_day"
        )
        self._daily = KeyedTable(
            spark, f"{path}/daily", f"{counts_schema}, score_sum double", _KEY_COLUMNS
        )

    def load(self, increment: DataFrame) -> None:
        """Load scoring log rows idempotently, ignoring any that were already loaded."""
        batch_id = self._daily.next_batch_id()
        attempts = increment.withColumns(
            {
                "event_day": truncate_to_day("event_time"),
                "score": when(has_score(), col("score")),
            }
        ).select(*self._attempts.columns)
        self._attempts.append(
            self._attempts.unseen(attempts, "score_id", batch_id), batch_id
        )

        # Read the batch back to include rows that an interrupted load wrote under this batch id.
        stored_attempts = self._attempts.read_batch(batch_id)
        batch_metrics = stored_attempts.groupBy(*_KEY_COLUMNS).agg(
            count("*").alias("n_attempts"),
            count("score").alias("n_scored"),
            count_if(is_high_priority(col("score"))).alias("n_high"),
            F.sum("score").alias("score_sum"),
        )
        new_prospects = self._newcomers(stored_attempts, batch_id).select(
            *_KEY_COLUMNS, lit(1).alias("n_prospects")
        )
        deltas = batch_metrics.unionByName(
            new_prospects, allowMissingColumns=True
        ).fillna(0)
        agg_specs = {
            name: (F.sum, col(name)) for name in (*_COUNT_COLUMNS, "score_sum")
        }
        self._daily.apply(batch_id, self._daily.folded(deltas, batch_id, agg_specs))

    def read(self) -> DataFrame:
        """Return the daily counts and mean score per model version and serving mode."""
        mean_score = try_divide("score_sum", "n_scored").alias("mean_score")
        return self._daily.read().select(*_KEY_COLUMNS, *_COUNT_COLUMNS, mean_score)

    def _newcomers(self, attempts: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct (key, prospect) pairs in `attempts` not found in earlier batches."""
        prospects = (
            attempts.select(*_KEY_COLUMNS, "prospect_id")
            .dropna(subset="prospect_id")
            .distinct()
        )
        if batch_id == 0:
            return prospects
        prospects, join_keys = checkpointed(prospects), prospects.columns
        prior_attempts = self._attempts.look_back(
            collect_distinct_days(prospects, col("event_day")), batch_id
        )
        existing_prospects = join_null_safe(
            prior_attempts.select(*join_keys),
            broadcast_if_small(prospects),
            join_keys,
            "left_semi",
        )
        return join_null_safe(
            prospects, existing_prospects.distinct(), join_keys, "left_anti"
        )


def load_score_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    n_increments: int = 3,
) -> DataFrame:
    """Load new score history into the daily table, updating earlier days for late-arriving rows.

    A checkpoint tracks which log files have been loaded, so rows are picked up however late they
    arrive. Each micro-batch is loaded in up to `n_increments` increments, ordered by `received_at`.
    """
    out_dir = out_dir or new_temp_path(spark, "score_warehouse")
    warehouse = ScoreWarehouse(spark, out_dir)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        for increment in split_by_time(batch_df, "received_at", n_increments):
            warehouse.load(increment)

    run_batches(
        stream_table(spark, data_dir, "score_log", pace), load_batch, out_dir, pace
    )
    return warehouse.read()
