"""Incremental daily sync of high-priority leads to the agents' CRM."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lag, lit, when

from leadlight.functions.scores import is_high_priority
from leadlight.functions.times import truncate_to_day
from leadlight.operators.rows import get_latest_per_key
from leadlight.operators.score_log import RECENCY_ORDER, get_live_prospect_scores
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.sources.storage import list_names, new_temp_path, publish_record
from leadlight.sources.tables import read_folders, read_table, write_table

_CHANGE_COLUMN_TYPES = {
    "sync_day": "date",
    "prospect_id": "string",
    "operation": "string",
    "score_id": "bigint",
    "score": "double",
    "previous_score": "double",
}


def sync_crm_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_day: date | None = None,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Incrementally export daily inserts, updates and deletes of high-priority leads.

    Each run covers the unsynced days up to `last_day`, which defaults to the last day in the log.
    It writes `changes/run=<n>/sync_day=<day>` and commits with the marker `sent/<last_day>.json`.
    Late-arriving scores for a synced day are exported with the first unsynced day. Returns the
    changes from all committed runs.
    """
    out_dir = out_dir or new_temp_path(spark, "crm")
    scores = get_live_prospect_scores(read_table(spark, data_dir, "score_log"))
    last_day = last_day or scores.agg(F.max(truncate_to_day("received_at"))).first()[0]
    watermarks = [
        date.fromisoformat(name[:10]) for name in list_names(spark, f"{out_dir}/sent")
    ]
    if last_day and all(watermark < last_day for watermark in watermarks):
        first_unsynced_day = date_add(
            lit(max(watermarks, default=None)).cast("date"), 1
        )
        dated_scores = scores.withColumn(
            "sync_day", greatest(truncate_to_day("received_at"), first_unsynced_day)
        )
        scores_to_sync = dated_scores.filter(col("sync_day") <= last_day)
        changes = _changes(
            scores_to_sync, _read_sent_changes(spark, out_dir), threshold
        )
        write_table(changes, f"{out_dir}/changes/run={len(watermarks)}", ["sync_day"])
        publish_record(
            spark, f"{out_dir}/sent/{last_day}.json", {"run": len(watermarks)}
        )
    return _read_sent_changes(spark, out_dir)


def _changes(scores: DataFrame, sent_changes: DataFrame, threshold: float) -> DataFrame:
    """Derive change records by comparing each prospect's latest daily score with the previous one.

    Scores are deduplicated first, so the window processes one row per prospect per day.
    """
    columns = ["sync_day", "prospect_id", "score_id", "score"]
    daily_scores = get_latest_per_key(
        scores.select(*columns, "received_at"), columns[:2], RECENCY_ORDER
    )
    last_sent = get_latest_per_key(
        sent_changes.select(*columns), ["prospect_id"], ["sync_day"]
    )
    score = col("score")
    previous_score = col("previous_score")
    hot_score = when(is_high_priority(score, threshold), score)
    operation = when(previous_score.isNull(), "insert").when(
        hot_score.isNull(), "delete"
    )
    prospect_window = Window.partitionBy("prospect_id").orderBy("sync_day")
    return (
        daily_scores.unionByName(last_sent, allowMissingColumns=True)
        .withColumn("previous_score", lag(hot_score).over(prospect_window))
        .filter(col("received_at").isNotNull() & ~hot_score.eqNullSafe(previous_score))
        .withColumn("operation", operation.otherwise("update"))
        .select(*_CHANGE_COLUMN_TYPES)
        .hint("rebalance", "sync_day")
    )


def _read_sent_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    n_runs = len(list_names(spark, f"{out_dir}/sent"))
    run_dirs = [f"{out_dir}/changes/run={run_id}" for run_id in range(n_runs)]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHANGE_COLUMN_TYPES.items()
    )
    return read_folders(spark, schema, run_dirs, root=f"{out_dir}/changes").select(
        *_CHANGE_COLUMN_TYPES
    )
