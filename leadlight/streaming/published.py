"""Scored lead tables that downstream consumers can read while the stream is writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlight.functions.scores import (
    has_score,
    is_high_priority,
    is_live,
    prediction,
    probability_pair,
)
from leadlight.operators.score_log import get_latest_scores
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.schema import LABEL
from leadlight.sources.incremental import DailyLog, KeyedTable
from leadlight.sources.storage import exists, list_names, new_temp_path
from leadlight.sources.tables import read_folders
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_batches,
    run_update_batches,
    stream_table,
)
from leadlight.streaming.scoring import SCORED_LEADS_TABLE

_SCORED_LEAD_SCHEMA = (
    "score_id bigint, prospect_id string, contacted bigint, prediction double, "
    "probability array<double>"
)
_HOT_LEAD_SCHEMA = (
    "prospect_id string, score_id bigint, model_version string, score double, "
    "received_at timestamp_ntz"
)


def publish_scored_leads(
    score_log: DataFrame,
    out_dir: str,
    pace: TriggerConfig,
    table_name: str = SCORED_LEADS_TABLE,
) -> None:
    """Deduplicate a stream's valid live scores and publish them to `<out_dir>/<table_name>`."""
    table = DailyLog(
        score_log.sparkSession,
        f"{out_dir}/{table_name}",
        _SCORED_LEAD_SCHEMA,
        "received_at",
    )
    scores = score_log.filter(is_live() & has_score()).select(
        "score_id",
        "prospect_id",
        LABEL,
        prediction(col("score")).alias("prediction"),
        probability_pair(col("score")).alias("probability"),
        "received_at",
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(table.unseen(batch, "score_id", batch_id), batch_id)

    run_batches(scores, publish_batch, out_dir, pace)


def query_scored_leads(
    spark: SparkSession,
    out_dir: str,
    table_name: str = SCORED_LEADS_TABLE,
    sql: str | None = None,
) -> DataFrame:
    """Run `sql` (default: `SELECT *`) against the current contents of a stream's output table.

    Works from any session that can read `out_dir`, whether or not the stream is still running.
    Upsert tables, such as `hot_leads` or `features`, have their changes merged on read.
    """
    path = f"{out_dir}/{table_name}"
    if keyed_table := KeyedTable.open(spark, path):
        df = keyed_table.read()
    elif list_names(spark, path):
        df = spark.read.parquet(path).drop("day", "batch_id")
    elif exists(spark, f"{out_dir}/checkpoint"):
        df = read_folders(spark, _SCORED_LEAD_SCHEMA, [])
    else:
        raise FileNotFoundError(f"no stream writes to {out_dir}")
    df.createOrReplaceTempView(table_name)
    return spark.sql(sql or f"SELECT * FROM `{table_name}`")


def monitor_scored_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish the stream's scored leads as a named table, and query it from a second session."""
    out_dir = out_dir or new_temp_path(spark, "published")
    publish_scored_leads(
        stream_table(spark, data_dir, "score_log", pace), out_dir, pace
    )
    return query_scored_leads(spark.newSession(), out_dir)


def get_hot_leads_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the agent-facing table of prospects whose latest live score is high priority."""
    return KeyedTable(spark, f"{out_dir}/hot_leads", _HOT_LEAD_SCHEMA, ["prospect_id"])


def stream_hot_leads_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
) -> DataFrame:
    """Maintain the hot leads table by upserting and deleting prospects as their scores change.

    The state store holds every prospect's latest score, including low scores, so a late-arriving
    older score cannot overwrite a newer one or reinsert a deleted prospect.
    """
    out_dir = out_dir or new_temp_path(spark, "hot_leads")
    table = get_hot_leads_table(spark, out_dir)
    is_hot = is_high_priority(col("score"), threshold)

    def apply_changes(updates: DataFrame, batch_id: int) -> None:
        table.apply(
            batch_id, upserts=updates.filter(is_hot), deletes=updates.filter(~is_hot)
        )

    latest_scores = get_latest_scores(
        stream_table(spark, data_dir, "score_log", pace), "model_version"
    )
    run_update_batches(latest_scores, apply_changes, out_dir, pace)
    return table.read()
