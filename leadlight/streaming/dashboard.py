"""A dashboard that queries the scoring stream's temporary view while the stream is running."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, lit

from leadlight.functions.times import truncate_to_day, truncate_to_week
from leadlight.models.scoring import load_model, score
from leadlight.operators.rows import from_records
from leadlight.policy import CONTACT_THRESHOLD, HIGH_PRIORITY_THRESHOLD
from leadlight.sources.incremental import DailyLog
from leadlight.sources.storage import load_or_compute, new_temp_path
from leadlight.sources.tables import read_table
from leadlight.streaming import runner
from leadlight.streaming.scoring import ensure_saved_forest

_LOW_LATENCY_TRIGGER = runner.TriggerConfig(
    files_per_batch=1000, interval="100 milliseconds"
)
_SCORE_SCHEMA = (
    "message_id bigint, prospect_id string, contacted bigint, probability double"
)
_METRICS_SQL = """
    SELECT count(*) AS n_messages,
           count(DISTINCT prospect_id) AS n_prospects,
           count_if(contacted IN (0, 1)) AS n_labelled,
           count_if(probability > :high) AS n_high,
           avg(int(int(probability > :contact) = contacted)) FILTER (WHERE contacted IN (0, 1))
               AS accuracy
    FROM IDENTIFIER(:view)
"""


def stream_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    view: str = "live_scores",
    threshold: float = HIGH_PRIORITY_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Replay the feed into a running stream one week at a time, querying metrics after each week.

    `view` names both the streaming query and the temporary view of its scores. Weekly metrics are
    cumulative and are persisted under `answers`, so a rerun resumes from the next week.
    """
    out_dir = out_dir or new_temp_path(spark, "dashboard")
    model = load_model(ensure_saved_forest(spark, data_dir, out_dir, top_labels))
    feed = read_table(spark, data_dir, "lead_feed")
    landing_dir = f"{out_dir}/inbox"
    score_table = DailyLog(spark, f"{out_dir}/scores", _SCORE_SCHEMA, "arrived_at")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        score_table.append(
            score(model, score_table.unseen(batch, "message_id", batch_id)), batch_id
        )
        score_table.read().createOrReplaceTempView(view)

    def get_weekly_metrics(week: date) -> dict[str, Any]:
        def ingest_and_query() -> dict[str, Any]:
            is_in_week = truncate_to_day("arrived_at").between(
                week, date_add(lit(week), 6)
            )
            feed.filter(is_in_week).write.mode("append").parquet(
                f"{landing_dir}/{week}"
            )
            query.processAllAvailable()
            sql_args = {"view": view, "high": threshold, "contact": CONTACT_THRESHOLD}
            return spark.sql(_METRICS_SQL, args=sql_args).first().asDict() | {
                "week_start": week
            }

        return load_or_compute(
            spark, f"{out_dir}/answers/{week}.json", ingest_and_query
        )

    weeks = sorted(
        week
        for (week,) in feed.select(truncate_to_week("arrived_at")).distinct().collect()
    )
    score_table.read().createOrReplaceTempView(view)
    input_stream = runner.stream_files(
        spark, f"{landing_dir}/*", feed.schema, _LOW_LATENCY_TRIGGER
    )
    writer = input_stream.writeStream.queryName(view).foreachBatch(score_batch)
    query = runner.start(writer, f"{out_dir}/checkpoint", _LOW_LATENCY_TRIGGER)
    try:
        weekly_metrics = [get_weekly_metrics(week) for week in weeks]
    finally:
        runner.stop_by_name(spark, view)
    count_fields = ", ".join(
        f"n_{name} bigint" for name in ("messages", "prospects", "labelled", "high")
    )
    return from_records(
        spark, weekly_metrics, f"week_start date, {count_fields}, accuracy double"
    )
