"""Production model serving: consume leads from a topic and persist their scores.

The batch handlers accept any stream with `topic_offset`, `payload` and `arrived_at` columns, so a
Kafka source only needs its columns renamed to match.
"""

import math
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from leadlight.functions.draws import assign_canary_arm
from leadlight.functions.scores import priority
from leadlight.models.registry import ModelRegistry, Release, fit_missing_versions
from leadlight.models.scoring import score_with_models
from leadlight.operators.leads import filter_created_between, training_window
from leadlight.parallel import ensure_parallelism, run_parallel_steps
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.schema import LABEL, WORKING_COLUMNS, WORKING_SCHEMA, to_ddl
from leadlight.sources.incremental import DailyLog
from leadlight.sources.storage import (
    cached,
    load_or_compute,
    exists,
    new_temp_path,
    publish_record,
    write_record,
)
from leadlight.sources.tables import read_table
from leadlight.sources.topic import decode_messages
from leadlight.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_batches,
    stream_table,
)

_MESSAGE_SCHEMA = "topic_offset bigint, arrived_at timestamp_ntz"
_LEAD_SCHEMA = f"{_MESSAGE_SCHEMA}, {to_ddl(WORKING_SCHEMA)}"
_SCORE_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, prospect_id string, contacted bigint, model_version string, "
    "probability double, priority string"
)
_OFFSET_RANGE_TRIGGER = TriggerConfig(files_per_batch=1, interval=None)


class TopicScorer:
    """Scores topic messages with a registry's production model and its canary, if any.

    All scores are written to `history`, and high-priority scores also to `hot`. Messages that fail
    to decode go to `quarantine`. Per-batch counts are recorded under `batches`. The registry is
    checked before each batch, so a deployment or rollback takes effect without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        out_dir: str,
        threshold: float = HIGH_PRIORITY_THRESHOLD,
    ):
        self.spark = spark
        self.registry = registry
        self.out_dir = out_dir
        self._priority = priority(col("probability"), threshold)
        self.history = DailyLog(
            spark, f"{out_dir}/history", _SCORE_SCHEMA, "arrived_at"
        )
        self.hot = DailyLog(spark, f"{out_dir}/hot", _SCORE_SCHEMA, "arrived_at")
        self.quarantine = _get_quarantine_log(spark, out_dir)
        self._loaded: dict[str, PipelineModel] = {}

    def serve(self, messages_df: DataFrame, pace: TriggerConfig) -> None:
        """Run the stream from its checkpoint until it terminates."""
        if self.registry.production() is None:
            raise LookupError(f"no model is in production in {self.registry.path}")
        run_batches(messages_df, self.handle, self.out_dir, pace)

    def handle(self, messages_df: DataFrame, batch_id: int) -> None:
        """Decode, score and store one batch of messages."""
        # Pin the release so a replayed batch uses the same version even if production has changed.
        release_path = f"{self.out_dir}/batch_models/{batch_id:08d}.json"
        release = Release(
            **load_or_compute(self.spark, release_path, self.registry.rollout()._asdict)
        )
        scored_df = self._scored(_decode_batch(messages_df), release).withColumn(
            "priority", self._priority
        )
        is_high_priority = _is_ok() & (col("priority") == "high")
        with cached(
            scored_df.select(*self.history.columns, "status", "payload")
        ) as batch_df:
            counts = batch_df.agg(
                count("*").alias("n_rows"),
                count_if(~_is_ok()).alias("n_errors"),
                count_if(is_high_priority).alias("n_hot"),
            ).first()
            run_parallel_steps(
                self.spark,
                lambda: self.history.append(batch_df.filter(_is_ok()), batch_id),
                lambda: self.hot.append(batch_df.filter(is_high_priority), batch_id),
                lambda: self.quarantine.append(batch_df.filter(~_is_ok()), batch_id),
            )
        metrics = {
            "batch_id": batch_id,
            "model_version": release.version,
            **counts.asDict(),
        }
        write_record(self.spark, f"{self.out_dir}/batches/{batch_id:08d}.json", metrics)

    def _scored(self, leads_df: DataFrame, release: Release) -> DataFrame:
        """Add the `model_version` assigned to each lead's prospect and that model's `probability`."""
        versions_by_arm = {"champion": release.version}
        if release.canary_pct:
            versions_by_arm["challenger"] = release.canary
        self._loaded = {
            version: self._loaded.get(version) or self.registry.load(version)
            for version in versions_by_arm.values()
        }
        models = {
            arm: self._loaded[version] for arm, version in versions_by_arm.items()
        }
        assigned_arm = assign_canary_arm(lit(release.canary_pct))
        arm_result = coalesce(
            *(
                when(
                    assigned_arm == arm,
                    struct(lit(version).alias("by"), col(arm).alias("score")),
                )
                for arm, version in versions_by_arm.items()
            )
        )
        scored_df = score_with_models(models, leads_df)
        return scored_df.withColumns(
            {"model_version": arm_result["by"], "probability": arm_result["score"]}
        )


def stream_decode_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Decode the topic into the typed `leads` table and quarantine messages that violate the schema."""
    out_dir = out_dir or new_temp_path(spark, "decoded")
    leads_log = DailyLog(spark, f"{out_dir}/leads", _LEAD_SCHEMA, "arrived_at")
    quarantine_log = _get_quarantine_log(spark, out_dir)

    def decode_and_route(messages_df: DataFrame, batch_id: int) -> None:
        with cached(_decode_batch(messages_df)) as decoded_df:
            run_parallel_steps(
                spark,
                lambda: leads_log.append(decoded_df.filter(_is_ok()), batch_id),
                lambda: quarantine_log.append(decoded_df.filter(~_is_ok()), batch_id),
            )

    run_batches(
        stream_table(spark, data_dir, "topic_messages", pace),
        decode_and_route,
        out_dir,
        pace,
    )
    valid_df = leads_log.read().withColumn("status", lit("ok"))
    combined_df = valid_df.unionByName(quarantine_log.read(), allowMissingColumns=True)
    return combined_df.select("topic_offset", "status", *WORKING_COLUMNS)


def serve_topic_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    *,
    threshold: float = HIGH_PRIORITY_THRESHOLD,
    top_labels: int | None = None,
) -> DataFrame:
    """Score the topic, writing all scores to `history` and high-priority scores also to `hot`.

    The first run trains the model. Returns the outcome of each message and its row count in each
    of the two tables.
    """
    out_dir = out_dir or new_temp_path(spark, "serving")
    registry = ModelRegistry(spark, f"{out_dir}/models")
    if registry.production() is None:
        fit_missing_versions(
            registry, {"forest": read_table(spark, data_dir, "leads")}, top_labels
        )
        registry.promote("forest")
    scorer = TopicScorer(spark, registry, out_dir, threshold)
    scorer.serve(stream_table(spark, data_dir, "topic_messages", pace), pace)

    result_cols = ["prospect_id", LABEL, "probability", "priority"]
    n_rows = count("*")
    history_df = (
        scorer.history.read()
        .groupBy("topic_offset", *result_cols)
        .agg(n_rows.alias("n_history"))
    )
    hot_counts_df = scorer.hot.read().groupBy("topic_offset").agg(n_rows.alias("n_hot"))
    return (
        history_df.withColumn("status", lit("ok"))
        .unionByName(scorer.quarantine.read(), allowMissingColumns=True)
        .join(hot_counts_df, "topic_offset", "left")
        .fillna(0, ["n_history", "n_hot"])
        .select("topic_offset", "status", *result_cols, "n_history", "n_hot")
    )


def stream_model_swap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = _OFFSET_RANGE_TRIGGER,
    *,
    range_rows: int = 5_000_000,
    top_labels: int | None = None,
) -> DataFrame:
    """Replay the topic and deploy a retrained model halfway, without losing or rescoring messages.

    'old' is trained on all leads and 'new' on the last 30 days. The topic is read in place, in
    offset ranges of up to roughly `range_rows` messages. The stream reads one small manifest file
    per range, so `pace` limits ranges per batch. It resumes from its checkpoint after the swap.
    """
    out_dir = out_dir or new_temp_path(spark, "model_swap")
    leads_df = read_table(spark, data_dir, "leads")
    registry = ModelRegistry(spark, f"{out_dir}/models")
    recent_df = filter_created_between(leads_df, *training_window(leads_df))
    fit_missing_versions(registry, {"old": leads_df, "new": recent_df}, top_labels)

    topic_df = read_table(spark, data_dir, "topic_messages")
    ranges = load_or_compute(
        spark,
        f"{out_dir}/ranges.json",
        lambda: _compute_offset_ranges(topic_df, range_rows),
    )
    scorer = TopicScorer(spark, registry, out_dir)
    manifest_dir = f"{out_dir}/inbox"
    midpoint = len(ranges) // 2

    def score_offset_ranges(batch_df: DataFrame, batch_id: int) -> None:
        range_filters = (
            col("topic_offset").between(*offsets) for offsets in batch_df.collect()
        )
        scorer.handle(topic_df.filter(reduce(or_, range_filters)), batch_id)

    for version, range_ids in (
        ("old", range(midpoint)),
        ("new", range(midpoint, len(ranges))),
    ):
        if not registry.was_released(version):
            registry.promote(version)
        for range_id in range_ids:
            if not exists(
                spark, manifest_path := f"{manifest_dir}/{range_id:08d}.json"
            ):
                publish_record(spark, manifest_path, ranges[range_id])
        reader = spark.readStream.option(
            "maxFilesPerTrigger", pace.files_per_batch or len(ranges)
        )
        ranges_df = reader.json(manifest_dir, "first bigint, last bigint")
        run_batches(
            ranges_df,
            score_offset_ranges,
            out_dir,
            TriggerConfig(pace.files_per_batch, interval=None),
        )
    return scorer.history.read().select(
        "topic_offset", LABEL, col("model_version").alias("model_used"), "probability"
    )


def _compute_offset_ranges(
    topic_df: DataFrame, range_rows: int
) -> list[dict[str, int]]:
    """Split the topic into an even number of inclusive offset ranges with similar message counts."""
    n_ranges = 2 * max(1, math.ceil(topic_df.count() / range_rows / 2))
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = percentile_approx("topic_offset", quantiles, accuracy=100 * n_ranges)
    starts = [-(2**63), *(topic_df.agg(boundaries).first()[0] or [0]), 2**63]
    return [
        {"first": start, "last": next_start - 1}
        for start, next_start in pairwise(starts)
    ]


def _decode_batch(messages_df: DataFrame) -> DataFrame:
    """Decode a batch, keeping the raw `payload` only for rejected messages."""
    decoded_df = decode_messages(ensure_parallelism(messages_df, "topic_offset"))
    return decoded_df.withColumn("payload", when(~_is_ok(), col("payload")))


def _is_ok() -> Column:
    return col("status") == "ok"


def _get_quarantine_log(spark: SparkSession, out_dir: str) -> DailyLog:
    schema = f"{_MESSAGE_SCHEMA}, status string, payload string"
    return DailyLog(spark, f"{out_dir}/quarantine", schema, "arrived_at")
