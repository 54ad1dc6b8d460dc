"""A recurrent model over each prospect's sequence of site actions, with distributed training.

Each history is split into bounded-length segments, so no prospect has to fit in one row or task.
Segment summaries (see `recurrence`) are composed in an ordered tree reduction, which yields exactly
the final state of the full history, so segment length does not affect scores.

Training is data-parallel (local SGD): in each epoch every replica runs mini-batch steps over its
own segments, starting from the shared weights, and Spark averages the results. Each segment is
trained in the context of its full history, using summaries recomputed before each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leadlight.functions.draws import draw
from leadlight.models import recurrence
from leadlight.models.recurrence import STATE, TOKENS_PER_ACTION
from leadlight.operators.running import with_row_number
from leadlight.policy import SEED
from leadlight.schema import LABEL
from leadlight.sources.storage import cached, read_record, write_record

# Pickle `recurrence` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(recurrence)

SEGMENT_LENGTH = 256
# Maximum number of summaries composed per row at each level of the tree reduction.
FAN_IN = 32
_SEGMENTS_PER_BATCH = 256
_SEGMENT_KEYS = ["prospect_id", "segment"]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `replicas` sets the parallelism; None means one replica per core.

    Actions, including null and unseen ones, are embedded by feature hashing: each maps to four of
    the embedding table's `n_tokens` rows, so the model needs no vocabulary to distinguish them.
    """

    epochs: int = 6
    rate: float = 0.02
    batch_size: int = 16
    replicas: int | None = None
    n_tokens: int = 1024
    seed: int = SEED


def build_action_segments(events: DataFrame, length: int = SEGMENT_LENGTH) -> DataFrame:
    """Split each prospect's time-ordered events into `actions` arrays of at most `length` items.

    `share` is the fraction of the prospect's events that fall in the segment.
    """
    ordered = with_row_number(
        events.select("prospect_id", "event_time", "event_id", "activity"),
        ["prospect_id"],
        ["event_time", "event_id"],
    )
    segment = expr(f"(place - 1) div {length}").alias("segment")
    return ordered.groupBy("prospect_id", segment).agg(
        sort_array(collect_list(struct("place", "activity")))["activity"].alias(
            "actions"
        ),
        (count("*") / F.max("group_size")).alias("share"),
    )


@dataclass(frozen=True)
class SequenceModel:
    """A recurrent network defined by its weight vector."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, segments: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> "SequenceModel":
        """Train on `build_action_segments` output with each prospect's label attached."""
        model = cls(recurrence.init_weights(training.n_tokens, training.seed))
        replicas = (
            training.replicas or segments.sparkSession.sparkContext.defaultParallelism
        )
        depth = _composition_depth(segments)
        is_full_history = col("share") == 1
        with cached(model._tokenised(segments)) as examples:
            for epoch in range(training.epochs):
                with_context = examples.where(is_full_history).withColumns(
                    _empty_context()
                )
                if depth:
                    multi_segment = examples.where(~is_full_history)
                    context = _get_segment_context(
                        model._summaries(multi_segment), depth
                    )
                    with_context = with_context.unionByName(
                        multi_segment.join(context, _SEGMENT_KEYS)
                    )
                shuffle_key = draw(
                    "sequence order", *_SEGMENT_KEYS, seed=training.seed + epoch
                )
                shuffled = with_context.withColumn("turn", shuffle_key).repartition(
                    replicas, "turn"
                )
                learning_rate = training.rate * (1 - epoch / training.epochs)
                model = model._trained(
                    shuffled.sortWithinPartitions("turn"), learning_rate, training
                )
        return model

    def score(self, segments: DataFrame) -> DataFrame:
        """Return `n_events` and contact `probability` per prospect from `build_action_segments` output."""
        weights = self.weights

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                histories = np.stack(batch.pop("summary"))
                yield batch.assign(probability=recurrence.predict(weights, histories))

        summaries = self._summaries(self._tokenised(segments))
        for _ in range(_composition_depth(segments)):
            summaries = _merge_segments(summaries)
        return summaries.select("prospect_id", "n_events", "summary").mapInPandas(
            predict, "prospect_id string, n_events bigint, probability double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        write_record(spark, path, {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceModel":
        """Read a model written by `save`."""
        return cls(np.array(read_record(spark, path)["weights"]))

    def _tokenised(self, segments: DataFrame) -> DataFrame:
        n_tokens = lit(recurrence.count_tokens(self.weights))

        def tokenise_action(action: Column) -> Column:
            hashes = (xxhash64(action, lit(i)) for i in range(TOKENS_PER_ACTION))
            return array(*(pmod(hashed, n_tokens).cast("int") for hashed in hashes))

        tokens = flatten(transform("actions", tokenise_action))
        return segments.withColumn("tokens", tokens).drop("actions")

    def _summaries(self, tokenised: DataFrame) -> DataFrame:
        weights = self.weights

        @pandas_udf("array<double>")
        def summarise(tokens: pd.Series) -> pd.Series:
            batches = np.array_split(
                tokens.to_numpy(), 1 + len(tokens) // _SEGMENTS_PER_BATCH
            )
            return pd.Series(
                [
                    row
                    for batch in batches
                    for row in recurrence.summarise_segments(weights, batch)
                ]
            )

        n_events = expr(f"size(tokens) div {TOKENS_PER_ACTION}").alias("n_events")
        return tokenised.select(
            *_SEGMENT_KEYS, n_events, summarise("tokens").alias("summary")
        )

    def _trained(
        self, examples: DataFrame, learning_rate: float, training: TrainingConfig
    ) -> "SequenceModel":
        """Return the model after one epoch, training one replica per partition of `examples`."""
        weights = self.weights
        batch_size = training.batch_size

        def train_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            optimiser = recurrence.Adam(weights, learning_rate)
            n_prospects = 0.0
            for batch in batches:
                columns = [batch["tokens"].to_numpy()]
                columns += [
                    np.stack(batch[name])
                    for name in ("before", "after", LABEL, "share")
                ]
                for start in range(0, len(batch), batch_size):
                    mini_batch = (
                        column[start : start + batch_size] for column in columns
                    )
                    optimiser.step(
                        recurrence.compute_gradient(optimiser.weights, *mini_batch)
                    )
                n_prospects += batch["share"].sum()
            deltas = optimiser.weights - weights
            indices = np.flatnonzero(deltas)
            yield pd.DataFrame(
                {"slot": indices, "move": deltas[indices], "prospects": n_prospects}
            )

        mean_deltas = (
            examples.mapInPandas(
                train_partition, "slot bigint, move double, prospects double"
            )
            .groupBy("slot")
            .agg(F.sum(col("move") * col("prospects")) / F.sum("prospects"))
        )
        # The driver collects at most one row per model weight, regardless of the number of tasks.
        updated_weights = weights.copy()
        for index, delta in mean_deltas.collect():
            updated_weights[index] += delta
        return SequenceModel(updated_weights)


def _composition_depth(segments: DataFrame) -> int:
    """Return the number of merge rounds needed to reduce the longest history to one summary."""
    max_segment = segments.agg(F.max("segment")).first()[0]
    depth = 0
    while max_segment:
        max_segment = max_segment // FAN_IN
        depth = depth + 1
    return depth


def _identity_summary() -> Column:
    return lit([1.0] * STATE + [0.0] * STATE)


def _empty_context() -> dict[str, Column]:
    return {"before": _identity_summary(), "after": _identity_summary()}


def _compose_summaries(summaries: Column) -> Column:
    """Compose an array of consecutive segment summaries into a single summary."""

    def compose(first: Column, second: Column) -> Column:
        def compose_element(value: Column, index: Column) -> Column:
            offset = when(index >= STATE, second[index]).otherwise(0.0)
            return value * second[index % STATE] + offset

        return transform(first, compose_element)

    return aggregate(summaries, _identity_summary().cast("array<double>"), compose)


def _merge_segments(summaries: DataFrame) -> DataFrame:
    """Merge every `FAN_IN` consecutive segments into a parent, keeping the children in `parts`."""
    children = sort_array(collect_list(struct("segment", "summary")))
    return (
        summaries.groupBy("prospect_id", expr(f"segment div {FAN_IN}").alias("longer"))
        .agg(children.alias("parts"), F.sum("n_events").alias("n_events"))
        .withColumnRenamed("longer", "segment")
        .withColumn("summary", _compose_summaries(col("parts.summary")))
    )


def _get_segment_context(summaries: DataFrame, depth: int) -> DataFrame:
    """Return summaries of the prospect's history `before` and `after` each segment."""
    parents = _merge_segments(summaries)
    if depth > 1:
        with_context = parents.join(
            _get_segment_context(parents, depth - 1), _SEGMENT_KEYS
        )
    else:
        with_context = parents.withColumns(_empty_context())
    siblings = col("parts.summary")
    position = col("pos")
    preceding = array_prepend(F.slice(siblings, 1, position), col("before"))
    following = array_append(F.slice(siblings, position + 2, FAN_IN), col("after"))
    return with_context.select("*", posexplode("parts.segment")).select(
        "prospect_id",
        col("col").alias("segment"),
        _compose_summaries(preceding).alias("before"),
        _compose_summaries(following).alias("after"),
    )
