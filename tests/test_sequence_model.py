"""Tests for the recurrent model: gradients, history segmentation and learning from event order."""

import random

import numpy as np
import pytest

from leadlight.models import recurrence, sequence
from leadlight.models.sequence import (
    SequenceModel,
    TrainingConfig,
    build_action_segments,
)
from leadlight.plans.training.batch_scores import sequence_model_scores
from leadlight.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    append_to_tables,
    create_df,
    read_json_records,
    pairwise_auc,
    run_sql,
)

EVENT_SCHEMA = (
    "prospect_id string, event_time timestamp_ntz, event_id bigint, activity string"
)
IDENTITY_TRANSFORM = np.repeat([1.0, 0.0], recurrence.STATE)


def compute_prospect_scores(
    spark, histories: dict[str, list[str]], segment_length: int
) -> dict[str, float]:
    events = [
        (prospect_id, at(seconds=position), position, action)
        for prospect_id, actions in histories.items()
        for position, action in enumerate(actions)
    ]
    segments_df = build_action_segments(
        create_df(spark, EVENT_SCHEMA, events), segment_length
    )
    scored_df = SequenceModel(recurrence.init_weights(1024, seed=1)).score(segments_df)
    return dict(scored_df.select("prospect_id", "probability").collect())


def test_segment_gradients_sum_to_full_history_gradient():
    weights = 3 * recurrence.init_weights(n_tokens=4, seed=1)
    history = np.random.default_rng(1).integers(4, size=24)

    def compute_loss(perturbed_weights):
        summary = recurrence.summarise_segments(perturbed_weights, [history])
        return -np.log(recurrence.predict(perturbed_weights, summary)[0])

    prefixes = np.vstack(
        [
            IDENTITY_TRANSFORM,
            recurrence.summarise_segments(weights, [history[:12], history[:16]]),
        ]
    )
    suffixes = np.vstack(
        [
            recurrence.summarise_segments(weights, [history[12:], history[16:]]),
            IDENTITY_TRANSFORM,
        ]
    )
    fractions = np.array([3, 1, 2]) / 6
    analytic = recurrence.compute_gradient(
        weights, np.split(history, [12, 16]), prefixes, suffixes, 1, fractions
    )
    numeric = [
        (compute_loss(weights + h) - compute_loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(analytic, numeric, atol=1e-7)


def test_scores_depend_on_event_order_but_not_segment_length(spark):
    histories = {"a first": ["a"] * 48 + ["b"] * 48, "b first": ["b"] * 48 + ["a"] * 48}
    unsegmented_scores = compute_prospect_scores(spark, histories, 96)
    assert abs(unsegmented_scores["a first"] - unsegmented_scores["b first"]) > 1e-3
    for length in (48, 1):
        assert compute_prospect_scores(spark, histories, length) == pytest.approx(
            unsegmented_scores
        )


def test_large_action_vocabulary_produces_distinct_scores(spark):
    scores = compute_prospect_scores(
        spark, {f"p{i}": [f"action {i}"] for i in range(400)}, 48
    )
    assert len(set(scores.values())) == 400


def test_segmentation_preserves_all_events_in_order(spark, as_if_large):
    events = [
        ("p", at(minutes=i // 2), i, None if i == 3 else str(i))
        for i in reversed(range(10))
    ]
    assert_same_rows(
        build_action_segments(create_df(spark, EVENT_SCHEMA, events), length=4),
        [
            ("p", 0, [*"012", None], 0.4),
            ("p", 1, [*"4567"], 0.4),
            ("p", 2, [*"89"], 0.2),
        ],
    )


@pytest.mark.parametrize("distance", [1, 60])
def test_model_learns_order_dependent_labels(spark, tmp_path, monkeypatch, distance):
    monkeypatch.setattr(sequence, "FAN_IN", 2)
    rng = random.Random(1)
    leads, events = [], []
    for record_id in range(1500):
        actions = rng.choices(["searched", "viewed"], k=distance + 4)
        first_index = rng.randrange(4)
        actions[first_index], actions[first_index + distance] = rng.sample(
            ["saved", "toured"], 2
        )
        contacted = int(actions.index("saved") < actions.index("toured"))
        leads.append(
            {
                "record_id": record_id,
                "prospect_id": f"p{record_id}",
                "contacted": contacted,
            }
        )
        events += [
            {
                "event_id": 100 * record_id + i,
                "prospect_id": f"p{record_id}",
                "activity": action,
                "event_time": at(minutes=i),
            }
            for i, action in enumerate(actions)
        ]
    data_dir = append_to_tables(tmp_path / "data", leads=leads, site_activity=events)
    options = {"training": TrainingConfig(replicas=4), "segment_length": 24}
    scored_df = sequence_model_scores(spark, data_dir, str(tmp_path), **options)
    holdout_df = scored_df.filter("side = 'holdout'").select("probability", "contacted")
    assert pairwise_auc(holdout_df.collect()) > 0.95

    reloaded_model = SequenceModel.load(spark, str(tmp_path / "model.json"))
    rescored_df = reloaded_model.score(
        build_action_segments(read_table(spark, data_dir, "site_activity"))
    )
    assert_same_rows(rescored_df, scored_df.select(*rescored_df.columns))


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_tracked_prospect_is_scored_on_all_its_events(
    spark, request, warehouse, tmp_path
):
    data_dir = request.getfixturevalue(warehouse)
    rows = sequence_model_scores(spark, data_dir, str(tmp_path)).collect()
    event_counts = run_sql(
        data_dir,
        """
        SELECT prospect_id, count(DISTINCT event_id) FROM site_activity
        WHERE prospect_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
        """,
    )
    assert_same_rows(
        (row[:2] for row in rows), (row.values() for row in event_counts.to_pylist())
    )
    assert all(0 < row.probability < 1 for row in rows)

    metrics, _ = read_json_records(tmp_path)
    holdout_pairs = [
        (row.probability, row.contacted) for row in rows if row.side == "holdout"
    ]
    assert metrics["auc"] == pytest.approx(pairwise_auc(holdout_pairs))
    if warehouse == "sample_dir":
        assert metrics["auc"] > 0.75
