"""Per-lead feature contributions derived from random forest decision paths."""

import json
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    element_at,
    from_json,
    get,
    lit,
    transform,
    zip_with,
)

from leadlight.models.features import DEFAULT_FEATURES, FeatureSpec, get_feature_slots
from leadlight.models.scoring import load_model, save_model
from leadlight.models.training import fit_model
from leadlight.operators.rows import deduplicate
from leadlight.parallel import ensure_parallelism
from leadlight.schema import NUMERIC_FEATURES
from leadlight.sources.storage import exists, list_names, new_temp_path
from leadlight.sources.tables import read_table, write_table

SOURCE_COLUMNS = (*NUMERIC_FEATURES, *DEFAULT_FEATURES.categorical)


def explain_lead_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_labels: int | None = None,
) -> DataFrame:
    """Compute each feature's contribution to the score of every message in the feed.

    Uses the model that `batch_score_leads` saved in `out_dir`, or trains the same model if none
    exists. The result is written to the `explanations` table.
    """
    out_dir = out_dir or new_temp_path(spark, "explanations")
    if not exists(spark, model_path := f"{out_dir}/model"):
        leads = read_table(spark, data_dir, "leads")
        spec = FeatureSpec(top_labels=top_labels)
        save_model(spark, fit_model(leads, spec=spec), model_path)
    feed = ensure_parallelism(read_table(spark, data_dir, "lead_feed"), "message_id")
    messages = deduplicate(feed, "message_id", *SOURCE_COLUMNS)
    return write_table(
        compute_feature_contributions(messages, model_path, "message_id"),
        f"{out_dir}/explanations",
    )


def compute_feature_contributions(
    leads: DataFrame, model_path: str, id_column: str
) -> DataFrame:
    """Decompose each lead's `probability` into a `baseline` and `contributions` per source column.

    Each split on the decision path attributes the parent-to-child change in contact rate to its
    feature. Each leaf has a unique path, so contributions are precomputed per leaf and looked up.
    `contributions` follows the order of `SOURCE_COLUMNS`.
    """
    model = load_model(model_path)
    baseline, leaf_contributions = _compute_leaf_contributions(
        leads.sparkSession, model, model_path
    )
    model.stages[-1].setLeafCol("leaves")
    leaf_lookup = from_json(
        lit(json.dumps(leaf_contributions)), "array<array<array<double>>>"
    )
    tree_contributions = zip_with(
        leaf_lookup, vector_to_array("leaves").cast("array<int>"), get
    )
    contributions = aggregate(
        tree_contributions,
        lit([0.0] * len(SOURCE_COLUMNS)).cast("array<double>"),
        lambda acc, x: zip_with(acc, x, lambda left, right: left + right),
    )
    magnitudes = transform("contributions", F.abs)
    top_position = array_position(magnitudes, array_max(magnitudes)).cast("int")
    explanations = model.transform(leads).select(
        id_column,
        vector_to_array("probability")[1].alias("probability"),
        lit(baseline).alias("baseline"),
        contributions.alias("contributions"),
    )
    return explanations.withColumn(
        "top_feature", element_at(lit(list(SOURCE_COLUMNS)), top_position)
    )


def _compute_leaf_contributions(
    spark: SparkSession, model: PipelineModel, model_path: str
) -> tuple[float, list]:
    """Return the mean root positive rate and each tree's leaf contributions, left to right."""
    forest_stage = list_names(spark, f"{model_path}/stages")[-1]
    node_table = spark.read.parquet(f"{model_path}/stages/{forest_stage}/data")
    node_rows = node_table.select("treeID", "nodeData.*").collect()
    used_slots = {node.split.featureIndex for node in node_rows}
    slots = (
        get_feature_slots(spark, model).filter(col("slot").isin(used_slots)).collect()
    )
    column_index_by_slot = {
        row.slot: SOURCE_COLUMNS.index(row.feature) for row in slots
    }
    trees: list[dict[int, Row]] = [{} for _ in range(model.stages[-1].getNumTrees)]
    for node in node_rows:
        trees[node.treeID][node.id] = node

    def iter_leaf_contributions(
        nodes: Mapping[int, Row], node: Row, contributions: np.ndarray
    ) -> Iterator[list[float]]:
        if node.leftChild < 0:
            yield contributions.tolist()
            return
        for child in (nodes[node.leftChild], nodes[node.rightChild]):
            child_contributions = contributions.copy()
            child_contributions[column_index_by_slot[node.split.featureIndex]] += (
                _positive_rate(child) - _positive_rate(node)
            ) / len(trees)
            yield from iter_leaf_contributions(nodes, child, child_contributions)

    leaf_contributions = [
        list(iter_leaf_contributions(nodes, nodes[0], np.zeros(len(SOURCE_COLUMNS))))
        for nodes in trees
    ]
    return (
        sum(_positive_rate(nodes[0]) for nodes in trees) / len(trees),
        leaf_contributions,
    )


def _positive_rate(node: Row) -> float:
    return node.impurityStats[1] / (sum(node.impurityStats) or 1)
