"""Derive shallow random forests by truncating deeper ones instead of retraining.

A forest is trained level by level, with one pass over the data per level. Forests that differ only
in depth make the same random draws on shared levels, so the deeper one contains the shallower one.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from leadlight.sources.storage import working_folder

Node = Mapping[str, Any]

# Params that may differ between two forests with identical upper levels.
_DEPTH_PARAMS = ("maxDepth", "cacheNodeIds")
# One 8-byte count for each of the two classes.
_BYTES_PER_BIN = 16
_LEAF_NODE_FIELDS = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


def find_deepest_compatible_learner(
    learner: Pipeline, candidates: Sequence[Pipeline], n_features: int
) -> Pipeline:
    """Return the deepest candidate whose forest can be truncated to `learner`'s, else `learner`.

    All learners must be fitted on the same feature vectors of size `n_features`.
    """
    forest = _get_forest_classifier(learner)
    if not forest or not _levels_fit_in_single_pass(forest, n_features):
        return learner
    compatible = (
        other
        for other in candidates
        if _get_non_depth_params(other) == _get_non_depth_params(learner)
    )
    return max(
        [learner, *compatible],
        key=lambda other: _get_forest_classifier(other).getMaxDepth(),
    )


def truncate_forest(
    spark: SparkSession, source_model: PipelineModel, learner: Pipeline
) -> PipelineModel:
    """Truncate `source_model` to the model that `learner` would have fitted.

    `source_model` must be fitted by the pipeline that `find_deepest_compatible_learner` returns.
    Spark can only build a forest from explicit nodes by loading it, hence the temporary directory.
    """
    (source_forest,), target_forest = source_model.stages, _get_forest_classifier(
        learner
    )
    params = {
        source_forest.getParam(name): target_forest.getOrDefault(name)
        for name in _DEPTH_PARAMS
    }
    with working_folder(spark, "treetops") as temp_dir:
        source_forest.copy(params).save(path := f"{temp_dir}/forest")
        saved_nodes = spark.read.parquet(f"{path}/data").toArrow()
        trees: list[dict[int, Node]] = [{} for _ in range(source_forest.getNumTrees)]
        for row in saved_nodes.to_pylist():
            trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
        truncated_nodes = [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, tree in enumerate(trees)
            for node in _truncate_subtree(tree, tree[0], target_forest.getMaxDepth())
        ]
        nodes_df = spark.createDataFrame(
            pa.Table.from_pylist(truncated_nodes, saved_nodes.schema)
        )
        nodes_df.coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
        return PipelineModel([RandomForestClassificationModel.load(path)])


def _truncate_subtree(
    tree: Mapping[int, Node], node: Node, depth: int, first_id: int = 0
) -> list[Node]:
    """Return `node` and up to `depth` levels of descendants in preorder, numbered from `first_id`.

    As in any fitted tree, sibling leaves that predict the same class are merged into their parent.
    """
    leaf = {**node, **_LEAF_NODE_FIELDS, "id": first_id}
    if depth == 0 and first_id > 0 and node["impurity"] < 0:
        # Negative impurity marks a failed split search, which the shallow tree would not have run.
        p_negative, p_positive = (
            count / sum(node["impurityStats"]) for count in node["impurityStats"]
        )
        leaf["impurity"] = 1 - p_negative * p_negative - p_positive * p_positive
    if depth == 0 or node["leftChild"] < 0:
        return [leaf]
    left = _truncate_subtree(tree, tree[node["leftChild"]], depth - 1, first_id + 1)
    right = _truncate_subtree(
        tree, tree[node["rightChild"]], depth - 1, first_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [leaf]
    ids = {"id": first_id, "leftChild": left[0]["id"], "rightChild": right[0]["id"]}
    return [{**node, **ids}, *left, *right]


def _get_forest_classifier(learner: Pipeline) -> RandomForestClassifier | None:
    match learner.getStages():
        case [RandomForestClassifier() as forest] if forest.getImpurity() == "gini":
            return forest
    return None


def _get_non_depth_params(learner: Pipeline) -> dict[str, Any]:
    forest = _get_forest_classifier(learner)
    params = forest.extractParamMap() if forest else {}
    return {
        param.name: value
        for param, value in params.items()
        if param.name not in _DEPTH_PARAMS
    }


def _levels_fit_in_single_pass(forest: RandomForestClassifier, n_features: int) -> bool:
    """Return whether every level is guaranteed to train in one pass within `maxMemoryInMB`.

    Otherwise some trees advance ahead of others, and the random draws depend on the maximum depth.
    """
    n_trees = forest.getNumTrees()
    uses_sqrt_subset = n_trees > 1 and forest.getFeatureSubsetStrategy() == "auto"
    n_bins = (
        math.ceil(math.sqrt(n_features)) if uses_sqrt_subset else n_features
    ) * forest.getMaxBins()
    n_nodes = n_trees * 2 ** (forest.getMaxDepth() - 1)
    return n_nodes * n_bins * _BYTES_PER_BIN < forest.getMaxMemoryInMB() * 2**20
