"""Feature importances and tree statistics for the fitted random forest."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from leadlight.models.features import FeatureSpec, get_feature_slots, get_vector_size
from leadlight.models.training import fit_model
from leadlight.operators.rows import from_records
from leadlight.sources.tables import read_table


def get_slot_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a tree model's impurity-based importance per vector slot, with per-feature totals."""
    importances = model.stages[-1].featureImportances.toArray()
    # Both broadcasts are small: there are few features, and few slots that any tree splits on.
    records = [
        {"slot": int(slot), "importance": importances[slot]}
        for slot in importances.nonzero()[0]
    ]
    used_slots = broadcast(from_records(spark, records, "slot int, importance double"))
    slots = (
        get_feature_slots(spark, model)
        .join(used_slots, "slot", "left")
        .fillna({"importance": 0.0})
    )
    totals = slots.groupBy("feature").agg(F.sum("importance").alias("feature_total"))
    return slots.drop("slot").join(broadcast(totals), "feature")


def feature_importance(
    spark: SparkSession, data_dir: str, *, top_labels: int | None = None
) -> DataFrame:
    """Report the random forest's importance for each feature and category value."""
    return get_slot_importances(spark, _fit_forest(spark, data_dir, top_labels))


def forest_summary(
    spark: SparkSession, data_dir: str, *, top_labels: int | None = None
) -> DataFrame:
    """Report the depth, node count and most important vector slot of each tree in the forest."""
    model = _fit_forest(spark, data_dir, top_labels)
    records = []
    vector_size = get_vector_size(model)
    for index, tree in enumerate(model.stages[-1].trees):
        importances = tree.featureImportances.toArray()
        stats = {
            "tree": index,
            "depth": tree.depth,
            "n_nodes": tree.numNodes,
            "width": vector_size,
        }
        records.append(
            stats | {"slot": int(importances.argmax()) if importances.any() else None}
        )
    trees = from_records(
        spark, records, "tree int, depth int, n_nodes int, width int, slot int"
    )
    slot_names = get_feature_slots(spark, model).toDF(
        "main_feature", "main_label", "slot"
    )
    return trees.join(slot_names, "slot", "left").drop("slot")


def _fit_forest(
    spark: SparkSession, data_dir: str, top_labels: int | None
) -> PipelineModel:
    return fit_model(
        read_table(spark, data_dir, "leads"), spec=FeatureSpec(top_labels=top_labels)
    )
