"""A one-hot encoding stage whose vocabulary is a table, for more labels than a model can carry."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    broadcast,
    col,
    concat_ws,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from leadlight.operators.encoding import index_labels
from leadlight.operators.joins import can_broadcast
from leadlight.sources.storage import checkpointed

TERMS, ONE_HOT_BLOCKS = "_terms", "one_hot_blocks"


class LabelTable(Transformer, MLReadable, MLWritable):
    """Turns `TERMS`, one `feature=label` per feature, into the vector `ONE_HOT_BLOCKS` by joins.

    `slots` has a row for each `feature`, `label` and `slot`, and is saved with the stage.
    """

    features = Param(
        Params._dummy(), "features", "the features, in the order of their terms"
    )
    small = Param(
        Params._dummy(), "small", "the features whose labels measured fit to broadcast"
    )
    width = Param(Params._dummy(), "width", "the number of slots")
    slots: DataFrame

    @classmethod
    def of(cls, labels: DataFrame, features: Sequence[str]) -> "LabelTable":
        """Give a slot to each of the labels that `learn_labels` found, feature by feature."""
        indexed = checkpointed(index_labels(labels))
        sizes = dict(indexed.groupBy("feature").count().collect())
        block = array_position(lit(list(features)), col("feature"))
        earlier = (
            when(block > n, sizes.get(name, 0)) for n, name in enumerate(features, 1)
        )
        slot = col("label_index") + sum(size.otherwise(0) for size in earlier)
        stage = cls()
        stage.slots = indexed.select("feature", "label", slot.alias("slot"))
        small = [name for name in features if can_broadcast(stage._terms_of(name))]
        return stage._set(
            features=list(features), small=small, width=sum(sizes.values())
        )

    def write(self) -> DefaultParamsWriter:
        return _LabelTableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _LabelTableReader(cls)

    def _transform(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_hot", array().cast("array<int>"))
        for place, feature in enumerate(self.getOrDefault(self.features)):
            terms = self._terms_of(feature)
            terms = (
                broadcast(terms) if feature in self.getOrDefault(self.small) else terms
            )
            rows = (
                rows.join(terms, col(TERMS)[place] == col("_term"), "left")
                .withColumn("_hot", array_append("_hot", col("_slot")))
                .drop("_term", "_slot")
            )
        width = self.getOrDefault(self.width)
        vector = _multi_hot_vector(array_compact("_hot"), width)
        sized = vector.alias(ONE_HOT_BLOCKS, metadata={"ml_attr": {"num_attrs": width}})
        return rows.select("*", sized).drop("_hot")

    def _terms_of(self, feature: str) -> DataFrame:
        return self.slots.filter(col("feature") == feature).select(
            concat_ws("=", "feature", "label").alias("_term"),
            col("slot").alias("_slot"),
        )


class _LabelTableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.slots.write.parquet(f"{path}/data")


class _LabelTableReader(DefaultParamsReader):
    def load(self, path: str) -> LabelTable:
        stage = super().load(path)
        stage.slots = self.sparkSession.read.parquet(f"{path}/data")
        return stage


def _multi_hot_vector(slots: Column, width: int) -> Column:
    """A sparse vector. No SQL function makes one, but the JSON parser does, within the JVM."""
    sparse = struct(
        lit(0).alias("type"),
        lit(width).alias("size"),
        slots.alias("indices"),
        array_repeat(lit(1.0), F.size(slots)).alias("values"),
    )
    text = to_json(struct(sparse.alias("vector")))
    return from_json(text, StructType().add("vector", VectorUDT()))["vector"]
