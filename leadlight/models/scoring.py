"""Scoring, evaluation and persistence for fitted contact models."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from leadlight.operators.metrics import evaluate
from leadlight.operators.rows import unpivot_features
from leadlight.schema import LABEL
from leadlight.sources.storage import list_names

_MODEL_PARTS = {"metadata", "stages"}


def score(
    model: PipelineModel, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the contact probability as `output_col`. Supports batch and streaming DataFrames."""
    return score_with_models({output_col: model}, df)


def score_with_models(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Add one probability column per model, named by its key, in a single pass over `df`.

    Consecutive models that share a fitted feature pipeline reuse the same feature vectors.
    """
    contact_probability = vector_to_array("probability")[1]
    output_cols, assembler_uid = df.columns, None
    for name, model in models.items():
        featurizer, classifier = _split_pipeline(model)
        if featurizer.stages[-1].uid != assembler_uid:
            df = featurizer.transform(df.select(*output_cols))
            assembler_uid = featurizer.stages[-1].uid
        df = classifier.transform(df).select(
            *output_cols, "features", contact_probability.alias(name)
        )
        output_cols = [*output_cols, name]
    return df.select(*output_cols)


def evaluate_models(
    models: Mapping[str, PipelineModel], labelled_df: DataFrame
) -> DataFrame:
    """Compute each model's metrics on the same labelled data. The `model` column holds its key."""
    scores_df = unpivot_features(
        score_with_models(models, labelled_df), list(models), keep=[LABEL]
    )
    return evaluate(
        scores_df.withColumnRenamed("feature", "model"), "value", by=["model"]
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the full pipeline, overwriting an existing model. Raise if `path` holds other data."""
    if not set(list_names(spark, path)) <= _MODEL_PARTS:
        raise FileExistsError(f"{path} holds something other than a saved model")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model written by `save_model`."""
    return PipelineModel.load(path)


def _split_pipeline(model: PipelineModel) -> tuple[PipelineModel, PipelineModel]:
    split_index = 1 + [type(stage) for stage in model.stages].index(VectorAssembler)
    return PipelineModel(model.stages[:split_index]), PipelineModel(
        model.stages[split_index:]
    )
