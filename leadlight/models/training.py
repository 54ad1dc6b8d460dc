"""Deterministic training of contact models: the same rows always produce the same model."""

import math
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from leadlight.functions.scores import is_labelled
from leadlight.models.features import (
    DEFAULT_FEATURES,
    FeatureSpec,
    fit_features,
    get_label_table,
    typed_features,
    get_vector_size,
)
from leadlight.models.treetops import truncate_forest, find_deepest_compatible_learner
from leadlight.parallel import (
    CONCURRENT_JOBS,
    Item,
    Result,
    in_parallel,
    run_parallel_steps,
)
from leadlight.policy import MAX_DEPTH, N_TREES, SEED
from leadlight.schema import LABEL, NUMERIC_FEATURES
from leadlight.sources.storage import cached

_SHALLOW_DEPTH = 5
_ROWS_PER_PARTITION = 40_000
# Small tables still get a few partitions for parallelism, provided each has enough rows.
_FEW_PARTITIONS = 8
_LEAST_ROWS_PER_PARTITION = 5_000
# Below this size, fitting a shallow forest is faster than saving, truncating and loading a deep one.
_LEAST_ROWS_TO_CUT_BACK = 250_000
# Declare both classes so the probability vector has two entries even if the data has only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def forest(
    n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> Pipeline:
    """Build the random forest pipeline used in production."""
    # Caching node IDs costs memory, but avoids traversing deep trees from the root at every
    # level during training. It does not change the fitted trees.
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        seed=seed,
        cacheNodeIds=max_depth > _SHALLOW_DEPTH,
    )
    return Pipeline(stages=[classifier])


def build_gbt_pipeline(
    n_trees: int = 12, max_depth: int = 3, seed: int = SEED
) -> Pipeline:
    """Build a GBT pipeline. Defaults are small because each level of each tree scans the data."""
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    return Pipeline(stages=[classifier])


def build_logistic_regression_pipeline(l2_penalty: float = 0.005) -> Pipeline:
    """Build a pipeline minimising mean log loss + `l2_penalty` * ||w||^2 on unit-variance features."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features")
    # Spark's objective halves regParam.
    classifier = LogisticRegression(
        featuresCol="scaled_features",
        family="binomial",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=300,
    )
    return Pipeline(stages=[scaler, classifier])


def fit_model(
    rows: DataFrame,
    learner: Pipeline | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> PipelineModel:
    """Fit the feature stages and `learner` (default: random forest) on the rows labelled 0 or 1."""
    return fit_models(rows, [learner or forest()], spec)[0]


def fit_models(
    rows: DataFrame, learners: Sequence[Pipeline], spec: FeatureSpec = DEFAULT_FEATURES
) -> list[PipelineModel]:
    """Fit several learners as in `fit_model`, sharing the fitted feature stages and vectors.

    On large inputs, forests that differ only in depth are derived from one fit of the deepest.
    """
    spark = rows.sparkSession
    labelled = rows.filter(is_labelled())
    feature_model, n_rows = run_parallel_steps(
        spark, lambda: fit_features(labelled, spec), labelled.count
    )
    label = col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    partitioned = _repartition_deterministically(
        labelled, n_rows, [LABEL, *NUMERIC_FEATURES, *spec.categorical]
    )
    encoded = feature_model.transform(partitioned)
    if get_label_table(feature_model):
        # The label table joins shuffle the rows, so restore the deterministic partitioning.
        encoded = _repartition_deterministically(encoded, n_rows, [LABEL, "features"])
    with cached(
        encoded.select(label, typed_features(feature_model, n_rows))
    ) as vectors:
        models = _fit_learners(
            learners, vectors, n_rows, get_vector_size(feature_model)
        )
    return [PipelineModel(feature_model.stages + model.stages) for model in models]


def run_parallel_fits(
    spark: SparkSession,
    n_rows: int,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
) -> list[Result]:
    """Run one fit of up to `n_rows` rows per item, with enough concurrency to saturate the cores.

    A fit idles between tree levels, so a few tasks are kept queued per core. A fit that exceeds
    this task budget runs alone, because every running fit caches its training data.
    """
    target_tasks = CONCURRENT_JOBS * spark.sparkContext.defaultParallelism
    return in_parallel(
        spark, fit, items, math.ceil(target_tasks / get_num_partitions(n_rows))
    )


def get_num_partitions(n_rows: int) -> int:
    """Return a partition count based only on the row count, not on file layout or cluster size."""
    min_partitions = min(_FEW_PARTITIONS, math.ceil(n_rows / _LEAST_ROWS_PER_PARTITION))
    return max(1, min_partitions, math.ceil(n_rows / _ROWS_PER_PARTITION))


def _fit_learners(
    learners: Sequence[Pipeline], vectors: DataFrame, n_rows: int, width: int
) -> list[PipelineModel]:
    """Return one model per learner. On large inputs, truncate deeper forests instead of refitting."""
    candidates = learners if n_rows >= _LEAST_ROWS_TO_CUT_BACK else []
    sources = {
        learner: find_deepest_compatible_learner(learner, candidates, width)
        for learner in learners
    }
    spark = vectors.sparkSession

    def fit(source: Pipeline) -> dict[Pipeline, PipelineModel]:
        model = source.fit(vectors)
        targets = (
            target
            for target in sources
            if sources[target] is source and target is not source
        )
        return {source: model} | {
            target: truncate_forest(spark, model, target) for target in targets
        }

    models = ChainMap(
        *run_parallel_fits(spark, n_rows, fit, dict.fromkeys(sources.values()))
    )
    return [models[learner] for learner in learners]


def _repartition_deterministically(
    rows: DataFrame, n_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Partition and sort by content, since bootstrap sampling depends on partitioning and row order."""
    if "record_id" not in rows.columns:
        rows = _with_content_ids(rows, columns)
    partitioned = rows.select("record_id", *columns).repartition(
        get_num_partitions(n_rows), "record_id"
    )
    return partitioned.sortWithinPartitions("record_id", *columns)


def _with_content_ids(
    rows: DataFrame, columns: Sequence[str], run: int = 10_000
) -> DataFrame:
    """Derive a `record_id` by hashing each row's content and its index among duplicates.

    Duplicates are counted and then exploded in chunks of `run` rows, so even a very large group
    of identical rows is distributed across many tasks.
    """
    chunk_start = col("first_copy")
    n_copies = col("copies")
    return (
        rows.groupBy(*columns)
        .agg(count("*").alias("copies"))
        .withColumn("first_copy", explode(sequence(lit(1), n_copies, lit(run))))
        .repartition(*columns, "first_copy")
        .withColumn(
            "copy",
            explode(sequence(chunk_start, least(chunk_start + run - 1, n_copies))),
        )
        .withColumn("record_id", xxhash64(*columns, "copy"))
    )
