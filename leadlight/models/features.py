"""Feature pipeline for the contact model: impute, bucketize, one-hot encode, assemble.

The vector holds the visits bucket, browsing time and listings per session, then one block per
categorical feature, most frequent label first. All blocks come from a single vocabulary of
`feature=label` terms. This gives the same vectors as an indexer and encoder per feature, but is
fitted in one aggregation. A small vocabulary is embedded in the model, which then uses only
built-in Spark stages and can be loaded without this package. A larger one is stored as a lookup
table and joined; both produce identical vectors.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    CountVectorizerModel,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from leadlight.models.label_table import ONE_HOT_BLOCKS, TERMS, LabelTable
from leadlight.operators.encoding import (
    build_imputation_sql,
    label_order,
    fit_labels,
    compute_feature_means,
)
from leadlight.operators.rows import from_records
from leadlight.parallel import run_parallel_steps
from leadlight.policy import VISIT_BIN_EDGES
from leadlight.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for encoding a model's categorical features.

    `final_action` is excluded by default because it is largely redundant with `last_action`.
    `missing_names` fills nulls before encoding. `top_labels` keeps only each feature's most
    frequent labels and treats the rest as unseen. Up to `inline_labels` labels are embedded in the
    model and sent to every task; larger vocabularies use a lookup table.
    """

    categorical: tuple[str, ...] = tuple(
        c for c in CATEGORICAL_FEATURES if c != "final_action"
    )
    missing_names: Mapping[str, str] = field(default_factory=dict)
    top_labels: int | None = None
    inline_labels: int = 50_000

    def label_sql(self, feature: str) -> str:
        """Return the SQL expression for a categorical feature, filling nulls if configured."""
        if feature not in self.missing_names:
            return feature
        # Hex-encode the fill value to avoid SQL quoting and variable substitution issues.
        return f"coalesce({feature}, string(X'{self.missing_names[feature].encode().hex()}'))"

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the categorical columns of `df` according to `missing_names`."""
        return df.withColumns(
            {name: expr(self.label_sql(name)) for name in self.categorical}
        )

    def labels_of(self, df: DataFrame) -> DataFrame:
        """Return the labels to one-hot encode, as produced by `fit_labels`."""
        return fit_labels(self.with_labels(df), self.categorical, self.top_labels)


DEFAULT_FEATURES = FeatureSpec()


def fit_features(df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> PipelineModel:
    """Fit means and labels on `df` and return a pipeline that adds a `features` vector to leads."""
    means, vocabulary = run_parallel_steps(
        df.sparkSession,
        lambda: compute_feature_means(df),
        lambda: _collect_limited_vocabulary(df, spec),
    )
    imputation_sql = ", ".join(
        f"{build_imputation_sql(name, means)} AS {name}_input"
        for name in NUMERIC_FEATURES
    )
    terms_sql = ", ".join(
        f"concat('{name}=', {spec.label_sql(name)})" for name in spec.categorical
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {imputation_sql}, array({terms_sql}) AS {TERMS} FROM __THIS__"
        ),
        Bucketizer(
            splits=[0, *VISIT_BIN_EDGES, float("inf")],
            inputCol="total_visits_input",
            outputCol="visits_bucket",
        ),
    ]
    input_cols = ["visits_bucket", "browse_time_input", "listings_per_session_input"]
    if vocabulary:
        # Null, empty and unseen values are out of vocabulary, so they encode as all zeros.
        if len(vocabulary) <= spec.inline_labels:
            stages.append(
                CountVectorizerModel.from_vocabulary(vocabulary, TERMS, ONE_HOT_BLOCKS)
            )
        else:
            stages.append(LabelTable.of(spec.labels_of(df), spec.categorical))
        input_cols.append(ONE_HOT_BLOCKS)
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )


def get_label_table(model: PipelineModel) -> LabelTable | None:
    """Return the model's join-based encoding stage, or None if it has none."""
    return next(
        (stage for stage in model.stages if isinstance(stage, LabelTable)), None
    )


def get_vector_size(model: PipelineModel) -> int:
    """Return the size of the model's feature vector."""
    table = get_label_table(model)
    n_labels = table.getOrDefault(table.width) if table else len(_inline_terms(model))
    return len(NUMERIC_FEATURES) + n_labels


def get_feature_columns(model: PipelineModel) -> list[str]:
    """Return the source columns of the model's feature vector, in order."""
    if table := get_label_table(model):
        return [*NUMERIC_FEATURES, *table.getOrDefault(table.features)]
    return [
        *NUMERIC_FEATURES,
        *dict.fromkeys(term.split("=")[0] for term in _inline_terms(model)),
    ]


def get_feature_slots(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the `feature` and `label` of each vector `slot`. Numeric features have no label."""
    slot_names = [
        *zip(NUMERIC_FEATURES),
        *(term.split("=", 1) for term in _inline_terms(model)),
    ]
    records = [
        dict(zip(("feature", "label"), name), slot=slot)
        for slot, name in enumerate(slot_names)
    ]
    inline_df = from_records(spark, records, "feature string, label string, slot int")
    if table := get_label_table(model):
        return inline_df.union(
            table.slots.withColumn("slot", col("slot") + len(slot_names))
        )
    return inline_df


def typed_features(model: PipelineModel, n_rows: int) -> Column:
    """Return `features` with ML metadata so tree models treat buckets and labels as categorical.

    Spark's tree models reject categorical features with more values than there are rows, so all
    slots are treated as continuous for very small training sets.
    """
    vector_size = get_vector_size(model)
    attrs_by_type = {
        "nominal": [{"idx": 0, "num_vals": len(VISIT_BIN_EDGES) + 1}],
        "binary": [{"idx": slot} for slot in range(len(NUMERIC_FEATURES), vector_size)],
    }
    attrs = {
        attr_type: slots
        for attr_type, slots in attrs_by_type.items()
        if slots and n_rows > len(VISIT_BIN_EDGES)
    }
    metadata = {"ml_attr": {"attrs": attrs, "num_attrs": vector_size}}
    return col("features").alias("features", metadata=metadata)


def _inline_terms(model: PipelineModel) -> list[str]:
    encoders = (
        stage for stage in model.stages if isinstance(stage, CountVectorizerModel)
    )
    return [term for encoder in encoders for term in encoder.vocabulary]


def _collect_limited_vocabulary(df: DataFrame, spec: FeatureSpec) -> list[str]:
    """Collect up to `spec.inline_labels + 1` terms in order. The extra term signals overflow."""
    if not spec.categorical:
        return []
    feature_position = array_position(lit(list(spec.categorical)), col("feature"))
    labels = (
        spec.labels_of(df)
        .orderBy(feature_position, *label_order())
        .take(spec.inline_labels + 1)
    )
    return [f"{row.feature}={row.label}" for row in labels]
