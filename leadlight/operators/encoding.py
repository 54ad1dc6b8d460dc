"""Feature statistics: means for numeric imputation and vocabulary tables for categorical encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from leadlight.functions.text import null_if_empty
from leadlight.operators.joins import join_dimension
from leadlight.operators.rows import unpivot_features
from leadlight.operators.running import with_row_number
from leadlight.schema import BIGINT, FIELD_TYPES, NUMERIC_FEATURES
from leadlight.sources.storage import checkpointed

# Validity predicates for numeric features, written in SQL so they can be saved with a model.
# Spark orders NaN above infinity, and the visit buckets start at zero.
_VALID_VALUE_SQL = {
    "total_visits": "total_visits >= 0",
    "browse_time": "browse_time IS NOT NULL",
    "listings_per_session": "abs(listings_per_session) < double('infinity')",
}


class NoValidValuesError(ValueError):
    """Raised when a numeric feature has no valid values to compute a mean from."""


def valid_value_or_null(feature: str) -> Column:
    """Return the numeric feature's value, or null if it is missing or invalid."""
    return when(expr(_VALID_VALUE_SQL[feature]), col(feature))


def feature_mean(feature: str) -> Column:
    """Aggregate valid values into a mean of the feature's data type, truncating for integers."""
    value = valid_value_or_null(feature)
    if FIELD_TYPES[feature] == BIGINT:
        return call_function("div", F.sum(value.cast("decimal(38, 0)")), count(value))
    # Clamp to correct rounding error, so that a constant column stays constant after imputation.
    return least(greatest(avg(value), F.min(value)), F.max(value))


def compute_feature_means(df: DataFrame) -> dict[str, int | float]:
    """Return each numeric feature's mean, or raise `NoValidValuesError` listing those without one."""
    means = (
        df.agg(*(feature_mean(name).alias(name) for name in NUMERIC_FEATURES))
        .first()
        .asDict()
    )
    if empty_features := [name for name, mean in means.items() if mean is None]:
        raise NoValidValuesError(
            f"no usable value to take a mean of in: {', '.join(empty_features)}"
        )
    return means


def build_imputation_sql(feature: str, means: Mapping[str, int | float]) -> str:
    """Build a SQL expression that replaces missing or invalid values with the fitted mean."""
    mean = f"CAST('{means[feature]!r}' AS {FIELD_TYPES[feature].simpleString()})"
    return f"CASE WHEN {_VALID_VALUE_SQL[feature]} THEN {feature} ELSE {mean} END"


def count_labels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count `n` per `feature` and `label`, treating empty values as null."""
    values = unpivot_features(df, {name: null_if_empty(col(name)) for name in features})
    return values.groupBy("feature", col("value").alias("label")).agg(
        count("*").alias("n")
    )


def label_order() -> list[Column]:
    """Return label sort keys: most frequent first, ties in code point order, and nulls last."""
    return [col("label").isNull(), -col("n"), col("label")]


def fit_labels(
    df: DataFrame, features: Sequence[str], max_labels: int | None = None
) -> DataFrame:
    """Return non-null label counts, optionally limited to the top `max_labels` per feature."""
    counts = count_labels(df, features).filter(col("label").isNotNull())
    if max_labels is None:
        return counts
    return (
        index_labels(counts).filter(col("label_index") < max_labels).drop("label_index")
    )


def get_top_labels(df: DataFrame, feature: str, n_labels: int) -> list[str]:
    """Return the first `n_labels` labels of a feature, sorted by `label_order`."""
    ordered = fit_labels(df, [feature]).orderBy(*label_order())
    return [row.label for row in ordered.take(n_labels)]


def index_labels(counts: DataFrame) -> DataFrame:
    """Add a zero-based `label_index` per feature to `count_labels` output."""
    ranked = with_row_number(checkpointed(counts), ["feature"], label_order())
    label_index = (col("place") - 1).cast("int").alias("label_index")
    return ranked.select("feature", label_index, "label", "n")


def one_hot_encode(
    df: DataFrame, id_col: str, labels: DataFrame, features: Sequence[str]
) -> DataFrame:
    """One-hot encode `df` using the `labels` from `fit_labels`, at any cardinality.

    Returns one row per `id_col` and `feature`, with the vector size (`width`) and the active
    index (`hot_slot`). The index is null for null, empty and unseen values.
    """
    vocabulary = index_labels(labels)
    index_lookup = vocabulary.select(
        "feature", col("label").alias("value"), "label_index"
    )
    # Safe to broadcast: there is only one row per feature.
    vector_sizes = vocabulary.groupBy("feature").agg(
        count("*").cast("int").alias("width")
    )
    return (
        join_dimension(
            unpivot_features(df, features, keep=[id_col]),
            index_lookup,
            ["feature", "value"],
        )
        .join(broadcast(vector_sizes), "feature", "left")
        .select(
            id_col,
            "feature",
            coalesce("width", lit(0)).alias("width"),
            col("label_index").alias("hot_slot"),
        )
    )
