"""Encode lead columns as feature vectors. Statistics are fitted on history, never on the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    transform,
    unwrap_udt,
    when,
)

from leadlight.functions.numeric import bin_index
from leadlight.functions.text import null_if_empty
from leadlight.models.features import (
    DEFAULT_FEATURES,
    FeatureSpec,
    fit_features,
    get_vector_size,
)
from leadlight.operators import encoding
from leadlight.operators.rows import global_aggregate, deduplicate
from leadlight.policy import VISIT_BIN_EDGES
from leadlight.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from leadlight.sources.tables import read_table


def impute_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features of incoming leads with the training data means.

    Null, NaN, infinite values and negative visit counts are treated as missing. Raises an error
    naming the column if the training data has no valid values for it.
    """
    means = encoding.compute_feature_means(read_table(spark, data_dir, "leads"))
    n_imputed = sum(
        encoding.valid_value_or_null(name).isNull().cast("int")
        for name in NUMERIC_FEATURES
    )
    return _read_feed_messages(spark, data_dir, *NUMERIC_FEATURES).select(
        "message_id",
        *(
            expr(encoding.build_imputation_sql(name, means)).alias(name)
            for name in NUMERIC_FEATURES
        ),
        n_imputed.alias("n_imputed"),
    )


def bucketize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lead's visit count to one of nine buckets, imputing the mean if it is missing."""
    leads = read_table(spark, data_dir, "leads")
    mean = global_aggregate(leads, encoding.feature_mean("total_visits"))
    visits = coalesce(encoding.valid_value_or_null("total_visits"), mean)
    return leads.select("record_id", visits.alias("visits")).withColumn(
        "bucket", bin_index(col("visits"), VISIT_BIN_EDGES)
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each categorical feature's value-to-index mapping, most frequent value first.

    Each feature's last index has a null label and is reserved for null, empty and unseen values.
    """
    counts = encoding.count_labels(
        read_table(spark, data_dir, "leads"), CATEGORICAL_FEATURES
    )
    fallback_rows = spark.range(1).select(
        explode(lit(list(CATEGORICAL_FEATURES))).alias("feature"), lit(0).alias("n")
    )
    all_counts = counts.unionByName(fallback_rows, allowMissingColumns=True)
    return encoding.index_labels(
        all_counts.groupBy("feature", "label").agg(F.sum("n").alias("n"))
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode incoming leads' categorical features with labels fitted on training data."""
    messages = _read_feed_messages(spark, data_dir, *CATEGORICAL_FEATURES)
    labels = encoding.fit_labels(
        read_table(spark, data_dir, "leads"), CATEGORICAL_FEATURES
    )
    return encoding.one_hot_encode(messages, "message_id", labels, CATEGORICAL_FEATURES)


def assemble_features(
    spark: SparkSession, data_dir: str, *, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Assemble feature vectors for incoming leads and return their non-zero entries."""
    feature_model = fit_features(read_table(spark, data_dir, "leads"), spec)
    vectors = feature_model.transform(
        _read_feed_messages(spark, data_dir, *NUMERIC_FEATURES, *spec.categorical)
    )
    # Only sparse vectors store `indices`; fall back to the array position for dense vectors.
    vector = unwrap_udt("features")
    entries = transform(
        vector["values"],
        lambda value, i: _sparse_vector_entry(coalesce(vector["indices"][i], i), value),
    )
    non_zero = F.filter(entries, lambda entry: entry["value"] != 0)
    return vectors.withColumn("entries", non_zero).select(
        "message_id",
        lit(get_vector_size(feature_model)).alias("width"),
        col("entries.slot").alias("slots"),
        col("entries.value").alias("slot_values"),
    )


def cap_rare_cities(
    spark: SparkSession, data_dir: str, *, top_n: int = 20
) -> DataFrame:
    """Cap city cardinality: keep the `top_n` most frequent cities and map the rest to one index."""
    top_cities = encoding.get_top_labels(
        read_table(spark, data_dir, "leads"), "city", top_n
    )
    city_array = lit(top_cities).cast("array<string>")
    position = array_position(city_array, null_if_empty(col("city"))).cast("int")
    return _read_feed_messages(spark, data_dir, "city").select(
        "message_id",
        when(position > 0, col("city")).alias("kept_city"),
        when(position == 0, top_n).otherwise(position - 1).alias("city_index"),
    )


def _read_feed_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate(read_table(spark, data_dir, "lead_feed"), "message_id", *columns)


def _sparse_vector_entry(index: Column, value: Column) -> Column:
    return struct(index.cast("int").alias("slot"), value.alias("value"))
