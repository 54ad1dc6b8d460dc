"""Profiling of the label, categorical features and missing values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from leadlight.functions.numeric import approx_distinct, sum_if
from leadlight.functions.scores import known_label
from leadlight.functions.times import truncate_to_day
from leadlight.operators.leads import fill_and_drop_columns
from leadlight.operators.profile import count_matches, count_nulls, count_values
from leadlight.operators.rows import (
    aggregate_columns,
    global_aggregate,
    preview,
    deduplicate,
)
from leadlight.schema import CATEGORICAL_FEATURES, FIELD_TYPES, LABEL, WORKING_COLUMNS
from leadlight.sources.tables import read_table


def preview_leads(spark: SparkSession, data_dir: str, *, n_rows: int = 20) -> DataFrame:
    """Return the working columns of the most recently loaded leads."""
    leads = read_table(spark, data_dir, "leads").select("record_id", *WORKING_COLUMNS)
    return preview(leads, [desc("record_id")], n_rows)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution, overall and by lead creation month."""
    month = coalesce(
        date_format(truncate_to_day("created_at"), "yyyy-MM"), lit("unknown")
    )
    monthly_counts = (
        read_table(spark, data_dir, "leads")
        .groupBy(month.alias("month"), LABEL)
        .count()
    )
    return (
        monthly_counts.withColumn("period", explode(array(lit("all"), "month")))
        .groupBy("period", LABEL)
        .agg(F.sum("count").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy("period")))
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value of each categorical feature with its frequency and contact rate."""
    leads = read_table(spark, data_dir, "leads")
    counts = count_values(
        leads,
        CATEGORICAL_FEATURES,
        count(known_label()).alias("n_labelled"),
        avg(known_label()).alias("contact_rate"),
        keep=[LABEL],
    )
    share = (col("n") / global_aggregate(leads, count("*"))).alias("share")
    return counts.select("feature", "value", "n", share, "n_labelled", "contact_rate")


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each working column's null rate between the training history and the feed."""
    # Replace values with presence flags to reduce the data shuffled during deduplication.
    presence_flags = (
        when(col(name).isNotNull(), True).alias(name) for name in WORKING_COLUMNS
    )
    messages = deduplicate(
        read_table(spark, data_dir, "lead_feed"), "message_id", *presence_flags
    )
    sources = {"leads": read_table(spark, data_dir, "leads"), "lead_feed": messages}
    history_nulls, feed_nulls = (
        count_nulls(df, WORKING_COLUMNS).select(lit(source).alias("source"), "*")
        for source, df in sources.items()
    )
    return history_nulls.unionByName(feed_nulls).withColumn(
        "null_rate", try_divide("n_null", "n_rows")
    )


def cleanup_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per working column before and after cleanup (null for dropped columns)."""
    leads = read_table(spark, data_dir, "leads").select(*WORKING_COLUMNS)
    nulls_before, nulls_after = (
        count_nulls(df, df.columns).select("column_name", col("n_null").alias(name))
        for name, df in (
            ("n_null_before", leads),
            ("n_null_after", fill_and_drop_columns(leads)),
        )
    )
    return nulls_before.join(nulls_after, "column_name", "left")


def compare_action_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare `last_action` and `final_action` by value to check whether one is redundant."""
    leads = read_table(spark, data_dir, "leads")
    actions_match = col("last_action") == col("final_action")
    value_counts = count_values(
        leads.withColumn("agrees", actions_match),
        ["last_action", "final_action"],
        count_if("agrees").alias("n_match"),
        keep=["agrees"],
    )
    match_counts = count_matches(leads, "last_action", "final_action")
    match_rate = match_counts.select(try_divide("n_match", "n_rows")).scalar()
    return (
        value_counts.groupBy("value")
        .agg(
            sum_if(col("feature") == "last_action", "n").alias("n_last"),
            sum_if(col("feature") == "final_action", "n").alias("n_final"),
            F.max("n_match").alias("n_match"),
        )
        .withColumn("overall_match_rate", match_rate)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column to find constants, keys and high-cardinality features."""
    aggregations = {
        name: [
            count(name).alias("n_filled"),
            approx_distinct(col(name)).alias("approx_distinct"),
        ]
        for name in FIELD_TYPES
    }
    return aggregate_columns(
        read_table(spark, data_dir, "leads"), "column_name", aggregations
    )
