"""Select, validate and split lead records for model training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exists,
    greatest,
    lit,
    trim,
)

from leadlight import policy
from leadlight.functions.numeric import is_finite
from leadlight.functions.scores import known_label
from leadlight.functions.text import is_blank
from leadlight.functions.times import truncate_to_day
from leadlight.operators.leads import (
    fill_and_drop_columns,
    filter_created_between,
    select_labelled_rows,
    assign_split,
    training_window,
)
from leadlight.schema import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    WORKING_COLUMNS,
)
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def labelled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select `record_id` and the 13 working columns from leads, dropping unlabelled rows."""
    return select_labelled_rows(read_table(spark, data_dir, "leads"), "record_id")


def clean_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing status tags and referral sources; drop location and redundant action columns."""
    return fill_and_drop_columns(
        read_table(spark, data_dir, "leads").select("record_id", *WORKING_COLUMNS)
    )


def validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lead rows that are invalid for training.

    Prints the row count for each flag and logs a warning for each feature with no valid values.
    """
    leads = read_table(spark, data_dir, "leads")
    flagged = checkpointed(flag_invalid_rows(leads))
    flagged.agg(*(count_if(name).alias(name) for name in flagged.columns[1:])).show()
    for feature in find_features_without_values(leads):
        log.warning("feature %s has no usable value", feature)
    return flagged


def flag_invalid_rows(leads: DataFrame) -> DataFrame:
    """Return five non-null validation flags per `record_id`, plus `usable` (no flag is set)."""
    # Join back on the unique record_id rather than prospect_id to avoid key skew.
    latest_records = (
        leads.filter(col("prospect_id").isNotNull())
        .groupBy("prospect_id")
        .agg(F.max("record_id").alias("record_id"))
        .select("record_id", lit(True).alias("is_current"))
    )
    numeric_values = array(*(col(name).cast("double") for name in NUMERIC_FEATURES))
    flags = {
        "bad_label": known_label().isNull(),
        "missing_key": col("prospect_id").isNull() | col("lead_number").isNull(),
        "bad_number": exists(
            numeric_values, lambda x: (x < 0) | ~is_finite(x)
        ).eqNullSafe(True),
        "blank_category": exists(array(*CATEGORICAL_FEATURES), is_blank),
    }
    return (
        leads.withColumns({**flags, "has_prospect": col("prospect_id").isNotNull()})
        .join(latest_records, "record_id", "left")
        .withColumn("superseded", col("has_prospect") & col("is_current").isNull())
        .select("record_id", *flags, "superseded")
        .withColumn("usable", ~greatest(*flags, "superseded"))
    )


def find_features_without_values(leads: DataFrame) -> list[str]:
    """Return the features whose values are all null, blank, negative or non-finite."""
    checks = {
        name: is_finite(col(name)) & (col(name) >= 0) for name in NUMERIC_FEATURES
    }
    checks |= {name: trim(name) != "" for name in CATEGORICAL_FEATURES}
    counts = leads.agg(
        *(count_if(check).alias(name) for name, check in checks.items())
    ).first()
    return [name for name in checks if counts[name] == 0]


def split_leads(
    spark: SparkSession, data_dir: str, *, seed: int = policy.SEED
) -> DataFrame:
    """Split leads by prospect: 30% for streaming, and the rest 80/20 into fit and holdout.

    The assignment depends only on the prospect ID and seed, so it is stable as the table grows.
    """
    leads = read_table(spark, data_dir, "leads")
    return leads.select(
        "record_id", "prospect_id", assign_split(leads, seed).alias("side")
    )


def split_counts(
    spark: SparkSession, data_dir: str, *, seed: int = policy.SEED
) -> DataFrame:
    """Return row counts and the contact rate per split, to check that the splits are comparable."""
    leads = read_table(spark, data_dir, "leads")
    return leads.groupBy(assign_split(leads, seed).alias("side")).agg(
        count("*").alias("n"),
        count(known_label()).alias("n_labelled"),
        avg(known_label()).alias("contact_rate"),
    )


def training_window_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = policy.TRAINING_WINDOW_DAYS,
) -> DataFrame:
    """Write labelled leads from the last `days` days (default 30) to the `training_window` table.

    The table is fully overwritten, so days that fall outside the window are removed.
    """
    leads = read_table(spark, data_dir, "leads")
    recent = filter_created_between(leads, *training_window(leads, days)).filter(
        col(LABEL).isNotNull()
    )
    created_day = truncate_to_day("created_at").alias("created_day")
    extract = recent.select("record_id", *WORKING_COLUMNS, created_day)
    return write_table(
        extract, f"{out_dir or new_temp_path(spark, 'extract')}/training_window"
    )
