"""Filter, clean and split lead records."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leadlight import policy
from leadlight.functions.draws import draw, prospect_random_value
from leadlight.functions.times import truncate_to_day
from leadlight.operators.rows import get_latest_per_key
from leadlight.schema import LABEL, WORKING_COLUMNS


def select_labelled_rows(leads: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `extra_columns` and the working columns of labelled rows, keeping any other nulls."""
    return leads.filter(col(LABEL).isNotNull()).select(*extra_columns, *WORKING_COLUMNS)


def fill_and_drop_columns(
    leads: DataFrame,
    fill_values: Mapping[str, str] = policy.NULL_FILL_VALUES,
    drop_columns: Sequence[str] = policy.CLEANUP_DROP_COLUMNS,
) -> DataFrame:
    """Fill nulls in categorical columns and drop sparse or redundant columns."""
    return leads.fillna(dict(fill_values)).drop(*drop_columns)


def get_current_leads(leads: DataFrame, *columns: str) -> DataFrame:
    """Return the IDs and `columns` of the most recently loaded record for each prospect."""
    identified_leads = leads.filter(col("prospect_id").isNotNull())
    return get_latest_per_key(
        identified_leads.select("prospect_id", "record_id", *columns),
        ["prospect_id"],
        ["record_id"],
    )


def get_row_key_columns(leads: DataFrame) -> Sequence[str]:
    """Return the row key columns: `record_id` if present, otherwise the working columns."""
    return ["record_id"] if "record_id" in leads.columns else WORKING_COLUMNS


def is_stream_split(leads: DataFrame, seed: int = policy.SEED) -> Column:
    """Return a predicate for rows whose prospect is assigned to the stream split."""
    return (
        prospect_random_value("stream", *get_row_key_columns(leads), seed=seed)
        < policy.STREAM_FRACTION
    )


def is_holdout(leads: DataFrame, seed: int = policy.SEED) -> Column:
    """Return a predicate for rows held out of training for evaluation.

    Sampling is per row, so the holdout fraction is preserved even if one prospect has most rows.
    """
    return (
        draw("holdout", *get_row_key_columns(leads), seed=seed)
        < policy.HOLDOUT_FRACTION
    )


def assign_split(leads: DataFrame, seed: int = policy.SEED) -> Column:
    """Assign 'stream', 'holdout' or 'fit', keeping all rows of a prospect in the same split."""
    held_out = (
        prospect_random_value("holdout", *get_row_key_columns(leads), seed=seed)
        < policy.HOLDOUT_FRACTION
    )
    return (
        when(is_stream_split(leads, seed), "stream")
        .when(held_out, "holdout")
        .otherwise("fit")
    )


def training_window(
    leads: DataFrame, days: int = policy.TRAINING_WINDOW_DAYS
) -> tuple[date, date] | tuple[None, None]:
    """Return the inclusive date range of `days` calendar days ending on the latest `created_at`."""
    end_date = leads.agg(F.max(truncate_to_day("created_at"))).first()[0]
    return (
        (None, None)
        if end_date is None
        else (end_date - timedelta(days=days - 1), end_date)
    )


def filter_created_between(
    leads: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep rows created within the inclusive date range. Supports Parquet predicate pushdown."""
    start = lit(start_date).cast("timestamp_ntz")
    end = lit(end_date).cast("timestamp_ntz") + lit(timedelta(days=1))
    return leads.filter((col("created_at") >= start) & (col("created_at") < end))
