"""Single-table profiling report for raw exports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadlight.operators.profile import (
    count_matches,
    count_nulls,
    count_values,
    describe,
)
from leadlight.plans.ingest.exports import unpack_exports
from leadlight.schema import LABEL, NUMERIC_FEATURES, WORKING_COLUMNS
from leadlight.sources.csv_files import read_exports
from leadlight.sources.storage import checkpointed, working_folder
from leadlight.sources.tables import write_table

_VALUE_COUNT_COLUMNS = (
    LABEL,
    "country",
    "city",
    "status_tag",
    "referral_source",
    "last_action",
    "final_action",
)


def profile_leads(leads: DataFrame) -> DataFrame:
    """Build a long-format profile with one `figure` per `section`, `column_name` and `item`.

    The sections are 'rows', 'nulls' per column, 'counts' per value, 'describe' for the numeric
    features, and 'action_match' for the rows whose two action columns match.
    """
    null_string = lit(None).cast("string")
    totals = count_matches(leads, "last_action", "final_action")
    summary_stats = (
        describe(leads, NUMERIC_FEATURES)
        .withColumnsRenamed({"n": "count", "min_value": "min", "max_value": "max"})
        .unpivot("feature", ["count", "mean", "stddev", "min", "max"], "item", "figure")
    )
    sections = [
        _build_section("rows", totals, null_string, null_string, "n_rows"),
        _build_section(
            "nulls",
            count_nulls(leads, WORKING_COLUMNS),
            "column_name",
            null_string,
            "n_null",
        ),
        _build_section(
            "counts", count_values(leads, _VALUE_COUNT_COLUMNS), "feature", "value", "n"
        ),
        _build_section("describe", summary_stats, "feature", "item", "figure"),
        _build_section("action_match", totals, null_string, null_string, "n_match"),
    ]
    return reduce(DataFrame.unionByName, sections)


def explore_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Print 20 rows of a CSV file or directory and return its `profile_leads` report."""
    # Parse the CSV once and materialise it, so each section reads only the columns it needs.
    parsed_leads = read_exports(spark, csv_path).select(*WORKING_COLUMNS)
    with working_folder(spark, "explored") as temp_dir:
        leads = write_table(parsed_leads, f"{temp_dir}/leads")
        leads.show(20)
        return checkpointed(profile_leads(leads))


def explore_leads_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile archived exports: class balance, nulls, value counts, statistics, action matches."""
    with working_folder(spark, "exports") as temp_dir:
        return explore_exports(spark, unpack_exports(spark, data_dir, temp_dir))


def _build_section(
    name: str,
    df: DataFrame,
    column_name: Column | str,
    item: Column | str,
    metric_column: str,
) -> DataFrame:
    section = df.select(lit(name), column_name, item, col(metric_column).cast("double"))
    return section.toDF("section", "column_name", "item", "figure")
