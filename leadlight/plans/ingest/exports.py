"""Read, validate and write CSV lead exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from leadlight.operators.rows import aggregate_columns
from leadlight.parallel import ensure_parallelism
from leadlight.schema import FIELD_TYPES, NUMERIC_FIELDS, WORKING_COLUMNS
from leadlight.sources import csv_files
from leadlight.sources.storage import cached, new_temp_path
from leadlight.sources.tables import read_table, write_table


def unpack_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> str:
    """Restore the warehouse's archived export lines as CSV files and return `<out_dir>/csv`."""
    archive = read_table(spark, data_dir, "lead_csv_lines")
    return csv_files.unpack_archive(
        archive, f"{out_dir or new_temp_path(spark, 'exports')}/csv"
    )


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exports with the declared 37-field schema, setting malformed cells to null."""
    return csv_files.read_exports(spark, unpack_exports(spark, data_dir))


def csv_quarantine_malformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load well-formed export lines and quarantine malformed ones with a reason.

    Writes typed rows to the `accepted` table and raw malformed lines to the `quarantine` table.
    Returns the validation result for every data line, read back from both tables.
    """
    out_dir = out_dir or new_temp_path(spark, "checked_exports")
    lines = csv_files.filter_data_lines(read_table(spark, data_dir, "lead_csv_lines"))
    result_columns = ["line_id", "n_cells", "status", "bad_field"]
    is_valid = col("status") == "ok"
    validated = csv_files.validate_lines(ensure_parallelism(lines, "line_id")).select(
        *result_columns,
        "file_name",
        "line_no",
        when(~is_valid, col("line")).alias("line"),
        *(csv_files.cast_cell(col("cells")[name], name) for name in FIELD_TYPES),
    )
    with cached(validated):
        valid_rows = validated.filter(is_valid).select("line_id", *FIELD_TYPES)
        invalid_rows = validated.filter(~is_valid).drop(*FIELD_TYPES)
        accepted = write_table(valid_rows, f"{out_dir}/accepted")
        quarantined = write_table(invalid_rows, f"{out_dir}/quarantine")
    accepted_results = accepted.select(
        "line_id", lit(len(FIELD_TYPES)).alias("n_cells"), lit("ok").alias("status")
    )
    return quarantined.select(*result_columns).unionByName(
        accepted_results, allowMissingColumns=True
    )


def schema_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type mismatches per export file and numeric field."""
    lines = csv_files.filter_data_lines(read_table(spark, data_dir, "lead_csv_lines"))
    cells = col("cells")
    aggregates = {
        name: [
            count("*").alias("n_lines"),
            count(cells[name]).alias("n_present"),
            count_if(csv_files.has_type_mismatch(cells, name)).alias("n_failed"),
        ]
        for name in NUMERIC_FIELDS
    }
    parsed = lines.select(
        "file_name", csv_files.split_cells(col("line")).alias("cells")
    )
    counts = aggregate_columns(parsed, "field", aggregates, by=["file_name"])
    return counts.withColumn("failure_rate", try_divide("n_failed", "n_present"))


def csv_export_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the leads' working columns as CSV files with headers and return the data read back."""
    path = f"{out_dir or new_temp_path(spark, 'export')}/leads_csv"
    leads = read_table(spark, data_dir, "leads").select("record_id", *WORKING_COLUMNS)
    csv_files.write_csv(leads, path)
    return csv_files.read_csv(spark, path, leads.schema)
