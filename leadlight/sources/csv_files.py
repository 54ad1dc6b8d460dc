"""Typed reads, line-level validation and lossless writes for CSV lead exports.

Cells are always read as strings and cast afterwards, because Spark's typed CSV reader accepts
numbers such as `1,240` or `4d`, and its malformed-row modes only check the columns a query selects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_csv,
    inline,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from leadlight.schema import BIGINT, DOUBLE, FIELD_TYPES, NUMERIC_FIELDS, TEXT

_CELLS_SCHEMA = ", ".join(f"{name} string" for name in FIELD_TYPES)

# Quotes are escaped only by doubling, so backslashes are literal characters.
_BASE_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}
_TRIMMED_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
_VERBATIM_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A delimiter containing a newline never matches within a line, so each line is read as one cell.
_WHOLE_LINE_CSV_OPTIONS = {"lineSep": "\n", "sep": "\x1f\n", "quote": "", "escape": ""}

_NUMBER_PATTERNS = {
    BIGINT: r"\A[+-]?[0-9]+\z",
    DOUBLE: r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z",
}
_QUOTED_TEXT_PATTERN = r'[ \t]*+(?:"[^"]*+")++'
_QUOTED_CELL_PATTERN = f"(^|,){_QUOTED_TEXT_PATTERN}"
_CELL_PATTERN = f"(?:{_QUOTED_TEXT_PATTERN})?+[^,]*+"
_DECLARED_CELLS_PATTERN = (
    rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,{len(FIELD_TYPES) - 1}}}"
)
# The parser has a limit of 20,480 columns, so lines longer than this many bytes are truncated to
# the declared fields before parsing.
_LONG_LINE_BYTES = 20_000
_CONTROL_CHARS_ONLY_PATTERN = r"\A[ \t]*([\x00-\x20]*?)[ \t]*\z"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into the 37 declared fields, matched by position.

    Headers and lines with no visible characters are skipped, and unquoted cells are trimmed.
    Empty, missing and uncastable cells become null. Any number of extra cells is ignored.
    """
    lines = (
        spark.read.options(header=True, **_WHOLE_LINE_CSV_OPTIONS)
        .schema("line string")
        .csv(path)
    )
    # `inline` blocks predicate pushdown, which would otherwise reparse the line for each filter.
    cells = lines.select(inline(array(split_cells(col("line")))))
    return cells.select(*(cast_cell(cells[name], name) for name in FIELD_TYPES))


def cast_cell(cell: Column, field: str) -> Column:
    """Cast a string cell to the field's declared type, returning null for invalid values."""
    data_type = FIELD_TYPES[field]
    if data_type == TEXT:
        return cell.alias(field)
    return when(
        cell.rlike(_NUMBER_PATTERNS[data_type]), cell.try_cast(data_type)
    ).alias(field)


def has_type_mismatch(cells: Column, field: str) -> Column:
    """Check whether the field's cell is non-null but cannot be cast to its declared type."""
    return cells[field].isNotNull() & cast_cell(cells[field], field).isNull()


def filter_data_lines(archive: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a line archive (`line_no`, `line`)."""
    return archive.filter((col("line_no") != 1) & col("line").rlike(r"\S"))


def split_cells(line: Column) -> Column:
    """Parse the first 37 cells of a line into a struct of strings."""
    is_long = octet_length(line) > _LONG_LINE_BYTES
    truncated = when(
        is_long, regexp_extract(line, _DECLARED_CELLS_PATTERN, 0)
    ).otherwise(line)
    return from_csv(truncated, _CELLS_SCHEMA, _TRIMMED_CSV_OPTIONS)


def count_cells(line: Column) -> Column:
    """Count the cells in a line, including empty ones. Quoted commas are not delimiters."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_CELL_PATTERN, "$1")
    )
    return size(split(unquoted.otherwise(line), ","))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each `line`, adding `cells`, `n_cells`, `status` and the first `bad_field`.

    The status is the first match among 'too_few_cells', 'too_many_cells', 'bad_value' and 'ok'.
    """
    n_cells = col("n_cells")
    n_expected = len(FIELD_TYPES)
    bad_fields = (
        when(has_type_mismatch(col("cells"), name), name) for name in NUMERIC_FIELDS
    )
    status = (
        when(n_cells < n_expected, "too_few_cells")
        .when(n_cells > n_expected, "too_many_cells")
        .when(col("bad_field").isNotNull(), "bad_value")
        .otherwise("ok")
    )
    return (
        lines.withColumn("cells", split_cells(col("line")))
        .withColumn("n_cells", count_cells(col("line")))
        .withColumn("bad_field", when(n_cells == n_expected, coalesce(*bad_fields)))
        .withColumn("status", status)
    )


def unpack_archive(archive: DataFrame, path: str) -> str:
    """Restore a line archive to a directory of CSV files and return its path.

    Each task writes its partition byte for byte with its own header, so a large export is split
    into many files without a shuffle. The only exception is a line consisting solely of control
    characters, which is quoted because it would otherwise be read as blank.
    """
    # The lower 33 bits of this id are the zero-based row number within the partition.
    is_first_row = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    header = when(is_first_row, ",".join(FIELD_TYPES))
    line = regexp_replace("line", _CONTROL_CHARS_ONLY_PATTERN, '"$1"')
    output_lines = filter_data_lines(archive).select(concat_ws("\n", header, line))
    output_lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return path


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers. Round-trips through `read_csv`, except empty strings become null."""
    df.write.mode("overwrite").options(header=True, **_VERBATIM_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, including multiline cells. Malformed rows raise an error."""
    reader = spark.read.options(
        header=True, multiLine=True, mode="FAILFAST", **_VERBATIM_CSV_OPTIONS
    )
    return reader.schema(schema).csv(path)
