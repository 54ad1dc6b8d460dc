"""Decoding of lead snapshots that arrive as JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from leadlight.schema import BIGINT, DOUBLE, TEXT, WORKING_TYPES

# Variant types accepted for each numeric column type. VOID represents JSON null.
_ACCEPTED_TYPES = {
    BIGINT: ("VOID", "BIGINT"),
    DOUBLE: ("VOID", "BIGINT", "DECIMAL", "DOUBLE"),
}
# Numeric fields are parsed as variants so their types can be validated before casting.
_RAW_PAYLOAD_SCHEMA = ", ".join(
    f"{name} {'string' if data_type == TEXT else 'variant'}"
    for name, data_type in WORKING_TYPES.items()
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON `payload` column, adding a `status` and the 13 working schema columns.

    The status is 'unreadable' if the payload is not exactly one JSON object, 'mistyped' if a
    numeric field holds a non-null value of the wrong type, and 'ok' otherwise. The working columns
    are populated only for 'ok' rows. Missing keys become null and unknown keys are ignored.
    """
    # The parser silently ignores content after the first complete value. To detect it, parse
    # `[payload, checksum]`: the checksum is at index 1 only if there is no trailing content.
    checksum = xxhash64("payload")
    envelope = concat(lit("["), "payload", lit(","), checksum.cast("string"), lit("]"))
    is_single_value = try_variant_get("_envelope", "$[1]", "bigint") == checksum
    raw_fields = try_variant_get("_envelope", "$[0]", f"struct<{_RAW_PAYLOAD_SCHEMA}>")

    raw = col("_raw")
    status = when(raw.isNull(), "unreadable")
    for name, data_type in WORKING_TYPES.items():
        if data_type in _ACCEPTED_TYPES:
            status = status.when(
                ~_variant_type_name(raw[name]).isin(*_ACCEPTED_TYPES[data_type]),
                "mistyped",
            )
    fields = {
        name: when(col("status") == "ok", raw[name].try_cast(data_type))
        for name, data_type in WORKING_TYPES.items()
    }
    return (
        messages.withColumn("_envelope", try_parse_json(envelope))
        .withColumn("_raw", when(is_single_value, raw_fields))
        .withColumn("status", status.otherwise("ok"))
        .withColumns(fields)
        .drop("_envelope", "_raw")
    )


def _variant_type_name(variant: Column) -> Column:
    """Return a variant's type name, without decimal precision and scale."""
    return substring_index(schema_of_variant(variant), "(", 1)
