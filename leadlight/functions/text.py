"""Column expressions for free-text form answers."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces; false for null."""
    return trim(text).eqNullSafe("")


def is_yes(answer: Column) -> Column:
    """Check whether the answer is 'yes', ignoring case and surrounding spaces; false for null."""
    return lower(trim(answer)).eqNullSafe("yes")
