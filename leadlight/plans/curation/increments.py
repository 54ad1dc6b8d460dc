"""Time-based splitting of a backlog into incremental batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Split `df` into up to `n_batches` equal-width ranges of `time_col`, oldest first.

    Rows with a null timestamp go in the last batch. Batches are simple range filters, so each scans
    only its own part of a table that is partitioned or clustered by time.
    """
    batches, timestamp = [], col(time_col)
    min_time, max_time = df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    if min_time != max_time:
        min_time, max_time = datetime.fromisoformat(min_time), datetime.fromisoformat(
            max_time
        )
        for end in sorted(
            {
                min_time + (max_time - min_time) // n_batches * i
                for i in range(1, n_batches)
            }
        ):
            upper_bound = lit(end.isoformat()).cast("timestamp_ntz")
            batches.append(df.filter(timestamp <= upper_bound))
            df = df.filter((timestamp > upper_bound) | timestamp.isNull())
    return [*batches, df]
