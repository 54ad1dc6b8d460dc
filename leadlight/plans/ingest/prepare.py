"""Prepare a training table and staged streaming input files from raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadlight.operators.leads import is_stream_split, select_labelled_rows
from leadlight.plans.ingest.exports import unpack_exports
from leadlight.policy import SEED, N_STAGED_FILES
from leadlight.sources.csv_files import read_exports
from leadlight.sources.storage import cached, new_temp_path, working_folder
from leadlight.sources.tables import stage_files, write_table


def prepare_exports(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    n_files: int = N_STAGED_FILES,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled rows of CSV exports 70/30 by prospect and write both splits.

    Writes the training table to `<out_dir>/training` and stages the streaming split as `n_files`
    files in `<out_dir>/stream`. The CSV is parsed once. Prints each split's row count and first
    rows, and returns the written rows with the split name in the `side` column.
    """
    leads = select_labelled_rows(read_exports(spark, csv_path))
    is_stream = is_stream_split(leads, seed)
    with cached(leads):
        splits = {
            "training": write_table(leads.filter(~is_stream), f"{out_dir}/training"),
            "stream": stage_files(
                leads.filter(is_stream), f"{out_dir}/stream", n_files
            ),
        }
    for split, df in splits.items():
        print(f"{split}: {df.count()} rows in {out_dir}/{split}")
        df.show(5)
    training, stream = (
        df.withColumn("side", lit(split)) for split, df in splits.items()
    )
    return training.unionByName(stream)


def prepare_lead_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_files: int = N_STAGED_FILES,
) -> DataFrame:
    """Convert the archived exports into a training table and files staged for streaming."""
    with working_folder(spark, "exports") as work_dir:
        csv_path = unpack_exports(spark, data_dir, work_dir)
        return prepare_exports(
            spark, csv_path, out_dir or new_temp_path(spark, "prepared"), n_files
        )
