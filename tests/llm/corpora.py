"""Helpers for building small synthetic test corpora."""

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document digest rank kept row_no word key owner page length piece start shingles draw "
    "component shared lang_pred score findings spans _block _salt"
).split()


def generate_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate `count` random words of 2 to 11 letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[pos : pos + n_deleted] = generate_words(rng, n_inserted)
    return edited


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' own, and coalesce to at most three partitions."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame and apply `add_conflicting_columns`."""
    return add_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (page_id, url, html) DataFrame and apply `add_conflicting_columns`."""
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
