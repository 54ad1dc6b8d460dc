"""Salted joins between rows and their group aggregates, for heavily skewed keys.

The number of salt buckets per group is computed once and stored on each row as `n_salts`. Any
aggregate that also groups by `n_salts` can then be joined back without recomputing group sizes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, explode, lit, pmod, sequence

# Target rows per salt bucket. Buckets grow beyond this if too many groups would be split.
PART_ROWS = 2**12
MOST_SPLIT_GROUPS = 2**18


def with_salts(
    rows: DataFrame, groups: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Add `n_salts` to both tables. `groups` must be materialized, with group sizes in `n_rows`.

    Only skewed groups are broadcast. Each holds over 1 / `MOST_SPLIT_GROUPS` of the counted rows,
    so there are fewer than `MOST_SPLIT_GROUPS` of them regardless of table size.
    """
    total = groups.agg(F.sum("n_rows")).first()[0] or 0
    n_salts = ceil(col("n_rows") / max(PART_ROWS, total / MOST_SPLIT_GROUPS)).cast(
        "int"
    )
    groups = groups.withColumn("n_salts", n_salts).drop("n_rows")
    skewed_groups = broadcast(groups.filter(col("n_salts") > 1).select(*on, "n_salts"))
    return [rows.join(skewed_groups, list(on), "left").fillna({"n_salts": 1}), groups]


def join_salted(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Salt `rows` with a hash of the `by` column and join to `groups`, replicated once per salt.

    `on` must include `n_salts`.
    """
    n_salts = col("n_salts")
    salted = rows.withColumn("_salt", pmod(F.hash(by), n_salts))
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
