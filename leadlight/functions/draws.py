"""Deterministic, hash-based random values for sampling and splitting.

`randomSplit` and `rand` depend on partitioning, so a change in file layout moves rows between
splits. Hashing the key gives the same value across runs, file layouts and task retries, and
requires no sort or shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from leadlight.policy import SEED

_DOUBLE_BITS = 53


def draw(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    hashed = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def prospect_random_value(salt: str, *row_key_cols: str, seed: int = SEED) -> Column:
    """Return a random value keyed on `prospect_id`, or on `row_key_cols` when the ID is null."""
    return when(
        col("prospect_id").isNotNull(), draw(salt, "prospect_id", seed=seed)
    ).otherwise(draw(salt, *row_key_cols, seed=seed))


def assign_canary_arm(traffic_pct: Column, seed: int = SEED) -> Column:
    """Assign `traffic_pct` percent of prospects to 'challenger' and the rest to 'champion'.

    Rows with a null `prospect_id` always get 'champion'. Each prospect's random value is fixed, so
    increasing `traffic_pct` never moves a prospect back to 'champion'.
    """
    is_sampled = draw("canary", "prospect_id", seed=seed) < traffic_pct / 100
    return when(col("prospect_id").isNotNull() & is_sampled, "challenger").otherwise(
        "champion"
    )
