"""As-of joins implemented with a union and running aggregates.

Joining on a key and filtering on time produces a per-key Cartesian product, which is quadratic for
a highly active prospect. Instead, both sides are unioned and sorted by time, and each left row
(the probe) takes the running aggregates at its own position.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from leadlight.operators.running import with_running_aggregates


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    join_key: str,
    probe_time_col: str,
    event_time_col: str,
    *,
    forward: bool = False,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over same-key events at or before each probe row (at or after if `forward`).

    `sums`, `maxima` and `minima` map output column names to expressions over `events`. Null keys
    and null timestamps never match. Unmatched rows get 0 for sums and null for maxima and minima.
    """
    sums, maxima, minima = sums or {}, maxima or {}, minima or {}
    tagged_events = events.dropna(subset=[join_key, event_time_col]).select(
        col(join_key).alias("_key"),
        col(event_time_col).alias("_at"),
        lit(False).alias("_is_probe"),
        xxhash64(*events.columns).alias("_spread"),
        *(value.alias(name) for name, value in {**sums, **maxima, **minima}.items()),
    )
    tagged_probes = probes.withColumns(
        {
            "_key": when(col(probe_time_col).isNotNull(), col(join_key)),
            "_at": col(probe_time_col),
            "_is_probe": lit(True),
            "_spread": xxhash64(*probes.columns),
        }
    )
    # On timestamp ties, events are processed before probes in either direction. `_spread` is a
    # tiebreaker that lets many rows with the same key and timestamp be split into blocks.
    timeline = with_running_aggregates(
        tagged_probes.unionByName(tagged_events, allowMissingColumns=True),
        ["_key"],
        ["_at", col("_is_probe") != forward, "_spread"],
        reverse=forward,
        sums={name: coalesce(name, lit(0)) for name in sums},
        maxima={name: name for name in maxima},
        minima={name: name for name in minima},
    )
    return timeline.filter("_is_probe").drop("_key", "_at", "_is_probe", "_spread")


def with_first_contact(
    df: DataFrame, start_time_col: str, contacts: DataFrame
) -> DataFrame:
    """Add `first_contact_at`, the prospect's first agent contact at or after `start_time_col`."""
    return aggregate_as_of(
        df,
        contacts.select("prospect_id", "contacted_at").distinct(),
        "prospect_id",
        start_time_col,
        "contacted_at",
        forward=True,
        minima={"first_contact_at": col("contacted_at")},
    )
