"""Upserts of new snapshots and late-arriving labels into stored leads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from leadlight.operators.asof import with_first_contact
from leadlight.operators.joins import broadcast_if_small, join_null_safe
from leadlight.operators.leads import get_current_leads
from leadlight.operators.rows import get_latest_per_key
from leadlight.parallel import run_parallel_steps
from leadlight.plans.curation.increments import split_by_time
from leadlight.schema import (
    LABEL,
    TABLE_SCHEMAS,
    WORKING_COLUMNS,
    WORKING_SCHEMA,
    to_ddl,
)
from leadlight.sources.incremental import KeyedTable
from leadlight.sources.storage import checkpointed, new_temp_path
from leadlight.sources.tables import read_table

# Sort key that orders messages from oldest to newest; a null event time sorts first.
_RECENCY_ORDER = ("event_time", "message_id")
_STATE_SCHEMA = f"{to_ddl(WORKING_SCHEMA)}, message_id bigint, outcome string, event_time timestamp_ntz"


class ProspectStateTable:
    """A persistent table of each prospect's current working columns.

    Each row records its source message, so merges are idempotent and feed batches can be applied
    in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _STATE_SCHEMA, ["prospect_id"])

    def start_from(self, leads: DataFrame) -> None:
        """Initialise the table with each prospect's current lead. No-op if it already exists."""
        value_cols = [name for name in WORKING_COLUMNS if name != "prospect_id"]
        initial_metadata = {
            "message_id": lit(None).cast("bigint"),
            "event_time": lit(None).cast("timestamp_ntz"),
            "outcome": lit("kept"),
        }
        self._table.apply(
            0, get_current_leads(leads, *value_cols).withColumns(initial_metadata)
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert each prospect's latest message, unless the stored one is at least as recent."""
        keyed_messages = messages.dropna(subset="prospect_id").select(
            *WORKING_COLUMNS, *_RECENCY_ORDER
        )
        latest_messages = checkpointed(
            get_latest_per_key(keyed_messages, ["prospect_id"], _RECENCY_ORDER)
        )
        stored_state = self._table.rows_of(latest_messages).select(
            "prospect_id",
            struct(*_RECENCY_ORDER).alias("stored_recency"),
            (col("outcome") != "inserted").alias("was_a_lead"),
        )
        is_newer = col("stored_recency").isNull() | (
            struct(*_RECENCY_ORDER) > col("stored_recency")
        )
        outcome = when(col("was_a_lead"), "updated").otherwise("inserted")
        upserts = latest_messages.join(stored_state, "prospect_id", "left").filter(
            is_newer
        )
        self._table.apply(
            self._table.next_batch_id(), upserts.withColumn("outcome", outcome)
        )

    def read(self) -> DataFrame:
        """Return each prospect's working columns, source `message_id` and `outcome`."""
        return self._table.read().drop("event_time")


def upsert_leads_from_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the feed in batches into a persistent table of each prospect's current state.

    `outcome` is 'kept' for prospects found only in the leads, 'inserted' for those found only in
    the feed, and 'updated' for those in both.
    """
    state_table = ProspectStateTable(
        spark, f"{out_dir or new_temp_path(spark, 'upsert')}/prospects"
    )
    state_table.start_from(read_table(spark, data_dir, "leads"))
    feed = read_table(spark, data_dir, "lead_feed")
    for messages in split_by_time(feed, "arrived_at", n_batches):
        state_table.merge(messages)
    return state_table.read()


def get_relabelled_leads_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the copy of the leads table maintained by `backfill_contact_labels`."""
    return KeyedTable(
        spark, f"{out_dir}/leads", to_ddl(TABLE_SCHEMAS["leads"]), ["record_id"]
    )


def compute_corrected_labels(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the label corrected by `contacts`, `first_contact_at` and `changed` by `record_id`."""
    lead_labels = leads.select("record_id", "prospect_id", "created_at", LABEL)
    has_contact = col("first_contact_at").isNotNull()
    return with_first_contact(lead_labels, "created_at", contacts).select(
        "record_id",
        when(has_contact, 1).otherwise(col(LABEL)).alias(LABEL),
        "first_contact_at",
        (has_contact & ~col(LABEL).eqNullSafe(1)).alias("changed"),
    )


def backfill_contact_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label a lead positive if its prospect contacted an agent at or after the lead's creation.

    The first run writes a copy of the leads. Every run upserts only the rows that are new or whose
    label changed. Returns each lead's label, its first contact time, and whether the label differs
    from the one in the warehouse.
    """
    leads = read_table(spark, data_dir, "leads")
    corrected_labels = compute_corrected_labels(
        leads, read_table(spark, data_dir, "agent_contacts")
    )
    target_table = get_relabelled_leads_table(
        spark, out_dir or new_temp_path(spark, "backfill")
    )
    labels, _ = run_parallel_steps(
        spark,
        lambda: checkpointed(corrected_labels),
        lambda: target_table.apply(0, leads),
    )

    stored_labels = target_table.read().select("record_id", LABEL)
    changed_labels = checkpointed(
        join_null_safe(
            labels.select(*stored_labels.columns),
            stored_labels,
            stored_labels.columns,
            "left_anti",
        )
    )
    updates = leads.drop(LABEL).join(broadcast_if_small(changed_labels), "record_id")
    target_table.apply(target_table.next_batch_id(), updates)
    return labels
