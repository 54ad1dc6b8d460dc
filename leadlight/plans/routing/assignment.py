"""Assignment of high-priority prospects to agents in the same city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlight.operators.asof import aggregate_as_of
from leadlight.operators.leads import get_current_leads
from leadlight.operators.running import with_row_number, with_running_aggregates
from leadlight.operators.score_log import get_hot_prospects
from leadlight.policy import HIGH_PRIORITY_THRESHOLD
from leadlight.sources.storage import checkpointed
from leadlight.sources.tables import read_table


def assign(prospects: DataFrame, agents: DataFrame) -> DataFrame:
    """Assign each prospect (`prospect_id`, `city`, `score`) an `agent_id`, subject to capacity.

    Within each city, prospects are ranked by descending score and agents' open slots are numbered
    with a running sum. The prospect at rank n is assigned to the agent with slot n. Each prospect
    gets at most one agent, and a city's rows do not need to fit in a single task.
    """
    ranked_prospects = checkpointed(
        with_row_number(
            checkpointed(prospects), ["city"], [-col("score"), "prospect_id"]
        )
    )
    agent_slots = with_running_aggregates(
        agents.filter(col("available") & (col("open_slots") > 0)),
        ["city"],
        ["agent_id"],
        sums={"last_slot": col("open_slots").cast("decimal(38, 0)")},
    )
    min_columns = {"agent_id": col("agent_id")}
    assignments = aggregate_as_of(
        ranked_prospects,
        agent_slots,
        "city",
        "place",
        "last_slot",
        forward=True,
        minima=min_columns,
    )
    is_assigned = col("agent_id").isNotNull().alias("assigned")
    return assignments.select("prospect_id", "city", "score", is_assigned, "agent_id")


def assign_leads_to_agents(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_PRIORITY_THRESHOLD
) -> DataFrame:
    """Assign high-priority prospects to available agents, highest score first, up to capacity."""
    prospect_cities = get_current_leads(
        read_table(spark, data_dir, "leads"), "city"
    ).drop("record_id")
    hot_prospects = get_hot_prospects(
        read_table(spark, data_dir, "score_log"), threshold
    )
    return assign(
        hot_prospects.join(prospect_cities, "prospect_id", "left"),
        read_table(spark, data_dir, "agents"),
    )
