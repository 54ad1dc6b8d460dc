"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from leadlight.llm.tables import ScratchDir
from leadlight.llm.tasks import Columns, map_groups
from leadlight.operators.joins import join_dimension

# Graphs with at most this many edges are solved in a single task, using a few megabytes of memory.
FINAL_EDGES = 100_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchDir,
    max_local_edges: int = FINAL_EDGES,
    depth: int = 0,
) -> DataFrame:
    """Return a materialized mapping from each `node` in `edges` (`a`, `b`) to its `component`.

    A component is identified by one of its nodes. Each round merges every node into the one with
    the lowest random priority among itself and its neighbours, shrinking the graph by a constant
    factor regardless of topology. High-degree nodes are safe because neighbours are only ever
    aggregated and joins are salted.
    """
    edges = scratch.store(edges.filter(col("a") != col("b")).distinct())
    if edges.count() <= max_local_edges:
        coalesced_df = edges.withColumn("part", lit(0)).coalesce(1)
        return scratch.store(
            map_groups(
                coalesced_df, ["part"], _label_nodes, "node long, component long"
            )
        )

    def get_priority(node_col: str):
        return struct(
            xxhash64(lit(depth), node_col).alias("draw"), col(node_col).alias("node")
        )

    parents_df = scratch.store(
        edges.union(edges.select("b", "a"))
        .groupBy(col("a").alias("node"))
        .agg(
            F.min(least(get_priority("a"), get_priority("b")))["node"].alias(
                "component"
            )
        )
    )
    contracted_df = relabel(relabel(edges, "a", parents_df), "b", parents_df)
    canonical_df = contracted_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    parent_components_df = connected_components(
        canonical_df, scratch, max_local_edges, depth + 1
    )
    return scratch.store(relabel(parents_df, "component", parent_components_df))


def relabel(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace node IDs in `node_col` with their component IDs. Unmatched nodes keep their ID."""
    labels_df = components_df.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labelled_df = join_dimension(df, labels_df, [node_col])
    return labelled_df.withColumn(node_col, coalesce("_label", node_col)).select(
        *df.columns
    )


def _label_nodes(edges: pa.Table) -> Columns:
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    labels = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        endpoints = labels[endpoints]
    return nodes, nodes[labels]
