"""Connected components of a graph of documents.

Edges are partitioned into blocks of bounded size, and each block is contracted within a task.
Components that span blocks are merged with the large-star and small-star operations from
Kiveris et al., "Connected Components in MapReduce and Beyond".
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from wattwarden.llm.tables import ScratchSpace, with_group_totals


def _contract_block(block: pa.Table) -> pa.Table:
    """Connect each node directly to the smallest node in its component within the block."""
    endpoints = np.stack([block["node"].to_numpy(), block["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "other": nodes[parent[is_child]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    neighbour_range = edges_by_node.agg(
        F.min("other").alias("low"), F.max("other").alias("high")
    )
    return neighbour_range.filter("low < node AND low < high").count() == 0


def _run_star_round(edges: DataFrame) -> DataFrame:
    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return with_group_totals(
            df, ["node"], ["other"], at_least=1, low=F.min("other")
        )

    larger_neighbours = with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    large_star = larger_neighbours.selectExpr(
        "other AS node", "least(node, low) AS other"
    )
    small_star = with_min_neighbour(large_star)
    return small_star.selectExpr(
        "if(other = low, node, other) AS node", "low AS other"
    ).distinct()


def connected_components(links: DataFrame, block_links: int = 200_000) -> DataFrame:
    """Return ``doc_id, component_id`` for each linked document except its component's smallest.

    ``links`` is an undirected edge list with two ID columns and should already be materialised.
    """
    scratch = ScratchSpace(links.sparkSession, "components")
    edges = links.toDF("node", "other")
    num_blocks = edges.count() // block_links + 1
    stars = None
    while True:
        block = pmod(xxhash64("node", "other"), lit(num_blocks))
        grouped = edges.withColumn("block", block).groupBy("block")
        contracted = grouped.applyInArrow(_contract_block, "node long, other long")
        stars = (
            scratch.keep(contracted)
            if stars is None
            else scratch.replace(stars, contracted)
        )
        if _is_star_forest(stars):
            return stars.toDF("doc_id", "component_id").distinct()
        edges = _run_star_round(stars)
