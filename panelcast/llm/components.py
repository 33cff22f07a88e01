"""Connected components of an edge list, computed by iterative graph contraction."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored

# Most edges form stars around their smallest node, which ranking by node ID contracts at once.
# Each later round uses a new random ranking, so even a chain shrinks by a constant factor per round.
_UNHASHED_ROUNDS = 2


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to n - 1 to the smallest node in their component, within a single task.

    This lets a task emit one edge per node, to its root, instead of every pair it found.
    """
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node in edges (`node`, `other`), ignoring self-loops.

    Each round labels every node with its lowest-ranked neighbour, itself included, and relabels the
    edges to match, until no edges remain. This takes O(log n) rounds of aggregations and joins, so
    no task ever holds a whole component or adjacency list in memory. Each component is identified
    by one of its nodes.
    """
    edges = stored(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = stored(_select_representatives(edges, len(mappings)))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping), "other", mapping
        )
        edges = stored(_normalize_edges(relabelled))
        mappings.append(mapping)

    # Compose the mappings in reverse order so the largest one is joined only once.
    final_mapping = mappings.pop() if mappings else edges.toDF("old", "new")
    for mapping in reversed(mappings):
        final_mapping = _relabel_nodes(mapping, "new", final_mapping)
    return final_mapping.toDF("node", "component")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's component.

    `nodes` must be materialized and have the columns `node` and `first_id`.
    """
    members = stored(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    min_ids = stored(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_ids = members.join(min_ids, "component").select("node", "component_id")
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, round_no: int) -> DataFrame:
    def rank_node(column: str) -> Column:
        rank = (
            F.col(column)
            if round_no < _UNHASHED_ROUNDS
            else F.xxhash64(F.lit(round_no), column)
        )
        return F.struct(rank.alias("rank"), F.col(column).alias("name"))

    min_endpoint = F.least(rank_node("node"), rank_node("other")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("old"), min_endpoint
    )
    return endpoints.groupBy("old").agg(
        F.min_by("first.name", "first.rank").alias("new")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)
