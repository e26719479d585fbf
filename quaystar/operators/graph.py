"""Iterative graph algorithms built on joins and aggregations, with a reliable checkpoint after each iteration.

Components are merged block by block (Tian et al., "From 'think like a vertex' to 'think like a graph'", 2013),
which takes far fewer iterations than propagating labels one edge per shuffle. The executor-side function is
self-contained, so executors do not need to import this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.execution import checkpoint_with_metrics, stage
from quaystar.operators.relational import aggregate, join_lookup, project

# Target number of edges per block.
BLOCK_EDGES = 2_000_000
# Number of PageRank propagation steps between checkpoints.
STEPS_PER_PASS = 5


def build_group_edges(memberships_df: DataFrame, node_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting nodes with equal values in the other columns of ``memberships_df``.

    Each node is linked to its group's minimum node, so a group of n needs n - 1 edges rather than all pairs.
    """
    keys = [column for column in memberships_df.columns if column != node_col]
    roots_df = aggregate(
        memberships_df, *keys, b=F.min(node_col), highest=F.max(node_col)
    ).where("b < highest")
    return (
        project(join_lookup(memberships_df, roots_df, keys, "inner"), a=node_col, b="b")
        .where("a <> b")
        .distinct()
    )


def connected_components(
    nodes_df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    block_size: int = BLOCK_EDGES,
) -> DataFrame:
    """Label each node with its connected ``component`` in the graph defined by ``edges_df`` (``a``, ``b``).

    In each iteration, every task finds the components within its partition of the edges and picks a leader for
    each. Leaders that share a node form the next, contracted graph. Picking leaders in a new random order each time
    shrinks any graph by a constant factor, so even a long chain needs only a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mapping_dfs = []
    for seed in count(1):
        # Rebalancing co-locates a node's edges, but splits those of a high-degree node across tasks.
        rebalanced_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        local_df = rebalanced_df.mapInArrow(
            _make_local_component_finder(seed, block_size), "node bigint, leader bigint"
        )
        # A node has at most one leader per block, which bounds the size of the collected sets.
        leaders_df, metrics = checkpoint_with_metrics(
            aggregate(local_df, "node", leaders=F.collect_set("leader")),
            undecided=F.count_if(F.size("leaders") > 1),
        )
        mapping_dfs.append(
            leaders_df.selectExpr("node AS component", "array_min(leaders) AS chosen")
        )
        if not metrics["undecided"]:
            break
        edges_df = (
            leaders_df.selectExpr("array_min(leaders) AS a", "explode(leaders) AS b")
            .where("a <> b")
            .distinct()
        )
    # Compose the node-to-leader mappings of all iterations in reverse, starting from the smallest.
    final_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        joined_df = mapping_df.join(final_df.toDF("chosen", "later"), "chosen", "left")
        final_df = project(joined_df, "component", chosen=F.coalesce("later", "chosen"))
    labelled_df = nodes_df.withColumn("component", F.col(node_col)).join(
        final_df, "component", "left"
    )
    return project(
        labelled_df, *nodes_df.columns, component=F.coalesce("chosen", "component")
    )


def _make_local_component_finder(
    seed: int, block_size: int
) -> Callable[[Iterator], Iterator]:
    """Build the ``mapInArrow`` function for :func:`connected_components`, which emits (node, leader) per block."""

    def find_block_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        # A bijective hash puts the nodes in a random order. From here on, nodes are identified by their index in it.
        hashes = endpoints.astype(np.uint64) + np.uint64(seed * 0x9E3779B9)
        for _ in range(2):
            hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(
                0x9E3779B97F4A7C15
            )
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(first_indices))
        a, b = node_indices.reshape(2, -1)
        # Union-find: attach each edge's higher root to the lower and compress paths, until no edge spans two trees.
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
            a, b = parent[a], parent[b]
        return pa.record_batch([nodes, nodes[parent]], names=["node", "leader"])

    def process_partition(batches: Iterator) -> Iterator:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= block_size:
                yield find_block_components(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield find_block_components(buffer)

    return process_partition


def shortest_distances(
    nodes_df: DataFrame, is_goal: Column, edges_df: DataFrame
) -> DataFrame:
    """Return each ``node`` with its shortest ``distance`` to any goal node, or null if none is reachable.

    ``edges_df`` has ``source``, ``target`` and a positive ``weight``, and must reference only the given nodes. Each
    iteration relaxes the incoming edges of the nodes whose distance just improved, until no distance changes.
    """
    distances_df = project(
        nodes_df, "node", distance=F.when(is_goal, 0.0), closer=is_goal
    )
    while True:
        frontier_df = edges_df.join(
            project(distances_df.where("closer"), "distance", target="node"), "target"
        )
        candidates_df = project(
            distances_df, "node", "distance", before="distance"
        ).unionByName(
            project(frontier_df, node="source", distance="distance + weight"),
            allowMissingColumns=True,
        )
        best_df = aggregate(
            candidates_df,
            "node",
            distance="min(distance)",
            closer="NOT min(distance) <=> min(before)",
        )
        distances_df, metrics = checkpoint_with_metrics(
            best_df, closer=F.count_if("closer")
        )
        if not metrics["closer"]:
            return distances_df.drop("closer")


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``outgoing`` and ``incoming`` weight and PageRank ``score``. Scores sum to 1.

    ``edges_df`` has ``source``, ``target`` and a positive ``weight``. Dangling nodes distribute their score evenly
    across all nodes. Stops when the total absolute score change in an iteration is below ``tolerance``.
    """
    edges_df = stage(edges_df, "edges").rows
    endpoints_df = edges_df.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
    )
    degrees = stage(
        aggregate(
            endpoints_df, "node", outgoing="sum(outgoing)", incoming="sum(incoming)"
        ),
        "degrees",
    )
    joined_df = edges_df.join(
        project(degrees.rows, "outgoing", source="node"), "source"
    )
    transitions_df = stage(
        project(joined_df, "source", "target", share=f"{damping}D * weight / outgoing"),
        "flows",
    ).rows
    num_nodes = max(degrees.count, 1)
    scores_df = project(degrees.rows, "node", "outgoing", score=F.lit(1 / num_nodes))
    teleport_mass = 1 - damping
    while True:
        base_df = project(
            scores_df,
            "node",
            "outgoing",
            before="score",
            score=F.lit(teleport_mass / num_nodes),
        )
        for _ in range(STEPS_PER_PASS):
            contribs_df = transitions_df.join(
                project(scores_df, "score", source="node"), "source"
            )
            union_df = base_df.unionByName(
                project(contribs_df, node="target", score="score * share"),
                allowMissingColumns=True,
            )
            scores_df = aggregate(
                union_df,
                "node",
                outgoing="max(outgoing)",
                before="max(before)",
                score="sum(score)",
            )
        scores_df, metrics = checkpoint_with_metrics(
            scores_df,
            moved=F.expr("sum(abs(score - before))"),
            total=F.sum("score"),
            stuck=F.expr("sum(if(outgoing = 0, score, 0))"),
        )
        scores_df = project(
            scores_df,
            "node",
            "outgoing",
            score=F.col("score") / (metrics["total"] or 1),
        )
        if (metrics["moved"] or 0) < tolerance:
            return degrees.rows.join(scores_df.drop("outgoing"), "node")
        teleport_mass = 1 - damping + damping * metrics["stuck"] / metrics["total"]
