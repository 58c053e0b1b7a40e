"""Connected components and shortest path distances, implemented as iterative joins.

Each iteration is materialized to a scratch table, which truncates the query plan and limits recomputation after an
executor is lost.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.workspace import AppendOnlyTable, materialize


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the representative of the connected component that contains ``node``.

    ``edges`` has two node columns. Each iteration assigns pseudo-random priorities to the nodes, picks the
    top-priority node in each node's neighbourhood as its leader, and contracts the edges onto those leaders. This is
    expected to eliminate at least a quarter of the nodes, so the iteration count is logarithmic in the graph's size
    regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_normalise_edges(edges.toDF("a", "b")))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(
            _normalise_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )
        leader_mappings.append(leaders)

    labelled = nodes.withColumn("component", col(node))
    if not leader_mappings:
        return labelled
    # Compose the mappings in reverse order, so each table is only joined to smaller ones.
    final_leaders = leader_mappings.pop()
    while leader_mappings:
        final_leaders = _replace_with_leaders(
            leader_mappings.pop(), "leader", final_leaders
        )
    return _replace_with_leaders(labelled, "component", final_leaders)


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search for several sets of sources at once.

    ``memberships`` has columns ``(member, group)``; members of the same group are one hop apart. The search traverses
    the bipartite member-group graph, so large groups are never expanded into pairs. ``sources`` has columns
    ``(member, origin)``. For each ``member`` and each ``origin`` that reaches it, returns the minimum ``hops`` and
    the smallest source at that distance as ``nearest``.
    """
    memberships = memberships.toDF("member", "group")
    initial_frontier = sources.toDF("member", "origin").withColumns(
        {"hops": lit(0), "nearest": col("member")}
    )
    visited = AppendOnlyTable(sources.sparkSession)
    frontier = prev_frontier = visited.append(initial_frontier)
    num_origins = frontier.select("origin").distinct().count()
    min_aggs = F.min("hops").alias("hops"), F.min("nearest").alias("nearest")
    for hops in count(1):
        if frontier.isEmpty():
            return visited.read()
        if is_pruning_step(hops):
            visit_counts = (
                visited.read().filter(col("hops") < hops - 1).groupBy("member").count()
            )
            memberships = materialize(
                lookup(
                    memberships,
                    visit_counts.filter(col("count") == num_origins),
                    "member",
                    "anti",
                )
            )
        groups = memberships.join(frontier, "member").groupBy("group", "origin")
        candidates = lookup(
            memberships, groups.agg(F.min("nearest").alias("nearest")), "group"
        )
        # The graph is undirected, so any candidate that was already visited is in one of the last two frontiers.
        shortest = (
            union_by_name(
                candidates.withColumn("hops", lit(hops)), frontier, prev_frontier
            )
            .groupBy("member", "origin")
            .agg(*min_aggs)
        )
        frontier, prev_frontier = (
            visited.append(shortest.filter(col("hops") == hops)),
            frontier,
        )


def is_pruning_step(step: int) -> bool:
    """Return whether ``step`` is a power of two and at least 4.

    Pruning finished rows only at these steps keeps later iterations cheap while requiring few rewrites.
    """
    return step >= 4 and step.bit_count() == 1


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the top-priority node connected to it within any single Arrow batch of edges.

    The candidates always include all of a node's neighbours. Once few edges remain they cover its whole component,
    which avoids a long tail of small iterations. A task holds only one batch at a time.
    """

    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[endpoints.indices] = np.concatenate(
                [batch["a_priority"], batch["b_priority"]]
            )
            priority_order = np.argsort(priority)
            a, b = np.argsort(priority_order)[endpoints.indices].reshape(2, -1)

            # Union-find on nodes numbered by priority: link each edge's larger root to the smaller, then compress paths.
            root = np.arange(len(priority_order))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]

            leader = priority_order[root]
            columns = [
                endpoints.dictionary.take(priority_order),
                priority[leader],
                endpoints.dictionary.take(leader),
            ]
            yield pa.record_batch(columns, names=["node", "priority", "leader"])

    node_type = edges.schema["a"].dataType.simpleString()
    prioritised_edges = edges.withColumns(
        {
            f"{endpoint}_priority": xxhash64(lit(seed), endpoint)
            for endpoint in edges.columns
        }
    )
    candidates = prioritised_edges.mapInArrow(
        find_batch_leaders, f"node {node_type}, priority bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(min_by("leader", "priority").alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup(df, leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
