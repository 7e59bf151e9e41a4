"""Iterative graph algorithms that run until convergence.

Each iteration is materialized to truncate its lineage, and deleted once the result is checkpointed.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tieout.functions.shapes import explode_rows
from tieout.scale.graph_shares import compute_local_merge_targets
from tieout.scale.lookups import HotKeys, LookupTable
from tieout.scratch import checkpoint, scratch_scope, stage

# Approximate number of edges that one task holds in memory.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` in undirected edges `(a, b)` with its `component` representative.

    In each iteration, every task computes local components over its own edges, and every node is
    contracted into the lowest-hash node that any task connected it to. The hash is salted per
    iteration, so a constant fraction of nodes is expected to be eliminated regardless of topology.
    Even a long chain takes O(log n) iterations, and the edge count never grows (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    with scratch_scope(edges.sparkSession):
        mappings: list[DataFrame] = []
        edges = stage(_simplify_edges(edges))
        while edge_count := edges.count():
            targets = _select_merge_targets(
                edges.coalesce(_get_task_count(edge_count)), len(mappings)
            )
            if edge_count <= EDGES_PER_TASK:
                mappings.append(
                    targets.select("node", col("target").alias("component"))
                )
                break
            mapping = LookupTable(targets, "node", counted_by="degree")
            mappings.append(
                mapping.table.select("node", col("target").alias("component"))
            )
            for endpoint in ("a", "b"):
                mapped_edges = mapping.attach(edges.withColumnRenamed(endpoint, "node"))
                edges = mapped_edges.withColumnRenamed("target", endpoint).select(
                    "a", "b"
                )
            edges = stage(_simplify_edges(edges))

        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            component_lookup = LookupTable(
                components.toDF("component", "merged_into"), "component"
            )
            final_component = coalesce("merged_into", "component").alias("component")
            components = component_lookup.attach(mapping, "left").select(
                "node", final_component
            )
        return checkpoint(components)


def _get_task_count(edge_count: int) -> int:
    return max(math.ceil(edge_count / EDGES_PER_TASK), 1)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()


def _select_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Return each `node` with its `degree` and its merge `target` for this iteration."""
    hash_cols = {
        f"{endpoint}_draw": xxhash64(lit(salt), endpoint) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.withColumns(hash_cols).mapInArrow(
        partial(compute_local_merge_targets, most_edges=EDGES_PER_TASK),
        f"node {node_type}, degree bigint, draw bigint, target {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.sum("degree").alias("degree"), min_by("target", "draw").alias("target")
    )


def earliest_arrivals(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest `day` each `node` is reachable from the `(node, day)` rows in `starts`.

    A temporal edge `(node, target, day)` can be traversed only on its day, and only if its source
    node was reached on or before that day. Each iteration traverses the frontier's outgoing edges
    and prunes those that are no longer traversable. When a node has one incoming path left, its
    outgoing edges are concatenated with that path (path doubling), so a chain takes O(log n)
    iterations.
    """
    with scratch_scope(edges.sparkSession):
        # Each path has a departure day and an arrival day. Traversed paths have a null `node`.
        traversed = starts.select(
            col("node").alias("target"), col("day").alias("arrives")
        )
        pending = edges.select("node", "target", col("day").alias("leaves"))
        pending = pending.withColumn("arrives", col("leaves")).distinct()
        paths = stage(pending.unionByName(traversed, allowMissingColumns=True))
        hot_nodes = HotKeys.among(paths, ["node"])
        frontiers = [paths.filter("node IS NULL")]
        while not frontiers[-1].isEmpty():
            paths = stage(_advance(paths, hot_nodes))
            frontiers.append(paths.filter("node IS NULL"))
        arrivals = reduce(DataFrame.unionByName, frontiers).groupBy(
            col("target").alias("node")
        )
        return checkpoint(arrivals.agg(F.min("arrives").alias("day")))


def _advance(ways: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Advance the frontier one step, returning newly traversed paths and feasible pending ones."""
    is_pending = col("node").isNotNull()
    incoming_path = when(is_pending, struct("arrives", "node", "leaves"))
    node_states = ways.groupBy("target").agg(
        F.min(when(~is_pending, col("arrives"))).alias("reached"),
        F.min(incoming_path).alias("earliest"),
        (F.min(incoming_path) == F.max(incoming_path)).alias("is_only"),
    )
    joined = hot_nodes.join(
        ways.filter(is_pending), node_states.withColumnRenamed("target", "node")
    )

    is_traversed = col("reached") <= col("leaves")
    has_one_incoming = col("is_only")
    source = (
        when(is_traversed, None)
        .when(has_one_incoming, col("earliest.node"))
        .otherwise(col("node"))
    )
    departure = when(has_one_incoming, col("earliest.leaves")).otherwise(col("leaves"))
    feasible_paths = joined.filter(
        is_traversed | (col("earliest.arrives") <= col("leaves"))
    )
    path = {
        "node": source,
        "target": col("target"),
        "leaves": departure,
        "arrives": col("arrives"),
    }
    # Keep a traversed path's source marked as reached: other edges may just have been rewired to it.
    source_arrival = path | {
        "target": when(is_traversed, col("node")),
        "arrives": col("reached"),
    }
    next_paths = feasible_paths.select(explode_rows([path, source_arrival]))
    return next_paths.filter(
        col("target").isNotNull() & ~col("node").eqNullSafe(col("target"))
    )


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each `node` in the `(node, parent)` rows with itself and every transitive `ancestor`.

    A parent that is not itself a node ends the chain, and cycles are traversed once. The depth
    covered doubles with each iteration.
    """
    nodes = parents.select(col("node").alias("parent"))
    valid_edges = parents.join(nodes, "parent", "left_semi").select("node", "parent")
    pairs = parents.select("node", col("node").alias("ancestor")).union(valid_edges)
    while True:
        two_hop_paths = pairs.toDF("node", "via").join(
            pairs.toDF("via", "ancestor"), "via"
        )
        # A pair from the previous iteration always has a path where `via` equals `node`.
        is_new = bool_and(col("via") != col("node")).alias("is_new")
        expanded_pairs = checkpoint(
            two_hop_paths.groupBy("node", "ancestor").agg(is_new)
        )
        pairs = expanded_pairs.drop("is_new")
        if expanded_pairs.filter("is_new").isEmpty():
            return pairs
