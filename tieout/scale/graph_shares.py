"""Task-local connected components over bounded chunks of edges, run within one Spark iteration."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_local_merge_targets(
    batches: Iterator[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate `target`: the lowest-hash (`draw`) node in its local component.

    Input edges have the columns `a`, `a_draw`, `b` and `b_draw`. Batches are buffered and processed
    as one chunk once their total row count exceeds `most_edges`.
    """
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) > most_edges:
            yield from _build_merge_candidates(pa.Table.from_batches(buffered_batches))
            buffered_batches = []
    if buffered_batches:
        yield from _build_merge_candidates(pa.Table.from_batches(buffered_batches))


def _build_merge_candidates(edges: pa.Table) -> list[pa.RecordBatch]:
    endpoints = pa.concat_tables(
        edges.select([endpoint, f"{endpoint}_draw"]).rename_columns(["node", "draw"])
        for endpoint in ("a", "b")
    )
    nodes = (
        endpoints.group_by(["node", "draw"])
        .aggregate([([], "count_all")])
        .sort_by("draw")
    )
    src, dst = (
        pc.index_in(edges[endpoint], nodes["node"]).to_numpy()
        for endpoint in ("a", "b")
    )
    targets = nodes.take(_min_node_per_component(src, dst, len(nodes)))
    candidate_cols = [
        nodes["node"],
        nodes["count_all"],
        targets["draw"],
        targets["node"],
    ]
    return pa.table(candidate_cols, ["node", "degree", "draw", "target"]).to_batches()


def _min_node_per_component(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest zero-based node index in each node's connected component."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
