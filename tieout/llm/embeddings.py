"""Near-duplicate vector detection using product quantisation (PQ) and exact cosine verification.

Each distinct vector is routed to the inverted lists it probes. Within a list, table lookups on the
members' PQ codes prune almost all pairs, and the remaining candidates are verified in double
precision. Identical vectors are deduplicated first, oversized lists are tiled, and each task emits
counts and a spanning forest instead of pairs. This prevents large duplicate groups from causing
task skew or row explosion.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tieout.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    offsets_to_run_ids,
    concat_ranges,
)
from tieout.llm.batches import to_binary_array, flatten_bytes, to_list_array, share
from tieout.llm.clusters import assign_cluster_leaders
from tieout.llm.quantizers import VectorIndex
from tieout.llm.samples import bounded_sample
from tieout.llm.tiles import SpanningForest, map_tiles
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

_VECTORS_PER_STEP = 1024
_VALUES_PER_STEP = 2**18
# Each row is either a partial `links` count for a node or an edge from `node` to `other`.
_LINK_SCHEMA = "node bigint, other bigint, links bigint"


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    recall: float = 0.99,
    most_examples: int = 16_384,
) -> DataFrame:
    """Cluster near-duplicates and return each row's key, `n_links`, `component_id` and `kept` flag.

    Two rows are linked if their cosine similarity is at least `threshold` and their `within` values
    are equal and non-null. There are no false positives. `recall` is the approximate fraction of
    pairs found at the threshold, and is higher for more similar pairs. The index is trained on at
    most `most_examples` vectors and covers all vectors. `component_id` is the smallest key in the
    connected component, and the row with that key is kept.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. Duplicate rows are linked to each
    other and are all returned. Null keys are ignored when taking the minimum, so a row with a null
    key is kept only if its component has no non-null key.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    group = col(within) if within else lit(0)
    vectors = df.select(
        col(key).alias("key"), group.alias("group"), col(vector).alias("vector")
    )
    distinct_vectors = (
        vectors.filter(col("group").isNotNull() & _is_finite_nonzero(col("vector")))
        .groupBy("group", "vector")
        .agg(F.min("key").alias("leader"), count("*").alias("copies"))
    )
    nodes = stage(distinct_vectors.withColumn("node", monotonically_increasing_id()))

    links = stage(_search_neighbors(nodes, threshold, recall, most_examples))
    edges = links.dropna(subset="other").select(
        col("node").alias("a"), col("other").alias("b")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = assign_cluster_leaders(nodes.join(link_counts, "node", "left"), edges)

    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    cluster_lookup = LookupTable(
        clustered, "group", "vector", values=["leader", n_links]
    )
    leader = coalesce("leader", "key")
    return cluster_lookup.attach(vectors, "left").select(
        col("key").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        leader.alias("component_id"),
        leader.eqNullSafe(col("key")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _search_neighbors(
    nodes: DataFrame, threshold: float, recall: float, most_examples: int
) -> DataFrame:
    sizes = nodes.groupBy("group", size("vector").alias("dimensions")).count()
    largest = (
        sizes.select("count", "dimensions").orderBy(desc("count"), "dimensions").first()
    )
    if largest is None:
        return nodes.sparkSession.createDataFrame([], _LINK_SCHEMA)
    num_vectors, dimensions = largest
    examples = nodes.filter(size("vector") == dimensions).select("vector")
    sample = _ScaledVectors(
        bounded_sample(examples, most_examples)["vector"].combine_chunks()
    )
    index = share(
        VectorIndex(sample.directions(dimensions), num_vectors, threshold, recall)
    )

    # Groups with colliding hashes share inverted lists, but exact verification separates them.
    keyed = nodes.select(
        "node", "copies", "group", "vector", xxhash64("group").alias("scope")
    )
    cell_assignments = keyed.mapInArrow(
        lambda batches: _assign_to_cells(batches, index.value),
        f"{keyed.schema.toDDL()}, cell bigint, home bigint, probes array<bigint>, codes binary,"
        " error float",
    )
    return map_tiles(
        cell_assignments,
        ["scope", "cell"],
        lambda tiles, offsets: _link_tiles(tiles, offsets, index.value, threshold),
        _LINK_SCHEMA,
        visits=col("cell") != col("home"),
    )


class _ScaledVectors:
    """Matrix of row vectors, each scaled by a power of two to prevent overflow."""

    def __init__(self, vectors: pa.ListArray) -> None:
        self.lengths = vectors.value_lengths().to_numpy()
        values = np.zeros((len(vectors), self.lengths.max()))
        indices = offsets_to_run_ids(lengths_to_offsets(self.lengths)), concat_ranges(
            0, self.lengths
        )
        values[indices] = vectors.flatten().cast(pa.float64()).to_numpy()
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self._values = np.ldexp(values, -exponents)
        self._squares = np.einsum("ij,ij->i", self._values, self._values)

    def directions(self, dimensions: int) -> np.ndarray:
        """Return unit vectors padded or truncated to `dimensions`. Neither increases distances."""
        units = (self._values / np.sqrt(self._squares)[:, None]).astype(np.float32)[
            :, :dimensions
        ]
        return np.pad(units, [(0, 0), (0, dimensions - units.shape[1])])

    def cosines(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        dot_products = np.empty(len(left_rows))
        step = max(_VALUES_PER_STEP // self._values.shape[1], 1)
        for start in range(0, len(left_rows), step):
            a, b = (
                self._values[rows[start : start + step]]
                for rows in (left_rows, right_rows)
            )
            dot_products[start : start + step] = np.einsum("ij,ij->i", a, b)
        return dot_products / np.sqrt(
            self._squares[left_rows] * self._squares[right_rows]
        )


def _assign_to_cells(
    batches: Iterator[pa.RecordBatch], index: VectorIndex
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and probed `cell`. Only the `home` row has its codes and probes."""
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_STEP):
            nodes = batch[start : start + _VECTORS_PER_STEP]
            unit_vectors = _ScaledVectors(nodes["vector"]).directions(index.dimensions)
            row_ids, cells = index.probes(unit_vectors)
            offsets = find_equal_runs(row_ids)
            home_cells = cells[offsets[:-1]]
            codes, errors = index.encode(unit_vectors, home_cells)
            home_row_ids = pa.array(row_ids, mask=cells != home_cells[row_ids])
            code_offsets = np.arange(len(codes) + 1) * codes.shape[1]
            index_columns = {
                "cell": cells,
                "home": home_cells[row_ids],
                "probes": to_list_array(offsets, cells).take(home_row_ids),
                "codes": to_binary_array(code_offsets, codes.ravel()).take(
                    home_row_ids
                ),
                "error": pa.array(errors).take(home_row_ids),
            }
            node_columns = {
                name: nodes[name].take(row_ids) for name in nodes.schema.names
            }
            yield pa.record_batch(node_columns | index_columns)


def _link_tiles(
    tiles: pa.RecordBatch, offsets: np.ndarray, index: VectorIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    forest = SpanningForest(nodes)
    link_counts = np.zeros(len(tiles), np.int64)
    for start, end in pairwise(offsets.tolist()):
        a, b = (
            start + rows
            for rows in _find_similar_pairs(tiles[start:end], index, threshold)
        )
        forest.link(a, b)
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
    linked_rows = np.flatnonzero(link_counts)
    names = ["node", "other", "links"]
    yield pa.record_batch(
        [
            nodes[linked_rows],
            pa.nulls(len(linked_rows), pa.int64()),
            link_counts[linked_rows],
        ],
        names,
    )
    children, roots = forest.edges()
    yield pa.record_batch([children, roots, np.zeros_like(roots)], names)


def _find_similar_pairs(
    tile: pa.RecordBatch, index: VectorIndex, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of matching (member, query) pairs in the tile's inverted list."""
    cell = tile["cell"][0].as_py()
    nodes, home_cells, sides = (
        tile[name].to_numpy() for name in ("node", "home", "side")
    )
    member_rows = np.flatnonzero(home_cells == cell)
    if not len(member_rows):
        return member_rows, member_rows
    members = tile.take(member_rows)
    vectors = _ScaledVectors(tile["vector"])
    codes = flatten_bytes(members["codes"])[0].reshape(len(members), -1)
    queries = vectors.directions(index.dimensions)
    is_candidate = index.candidates(cell, queries, codes, members["error"].to_numpy())
    is_candidate &= sides[member_rows, None] == -sides

    # Vectors that probe each other's lists pair up twice. Count only the smaller node's query.
    distinct_cells, cell_indices = np.unique(home_cells, return_inverse=True)
    probed_cells = members["probes"].flatten().to_numpy()
    in_tile = np.isin(probed_cells, distinct_cells)
    probing_members = members["probes"].value_parent_indices().to_numpy()[in_tile]
    is_mutual_probe = np.zeros((len(members), len(distinct_cells)), bool)
    is_mutual_probe[
        probing_members, np.searchsorted(distinct_cells, probed_cells[in_tile])
    ] = True
    is_candidate &= (nodes < nodes[member_rows, None]) | ~is_mutual_probe[
        :, cell_indices
    ]

    member, query = np.nonzero(is_candidate)
    member = member_rows[member]
    groups = tile["group"].dictionary_encode().indices.to_numpy()
    is_comparable = (groups[member] == groups[query]) & (
        vectors.lengths[member] == vectors.lengths[query]
    )
    is_match = is_comparable & (vectors.cosines(member, query) >= threshold)
    return member[is_match], query[is_match]
