"""SimHash near-duplicate detection, with candidate pruning based on the pigeonring principle.

The 64 bits form a ring of d + 1 segments. If two fingerprints are within Hamming distance d, there
is a starting segment from which every chain of consecutive segments stays within its proportional
share of d (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).
The chain's leading segments form the bucket keys in Spark, and the full chain is verified within
each task. Larger corpora use more segments per key to keep collisions between unrelated
fingerprints rare. This affects only the cost, not which pairs are found.

Fingerprints are deduplicated first, skewed buckets are split into tiles, and each task returns a
spanning forest instead of all pairs. A large duplicate group therefore causes neither task skew nor
row explosion.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tieout.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges
from tieout.llm.batches import flatten_bytes, make_text_udf
from tieout.llm.clusters import assign_cluster_leaders
from tieout.llm.columns import document_hashes, deduplicate_by_keys, utf8_bytes
from tieout.llm.tiles import SpanningForest, map_tiles
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

FINGERPRINT_BITS = 64
SEED = 42
# Assumed cost, in comparisons, of indexing a fingerprint under one additional key.
_COMPARISONS_PER_KEY = 50
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text with fewer than `shingle_words`
    words is treated as one shingle. Null texts and texts without words hash to 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_text_udf(kernel, "bigint")(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's key, `fingerprint` and the `component_id` of its near-duplicate group.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest key in the connected component. Null and empty texts share a
    fingerprint and so form one group. Duplicate rows are preserved, and null keys sort last.
    """
    groups = _cluster_documents(docs, key, text, shingle_words, max_distance)
    return groups.select(
        col("document.key").alias(key),
        col("node").alias("fingerprint"),
        col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep only the row with the smallest key in each `find_near_duplicate_groups` group.

    All columns pass through unchanged. Rows with the same key and text are deduplicated.
    """
    groups = _cluster_documents(docs, key, text, shingle_words, max_distance)
    leaders = groups.filter(col("document") == col("leader")).select("document.*")
    # Plain numeric join keys let the join reuse the deduplication shuffle.
    join_keys = ["key_hash", "text_hash"]
    leader_keys = (
        leaders.select(xxhash64("key"), "text_hash").toDF(*join_keys).distinct()
    )
    hashed_docs = docs.select(*document_hashes(key, text), struct("*")).toDF(
        *join_keys, "row"
    )
    return (
        deduplicate_by_keys(hashed_docs, *join_keys)
        .join(leader_keys, join_keys, "left_semi")
        .select("row.*")
    )


def _document_sort_key(key: str, text: str) -> Column:
    """Build a struct that identifies a document and sorts by key with nulls last."""
    fields = {"keyless": isnull(key), "key": col(key), "text_hash": xxhash64(text)}
    return struct(*(field.alias(name) for name, field in fields.items())).alias(
        "document"
    )


def _cluster_documents(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each `document` with its fingerprint as `node` and its cluster `leader`."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    hashed_docs = stage(
        docs.select(
            _document_sort_key(key, text),
            compute_simhash(text, shingle_words).alias("node"),
        )
    )
    nodes = stage(
        hashed_docs.groupBy("node").agg(
            F.min("document").alias("leader"), count("*").alias("copies")
        )
    )
    edges = link_fingerprints(nodes, max_distance)
    leaders = LookupTable(
        assign_cluster_leaders(nodes, edges),
        "node",
        values=["leader"],
        counted_by="copies",
    )
    return leaders.attach(hashed_docs, "left").withColumn(
        "leader", coalesce("leader", "document")
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, chain_length: int | None = None
) -> DataFrame:
    """Return edges `(a, b)` connecting all near-duplicates among the distinct `node` fingerprints.

    Bucket keys cover `chain_length` segments of each chain, set by `choose_chain_length` if omitted.
    """
    ring = _SegmentRing(
        max_distance, chain_length or choose_chain_length(nodes.count(), max_distance)
    )
    masks = lit(np.array(ring.key_masks, np.uint64).view(np.int64))
    exploded = nodes.select("node", posexplode(masks).alias("table", "bits"))
    bucketed = exploded.withColumn("bits", col("bits").bitwiseAND(col("node")))
    return map_tiles(bucketed, ["table", "bits"], ring.link_tiles, "a bigint, b bigint")


def choose_chain_length(fingerprint_count: int, max_distance: int) -> int:
    """Choose the lowest-cost chain length. Longer chains need more keys but collide less often."""
    segment_count = max_distance + 1

    def estimate_cost(chain_length: int) -> float:
        keys_per_chain = comb(2 * chain_length, chain_length) // (chain_length + 1)
        bits_per_key = (chain_length + 1) * FINGERPRINT_BITS / (2 * segment_count)
        return keys_per_chain * (
            _COMPARISONS_PER_KEY + fingerprint_count / 2 ** (bits_per_key + 1)
        )

    return min(range(min(2, segment_count), segment_count + 1), key=estimate_cost)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    bin_offsets = offsets_to_run_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    data, offsets = flatten_bytes(texts, b" ")
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = data != ord(" ")
    after_word = ~in_word & np.roll(in_word, 1)
    word_offsets = np.searchsorted(np.flatnonzero(after_word), offsets)

    # Collapse whitespace to one space after each word, so every shingle is a contiguous slice.
    normalized = data[in_word | after_word]
    starts = np.concatenate([[0], np.flatnonzero(normalized == ord(" ")) + 1])
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - widths + (word_counts > 0)
    first_word_idx = concat_ranges(word_offsets[:-1], shingle_counts)
    ends = starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    content = normalized.tobytes()
    hashes = [
        xxh64_intdigest(content[start:end], SEED)
        for start, end in zip(
            starts[first_word_idx].tolist(), ends.tolist(), strict=True
        )
    ]
    return np.array(hashes, "<u8"), lengths_to_offsets(shingle_counts)


def _split_bit_masks(low: int, high: int, mask_count: int) -> list[int]:
    """Split the bit range `[low, high)` into `mask_count` masks of nearly equal width."""
    boundaries = (low + (high - low) * i // mask_count for i in range(mask_count + 1))
    return [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]


def _key_masks(half_masks: list[int]) -> list[int]:
    """Build bucket key masks from a chain's half-segment masks.

    If the chain is within its distance thresholds, the fingerprints match under at least one mask.
    A chain of n segments may differ in n - 1 bits, so its first segment must match and the nth
    differing half must lie beyond the nth segment. Each mask excludes one such set of halves.
    """
    return [
        sum(half_masks) - sum(half_masks[half] for half in excluded)
        for excluded in combinations(
            range(2, len(half_masks)), len(half_masks) // 2 - 1
        )
        if all(half // 2 >= rank for rank, half in enumerate(excluded, 1))
    ]


class _SegmentRing:
    """Fingerprint segments and the distance thresholds for the chains starting at each one."""

    def __init__(self, max_distance: int, chain_length: int) -> None:
        segment_count = max_distance + 1
        segments = _split_bit_masks(0, FINGERPRINT_BITS, segment_count)
        rotations = [
            segments[start:] + segments[:start] for start in range(segment_count)
        ]
        self._max_distance = max_distance
        # Row n holds the bit masks for chains of n + 1 segments, indexed by starting segment.
        self._chains = np.array(
            [list(accumulate(rotation)) for rotation in rotations], np.uint64
        ).T
        self._budgets = [
            length * max_distance // segment_count
            for length in range(1, segment_count + 1)
        ]
        wrapped_half_masks = (
            _split_bit_masks(0, FINGERPRINT_BITS, 2 * segment_count) * 2
        )
        self.key_masks = [
            mask
            for start in range(segment_count)
            for mask in _key_masks(
                wrapped_half_masks[2 * start : 2 * (start + chain_length)]
            )
        ]
        self._keys_per_chain = len(self.key_masks) // segment_count

    def link_tiles(
        self, tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting the near-duplicate fingerprints within each tile."""
        nodes = tiles["node"].to_numpy()
        sides = tiles["side"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        chain_starts = tiles["table"].to_numpy() // self._keys_per_chain
        tile_ids = offsets_to_run_ids(offsets)
        tile_ends = offsets[1:][tile_ids]
        right_starts = (offsets[:-1] + np.add.reduceat(sides < 0, offsets[:-1]))[
            tile_ids
        ]

        # Advance all rows through their candidates in lockstep to avoid materializing every pair.
        forest = SpanningForest(nodes)
        left = np.flatnonzero(sides <= 0)
        right = np.where(sides[left] == 0, left + 1, right_starts[left])
        while (is_active := right < tile_ends[left]).any():
            left, right = left[is_active], right[is_active]
            matches = self._near(
                fingerprints[left] ^ fingerprints[right], chain_starts[left]
            )
            forest.link(left[matches], right[matches])
            right += 1
        yield pa.record_batch(list(forest.edges()), ["a", "b"])

    def _near(self, differences: np.ndarray, chain_starts: np.ndarray) -> np.ndarray:
        """Return indices of candidates within all chain thresholds and the max Hamming distance."""
        candidates = np.arange(len(differences))
        for chain_masks, threshold in zip(
            self._chains[1:-1], self._budgets[1:-1], strict=True
        ):
            distances = np.bitwise_count(
                differences[candidates] & chain_masks[chain_starts[candidates]]
            )
            candidates = candidates[distances <= threshold]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self._max_distance
        ]
