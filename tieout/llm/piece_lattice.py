"""Segmentation lattice for a chunk of texts, with a transition probability on each edge."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import lengths_to_offsets, find_equal_runs, concat_ranges
from tieout.llm.batches import to_binary_array, flatten_bytes
from tieout.llm.piece_vocabulary import PieceMatches, PieceVocabulary

# This byte never occurs in valid UTF-8, so no piece can span it.
_TEXT_SEPARATOR = b"\xff"


class Lattice:
    """A graph with a node for each byte and an edge for each piece that starts there.

    A segmentation's probability is proportional to the product of its pieces' probabilities, each
    raised to the power `alpha`. Each edge stores its probability conditional on reaching its source
    node. Duplicate words share their nodes, and `node_at` maps text positions to nodes.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: PieceVocabulary, alpha: float
    ) -> None:
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        data, self.bounds = flatten_bytes(prefixed)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = vocabulary.splits(data)
        is_word_start[self.bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(word_offsets, data).dictionary_encode()
        word_bytes, first_nodes = flatten_bytes(words.dictionary, _TEXT_SEPARATOR)
        self.node_at = concat_ranges(
            first_nodes[words.indices.to_numpy()], np.diff(word_offsets)
        )

        matches = vocabulary.matches(word_bytes)
        self._degrees, max_lengths = np.zeros((2, len(word_bytes)), np.uint16)
        for length, starts, _ in matches:
            self._degrees[starts] += 1
            max_lengths[starts] = length
        nodes = np.arange(len(word_bytes))
        is_cut_point = np.concatenate(
            [[True], np.maximum.accumulate(nodes + max_lengths) == nodes + 1]
        )
        # `joints` are cut points: no piece crosses one, so the spans between them are independent.
        self.joints = np.append(
            np.flatnonzero(is_cut_point.take(self.node_at)), len(data)
        )

        cut_points = np.flatnonzero(is_cut_point)
        distances = np.repeat(cut_points[1:], np.diff(cut_points)) - nodes
        distances = distances.astype(np.min_scalar_type(distances.max()))
        order = np.argsort(distances, kind="stable")
        edge_offsets = self._lay_out(matches, order)
        level_offsets = find_equal_runs(distances.take(order))
        self._weigh(
            alpha * vocabulary.scores, order, level_offsets, edge_offsets, is_cut_point
        )

    def _lay_out(self, matches: list[PieceMatches], order: np.ndarray) -> np.ndarray:
        """Store edges grouped by node in `order`, longest first, and return the group offsets."""
        offsets = lengths_to_offsets(self._degrees.take(order))
        self.first_edges = np.empty(len(order), np.int64)
        self.first_edges[order] = offsets[1:]
        self.lengths, self.pieces = np.empty(offsets[-1], np.uint16), np.empty(
            offsets[-1], np.int32
        )
        for length, starts, piece_ids in matches:
            self.first_edges[starts] = edges = self.first_edges.take(starts) - 1
            self.lengths[edges], self.pieces[edges] = length, piece_ids
        return offsets

    def _weigh(
        self,
        scores: np.ndarray,
        order: np.ndarray,
        level_offsets: np.ndarray,
        edge_offsets: np.ndarray,
        is_cut_point: np.ndarray,
    ) -> None:
        """Run the backward pass. A level is all nodes equidistant from their next cut point."""
        degrees = np.diff(edge_offsets)
        self.log_chances, backward_scores = scores.take(self.pieces), np.zeros(
            len(is_cut_point)
        )
        for start, end in pairwise(level_offsets.tolist()):
            nodes = order[start:end]
            edges = slice(edge_offsets[start], edge_offsets[end])
            edge_scores = self.log_chances[edges]
            edge_scores += backward_scores.take(
                nodes.repeat(degrees[start:end]) + self.lengths[edges]
            )
            log_totals = np.logaddexp.reduceat(
                edge_scores, edge_offsets[start:end] - edges.start
            )
            edge_scores -= log_totals.repeat(degrees[start:end])
            backward_scores[nodes] = log_totals * ~is_cut_point.take(nodes)
        # A node's last edge absorbs the remaining probability mass, so rounding can't overshoot it.
        self._shares = np.exp(self.log_chances)
        self._shares[edge_offsets[1:] - 1] = np.inf

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by inverse transform sampling."""
        edges = self.first_edges.take(nodes)
        remaining = uniforms - self._shares.take(edges)
        active = np.flatnonzero(remaining > 0)
        candidates = edges.take(active)
        remaining = remaining.take(active)
        while len(active):
            edges[active] = candidates = candidates + 1
            remaining -= self._shares.take(candidates)
            pending = np.flatnonzero(remaining > 0)
            active = active.take(pending)
            candidates = candidates.take(pending)
            remaining = remaining.take(pending)
        return edges

    def fans(self, nodes: np.ndarray) -> np.ndarray:
        """Return one row of outgoing edge log-probabilities per node, padded with -inf."""
        slots = np.arange(self._degrees.max())
        log_probs = self.log_chances.take(
            self.first_edges[nodes, None] + slots, mode="clip"
        )
        return np.where(slots < self._degrees[nodes, None], log_probs, -np.inf)
