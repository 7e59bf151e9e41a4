"""Sample distinct paths through a lattice: Gumbel top-k by perturbed A* search.

Adding Gumbel noise to every path's log-probability and keeping the top k gives a sample without
replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019). The noise
is sampled top-down, so the paths are never enumerated (Maddison, Tarlow and Minka, "A* sampling",
2014). Each entry on the agenda (the priority queue) is a set of paths with a common prefix, and its
priority is their maximum perturbed score. One child of an entry inherits that priority, so the
search descends directly to a complete path and pushes the unexplored branches onto the agenda.

The search is vectorised over all texts in a chunk, and each descent over all spans between the
lattice's cut points.
"""

from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    splitmix64_mix,
)
from tieout.llm.piece_lattice import Lattice

# Log-probabilities are summed in fixed point with this step, so no text's sums depend on another's.
_QUANTIZATION_STEP = 2.0**-28
# Pruning thresholds. A step with log-probability below -_DOUBT has an alternative branch above -7.
# 52-bit noise lies in (-4, 37), so that branch beats any whose prefix scores _HOPELESS lower.
_DOUBT, _HOPELESS = 1e-3, 48
_STEP, _PASSED_BY, _ROOT = range(3)

# Agenda entry: the paths that match an earlier `path` up to `position`, then take an untried edge.
_ENTRY_DTYPE = np.dtype(
    [("priority", np.float64), ("path", np.int64), ("position", np.int64)]
)


class Paths(NamedTuple):
    """One path for each of the `texts` not yet exhausted, stored as slices of `pieces`."""

    texts: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray
    log_probabilities: np.ndarray


class PerturbedSearch:
    """Perturbed A* search over non-empty texts. Each text's noise depends only on its seed."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, max_paths: int) -> None:
        self._lattice = lattice
        self._seeds = seeds
        self._most_paths = max_paths
        self._texts = np.arange(len(seeds))
        self._stretch_texts = offsets_to_run_ids(
            np.searchsorted(lattice.joints, lattice.bounds)
        )
        # For each sampled path: its edge at each position (-1 if none), the position where it
        # branched from an earlier path, and the log-probabilities of the untried edges there.
        self._edges = np.full((max_paths, lattice.bounds[-1]), -1, np.int32)
        self._forks: list[tuple[np.ndarray, np.ndarray]] = []

        starts = lattice.bounds[:-1]
        self._agenda = np.zeros((len(seeds), 1), _ENTRY_DTYPE)
        self._agenda["position"][:, 0] = starts
        self._agenda["priority"][:, 0] = _gumbel(
            self._uniforms(_ROOT, self._texts, starts)
        )

    def next_paths(self) -> Paths:
        """Pop each text's highest-priority entry and extend it to a complete path."""
        best = self._texts, self._agenda["priority"].argmax(axis=1)
        popped = self._agenda[best]
        self._agenda["priority"][best] = -np.inf
        text_ids = np.flatnonzero(popped["priority"] > -np.inf)

        path = self._edges[len(self._forks)]
        untried_log_probs, resume_positions = self._fork(path, popped, text_ids)
        self._dive(path, resume_positions)

        positions = np.flatnonzero(path >= 0)
        edges = path[positions]
        offsets = np.searchsorted(positions, self._lattice.bounds)
        log_probs = self._lattice.log_chances.take(edges)
        prefix_sums = lengths_to_offsets(
            np.rint(log_probs / _QUANTIZATION_STEP).astype(np.int64)
        )

        branch_steps = np.searchsorted(positions, popped["position"][text_ids])
        counts = (
            np.minimum(self._horizons(prefix_sums, branch_steps), offsets[text_ids + 1])
            - branch_steps
        )
        steps = concat_ranges(branch_steps, counts)
        step_offsets = lengths_to_offsets(counts)
        step_text_ids = text_ids.repeat(counts)
        with np.errstate(divide="ignore"):
            sibling_log_probs = np.log(-np.expm1(log_probs[steps]))
        sibling_log_probs[step_offsets[:-1]] = np.logaddexp.reduce(
            untried_log_probs[text_ids], axis=1
        )
        branch_log_probs = (
            prefix_sums[steps] - prefix_sums[offsets[step_text_ids]]
        ) * _QUANTIZATION_STEP + sibling_log_probs
        noise = _gumbel(self._uniforms(_PASSED_BY, step_text_ids, positions[steps]))
        self._push(
            text_ids,
            branch_log_probs + noise,
            positions[steps],
            step_offsets,
            popped["priority"][text_ids],
        )
        self._forks.append((popped["position"], untried_log_probs))

        offsets = np.append(offsets[text_ids], len(edges))
        return Paths(
            text_ids,
            self._lattice.pieces.take(edges),
            offsets,
            np.diff(prefix_sums[offsets]) * _QUANTIZATION_STEP,
        )

    def log_inclusion(self, paths: Paths) -> np.ndarray:
        """Return the log-probability that each path's perturbed score beats all unsampled paths."""
        margin = (
            paths.log_probabilities - self._agenda["priority"].max(axis=1)[paths.texts]
        )
        return np.where(
            margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
        )

    def _fork(
        self, path: np.ndarray, popped: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Copy the common prefix and sample an untried edge.

        Return the log-probabilities of the remaining edges and the sampled edge's end position.
        """
        lattice = self._lattice
        starts = self._lattice.bounds[text_ids]
        positions = popped["position"][text_ids]
        prefix = concat_ranges(starts, positions - starts)
        path[prefix] = self._edges[
            np.repeat(popped["path"][text_ids], positions - starts), prefix
        ]

        nodes = lattice.node_at[popped["position"]]
        edge_log_probs = lattice.fans(nodes)
        for path_id, (branch_positions, untried_log_probs) in enumerate(self._forks):
            matching_ids = text_ids[popped["path"][text_ids] == path_id]
            used_slots = (
                self._edges[path_id, popped["position"][matching_ids]]
                - lattice.first_edges[nodes[matching_ids]]
            )
            edge_log_probs[matching_ids, used_slots] = -np.inf
            same_branch_ids = matching_ids[
                popped["position"][matching_ids] == branch_positions[matching_ids]
            ]
            edge_log_probs[same_branch_ids] = untried_log_probs[same_branch_ids]

        log_cumulative = np.logaddexp.accumulate(edge_log_probs[text_ids], axis=1)
        log_draws = log_cumulative[:, -1] + np.log(
            self._uniforms(_STEP, text_ids, positions)
        )
        choices = (log_cumulative < log_draws[:, None]).sum(axis=1)
        edge_log_probs[text_ids, choices] = -np.inf
        path[positions] = lattice.first_edges[nodes[text_ids]] + choices
        resume_positions = lattice.bounds[1:].copy()
        resume_positions[text_ids] = positions + lattice.lengths[path[positions]]
        return edge_log_probs, resume_positions

    def _dive(self, path: np.ndarray, resume_positions: np.ndarray) -> None:
        """Sample the rest of each text's path, starting from `resume_positions`."""
        lattice = self._lattice
        text_ids = self._stretch_texts
        positions = np.maximum(lattice.joints[:-1], resume_positions[text_ids])
        ends = lattice.joints[1:]
        while len(active := np.flatnonzero(positions < ends)):
            positions = positions.take(active)
            ends = ends.take(active)
            text_ids = text_ids.take(active)
            edges = lattice.draw(
                lattice.node_at.take(positions),
                self._uniforms(_STEP, text_ids, positions),
            )
            path[positions] = edges
            positions += lattice.lengths.take(edges)

    def _horizons(
        self, prefix_sums: np.ndarray, branch_steps: np.ndarray
    ) -> np.ndarray:
        """Return each pruning cutoff: the step from which no noise can put a branch in the top k."""
        uncertain_steps = np.append(
            np.flatnonzero(np.diff(prefix_sums) < -_DOUBT / _QUANTIZATION_STEP),
            len(prefix_sums) - 1,
        )
        kth_indices = (
            np.searchsorted(uncertain_steps, branch_steps, "right") + self._most_paths
        )
        return np.searchsorted(
            -prefix_sums,
            int(_HOPELESS / _QUANTIZATION_STEP)
            - prefix_sums[uncertain_steps.take(kth_indices, mode="clip")],
        )

    def _push(
        self,
        text_ids: np.ndarray,
        perturbed_scores: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Push each text's best unexplored branches onto the agenda, as many as may be needed."""
        entries = np.zeros(
            (len(self._texts), self._most_paths - len(self._forks)), _ENTRY_DTYPE
        )
        entries["priority"], entries["path"] = -np.inf, len(self._forks)
        for entry in entries.T:
            max_scores = np.maximum.reduceat(perturbed_scores, offsets[:-1])
            max_indices = np.flatnonzero(
                perturbed_scores == np.repeat(max_scores, np.diff(offsets))
            )
            best = max_indices[np.searchsorted(max_indices, offsets[:-1])]
            # Truncated Gumbel: conditioned on staying below the popped entry's priority.
            entry["priority"][text_ids] = -np.logaddexp(-upper_bounds, -max_scores)
            entry["position"][text_ids] = positions[best]
            perturbed_scores[best] = -np.inf
        self._agenda = np.hstack([self._agenda, entries])

    def _uniforms(
        self, stream_id: int, text_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return uniforms in (0, 1) determined by seed, path, stream and position in the text."""
        stream_seeds = splitmix64_mix(
            self._seeds + np.uint64(3 * len(self._forks) + stream_id)
        )
        counter_bases = stream_seeds.view(np.int64) - self._lattice.bounds[:-1]
        counters = (counter_bases[text_ids] + positions).view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        return ((splitmix64_mix(counters) >> 12) + 0.5) * 2.0**-52


def _gumbel(uniforms: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniforms))
