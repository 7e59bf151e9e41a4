"""Batched Viterbi decoding with a fixed penalty for each label switch."""

from itertools import pairwise

import numpy as np

from tieout.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the per-item labels that maximise each sequence's total score minus switch penalties.

    `scores` has one row per label and one column per item, and `offsets` delimits the sequences.
    Items are packed in time-major order, longest sequence first, so that each step is one slice.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(batch_sizes)
    item_indices = offsets[longest_first][
        concat_ranges(0, batch_sizes)
    ] + offsets_to_run_ids(step_offsets)
    steps = list(pairwise(step_offsets.tolist()))

    # Forward pass: score the best path ending in each label relative to the best path at that step.
    path_scores = scores.take(item_indices, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in steps:
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= current.max(axis=0)
        previous = current

    labels = path_scores.argmax(axis=0)
    can_keep_label = path_scores >= -switch_penalty
    positions = np.arange(len(item_indices))
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        next_labels = labels[start:end]
        prev_step = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_step],
            next_labels,
            where=can_keep_label[next_labels, positions[prev_step]],
        )

    unpacked_labels = np.empty_like(labels)
    unpacked_labels[item_indices] = labels
    return unpacked_labels
