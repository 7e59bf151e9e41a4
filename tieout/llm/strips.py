"""Split texts into overlapping strips by minimizer, so identical windows share a bucket.

A *window* is any substring of the minimum repeat length. Its *minimizer* (the `core` column) is its
k-gram with the smallest hash, so identical windows have the same minimizer wherever they occur.
Consecutive windows usually share a minimizer, and together they form a *strip* (a super-k-mer).
Every window belongs to exactly one strip (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tieout.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    find_equal_runs,
    offsets_to_run_ids,
    concat_ranges,
)
from tieout.llm.batches import flatten_bytes, to_list_array

# 128-bit hashes stored as two columns: the owner identifies the source text, the digest the strip.
OWNER_COLUMNS = ["owner_high", "owner_low"]
DIGEST_COLUMNS = ["digest_high", "digest_low"]
STRIP_SCHEMA = (
    "owner_high bigint, owner_low bigint, digest_high bigint, digest_low bigint, core bigint,"
    " lead int, size int, starts array<int>, copies bigint"
)
_WINDOWS_PER_STEP = 2**17
_POSITION_MASK = np.uint64(2**24 - 1)


def extract_strips(
    texts: pa.RecordBatch, length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct strips, using `choices` minimizer candidates per window.

    Windows are `length` bytes long. Each input text has an owner hash and an occurrence count
    (`copies`). Each output strip has a content digest, its minimizer's hash (`core`) and byte
    offset within the strip (`lead`), and all of its start offsets in the text (`starts`).
    """
    data, offsets = flatten_bytes(texts["text"])
    eligible_idx = np.flatnonzero(np.diff(offsets) >= length)
    if not len(eligible_idx):
        return
    run_offsets, minimizer_starts, minimizers = _group_windows_by_minimizer(
        data, length, choices
    )

    # Runs span the concatenated texts, so clip them to windows contained in a single text.
    first_window = offsets[eligible_idx]
    last_window = offsets[eligible_idx + 1] - length
    first_run, last_run = (
        np.searchsorted(run_offsets, pos, "right") - 1
        for pos in (first_window, last_window)
    )
    run_counts = last_run - first_run + 1
    runs = concat_ranges(first_run, run_counts)
    text_idx = offsets_to_run_ids(lengths_to_offsets(run_counts))
    starts = np.maximum(run_offsets[runs], first_window[text_idx])
    ends = np.minimum(run_offsets[runs + 1] - 1, last_window[text_idx]) + length

    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = b"".join([xxh3_128_digest(content[start:end]) for start, end in spans])
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T

    # Deduplicate within each text, since periodic text produces the same few strips many times.
    order = np.lexsort((low, high, text_idx))
    group_offsets = find_equal_runs(text_idx[order], high[order], low[order])
    unique_idx = order[group_offsets[:-1]]
    source_rows = texts.drop_columns("text").take(eligible_idx[text_idx[unique_idx]])
    yield pa.record_batch(
        {
            **{name: source_rows[name] for name in OWNER_COLUMNS},
            **dict(
                zip(DIGEST_COLUMNS, (high[unique_idx], low[unique_idx]), strict=True)
            ),
            "core": minimizers[runs[unique_idx]].view(np.int64),
            "lead": (minimizer_starts[runs] - starts)[unique_idx].astype(np.int32),
            "size": (ends - starts)[unique_idx].astype(np.int32),
            "starts": to_list_array(
                group_offsets, (starts - first_window[text_idx])[order].astype(np.int32)
            ),
            "copies": source_rows["copies"].to_numpy() * np.diff(group_offsets),
        }
    )


def _group_windows_by_minimizer(
    data: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets of window runs sharing a minimizer, and each minimizer's start and hash."""
    window_count = len(data) - length + 1
    chunk_results = []
    for offset in range(0, window_count, _WINDOWS_PER_STEP):
        chunk = data[offset : offset + _WINDOWS_PER_STEP + length - 1]
        hashes = RollingHash(chunk).windows(length - choices + 1)
        # Pack the position into the low bits so the sliding minimum picks the leftmost hash on ties.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = find_equal_runs(minima)[:-1]
        positions = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        chunk_results.append(
            (run_starts + offset, positions + offset, hashes[positions])
        )
    run_starts, minimizer_starts, minimizers = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    unique_idx = find_equal_runs(minimizer_starts)[:-1]
    return (
        np.append(run_starts[unique_idx], window_count),
        minimizer_starts[unique_idx],
        minimizers[unique_idx],
    )
