"""Brute-force reference versions of the corpus operators. They share no code with the library."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest


def find_min_reachable_keys(keys: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest key in each node's connected component. `adjacency` must be symmetric."""
    min_keys = [None] * len(keys)
    for root in sorted(range(len(keys)), key=keys.__getitem__):
        stack = [root]
        while stack:
            if min_keys[node := stack.pop()] is None:
                min_keys[node] = keys[root]
                stack += np.flatnonzero(adjacency[node]).tolist()
    return min_keys


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = Counter(
        xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in starts
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def build_hamming_adjacency(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def find_repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated windows of `length` bytes."""
    hashes_by_text = [
        [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    spans = []
    for text, hashes in zip(texts, hashes_by_text, strict=True):
        mask = bytearray(len(text))
        for offset, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                mask[offset : offset + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def maximal_repeats(
    texts: list[bytes], length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each maximal repeat of at least `length` bytes to its (text index, offset) positions.

    A repeat is maximal if extending it in either direction reduces its occurrence count.
    """
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def is_diverse(neighbours: list[bytes]) -> bool:
        return b"" in neighbours or len(list(groupby(neighbours))) > 1

    return {
        substring: positions
        for substring, positions in occurrences.items()
        if len(positions) > 1
        and is_diverse(
            [texts[text_index][:start][-1:] for text_index, start in positions]
        )
        and is_diverse(
            [
                texts[text_index][start + len(substring) :][:1]
                for text_index, start in positions
            ]
        )
    }


def enumerate_segmentations(
    text: str, piece_ids: dict[str, int]
) -> Iterator[tuple[int, ...]]:
    """Yield every segmentation as piece IDs, with byte fallback for unknown characters."""
    if not text:
        yield ()
        return
    for end in range(1, len(text) + 1):
        if text[:end] in piece_ids:
            prefix_ids = (piece_ids[text[:end]],)
        elif end == 1:
            prefix_ids = tuple(
                piece_ids[f"<0x{byte:02X}>"] for byte in text[0].encode()
            )
        else:
            continue
        yield from (
            prefix_ids + suffix_ids
            for suffix_ids in enumerate_segmentations(text[end:], piece_ids)
        )


def build_cosine_adjacency(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency
