"""Find maximal repeats among the strips of one bucket using an enhanced suffix array.

Longest common prefix (LCP) intervals form a tree, which is traversed bottom-up in a single pass
with a stack (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays", 2004). Every interval's prefix is right-maximal. It is a maximal repeat if it is also
left-diverse, meaning that its suffixes are preceded by different bytes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

# Sentinel for a preceding byte that is missing or differs among the suffixes of an interval.
_LEFT_DIVERSE = -1


class Strip(NamedTuple):
    """A byte string, the offset of the bucket's core within it, and its occurrence count."""

    text: bytes
    lead: int
    copies: int


class MaximalRepeat(NamedTuple):
    """A maximal repeat: its length, and the ranks of all the suffixes that begin with it."""

    length: int
    ranks: slice


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    limit = min(len(a), len(b))
    if (a := a[:limit]) == (b := b[:limit]):
        return limit
    return limit - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class SuffixArray:
    """A sparse suffix array over candidate starts of maximal repeats of at least `min_length` bytes.

    A strip with multiple copies is indexed twice so that it is detected as a repeat.
    """

    def __init__(self, strips: Sequence[Strip], min_length: int) -> None:
        entries = [
            (strip_id, text, lead)
            for strip_id, (text, lead, copies) in enumerate(strips)
            for _ in range(min(copies, 2))
        ]
        # Scanning left from the core, a repeat can only start where two strips diverge or one ends.
        reversed_prefixes = sorted(text[:lead][::-1] for _, text, lead in entries)
        branch_offsets = set(starmap(common_prefix_length, pairwise(reversed_prefixes)))
        suffixes = sorted(
            (text[start:], strip_id, start, text[start - 1] if start else _LEFT_DIVERSE)
            for strip_id, text, lead in entries
            for offset in branch_offsets
            if 0 <= (start := lead - offset) <= len(text) - min_length
        )
        self.places = [(strip_id, start) for _, strip_id, start, _ in suffixes]
        self._before = [suffix[3] for suffix in suffixes]
        self._shared_with_next = [
            common_prefix_length(a[0], b[0]) for a, b in pairwise(suffixes)
        ] + [0]
        self._min_length = min_length

    def maximal_repeats(self) -> Iterator[MaximalRepeat]:
        """Yield maximal repeats of at least `min_length` bytes, each before its prefixes."""
        stack = [(0, 0, _LEFT_DIVERSE)]
        for rank, left_byte in enumerate(self._before):
            lcp = self._shared_with_next[rank]
            first_rank = rank
            while stack and stack[-1][0] >= lcp:
                length, first_rank, interval_left_byte = stack.pop()
                left_byte = (
                    left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
                )
                if (
                    length > lcp
                    and length >= self._min_length
                    and left_byte == _LEFT_DIVERSE
                ):
                    yield MaximalRepeat(length, slice(first_rank, rank + 1))
            stack.append((lcp, first_rank, left_byte))
