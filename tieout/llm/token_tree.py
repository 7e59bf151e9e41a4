"""A segment tree over a text's pre-tokens for updating its token count incrementally."""

from collections.abc import Callable

import regex

# Pre-tokenization pattern for byte-level BPE. Tokens never cross pre-token boundaries.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Pre-token boundaries that depend only on the two adjacent characters. The text on each side
# of such a boundary can be tokenized independently.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"\p{L}(?!\p{L})|\p{N}(?!\p{N})|\P{White_Space}(?=\p{White_Space})"
)

# A leaf is a run of pre-tokens ending at the first safe boundary after this many characters.
LEAF_CHARACTERS = 256


def _split_into_leaves(text: str, min_length: int) -> list[str]:
    leaves, start = [], 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + min_length - 1)
        end = boundary.end() if boundary else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a tree in heap layout: node 1 is the root, and node n sums nodes 2n and 2n + 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class TokenTree:
    """A text with two parallel segment trees of per-leaf counts: `characters` and `tokens`."""

    def __init__(
        self,
        count_tokens: Callable[[str], int],
        text: str,
        characters: list[int] | None = None,
        tokens: list[int] | None = None,
    ) -> None:
        """Reuse the stored trees, or rebuild them if they are missing or the text length differs."""
        self._count_tokens = count_tokens
        self.text = text
        self.characters = characters
        self.tokens = tokens
        self.characters_encoded = 0
        if not (characters and tokens and characters[1] == len(text)):
            self.characters, self.tokens = map(
                _build_segment_tree, self._measure(text, LEAF_CHARACTERS)
            )

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters in `[start, end)`, which must be in bounds, and update the counts."""
        # Include one character on each side so that the region's boundaries remain safe.
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region_end = (
            last_start + self.characters[last] + len(replacement) - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        region = self.text[region_start:region_end]
        num_slots = last - first + 1

        # Leaves may grow in place to twice the target size. Beyond that, rebuild with more leaves.
        chars_per_slot = -(-len(region) // num_slots)
        fits = chars_per_slot <= 2 * LEAF_CHARACTERS
        counts = self._measure(
            region, max(chars_per_slot, LEAF_CHARACTERS) if fits else LEAF_CHARACTERS
        )
        for nodes, leaves in zip((self.characters, self.tokens), counts, strict=True):
            if fits:
                _update_segment_tree(
                    nodes, first, leaves + [0] * (num_slots - len(leaves))
                )
            else:
                spliced = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
                nodes[:] = _build_segment_tree([leaf for leaf in spliced if leaf])

    def _measure(self, text: str, leaf_size: int) -> tuple[list[int], list[int]]:
        leaves = _split_into_leaves(text, leaf_size)
        self.characters_encoded += len(text)
        return list(map(len, leaves)), list(map(self._count_tokens, leaves))

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`."""
        node, start = 1, 0
        while 2 * node < len(self.characters):
            node *= 2
            if position >= start + self.characters[node]:
                node, start = node + 1, start + self.characters[node]
        return node, start


def _update_segment_tree(nodes: list[int], first: int, leaves: list[int]) -> None:
    """Overwrite the leaves starting at node `first` and recompute their ancestors' sums."""
    last = first + len(leaves) - 1
    nodes[first : last + 1] = leaves
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
