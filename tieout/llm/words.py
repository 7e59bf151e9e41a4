"""Split texts into single-script words and hash their character n-grams."""

import unicodedata

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import lengths_to_offsets, find_equal_runs
from tieout.llm.batches import flatten_code_points, map_characters

# The main Unicode code point ranges of each script, with inclusive bounds.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("None", *_SCRIPT_RANGES, "Other")

NGRAM_BITS = 18
NGRAMS_PER_CHARACTER = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each character is bit-packed into one integer: its lowercase code point, a letter flag
# and its script ID.
_LETTER_BIT, _SCRIPT_SHIFT = 1 << 21, 22


def _encode_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category not in "LM":
        return 0
    scripts = (
        name
        for name, ranges in _SCRIPT_RANGES.items()
        if any(first <= ord(character) <= last for first, last in ranges)
    )
    script_id = SCRIPTS.index(next(scripts, "Other"))
    return (
        script_id << _SCRIPT_SHIFT
        | _LETTER_BIT * (category == "L")
        | ord(character.lower()[0])
    )


class Words:
    """The words in a chunk of texts. A word is a single-script run of letters and combining marks."""

    def __init__(self, texts: pa.Array) -> None:
        codes, text_offsets = flatten_code_points(texts)
        encoded = map_characters(codes, _encode_character, np.uint32)
        runs = find_equal_runs(encoded >> _SCRIPT_SHIFT)
        is_word = np.bitwise_or.reduceat(encoded, runs[:-1]) & _LETTER_BIT > 0
        starts = runs[:-1][is_word]

        self.bounds = np.searchsorted(starts, text_offsets)
        self.lengths = np.diff(runs)[is_word]
        self.starts = starts - np.repeat(text_offsets[:-1], np.diff(self.bounds))
        self.scripts = (encoded[starts] >> _SCRIPT_SHIFT).astype(np.int64)
        self._in_word = np.repeat(is_word, np.diff(runs))
        self._characters = encoded * self._in_word

    def grams(self) -> list[np.ndarray]:
        """Return the unigram, bigram and trigram hashes for each character of each word."""
        chars, prev_chars, next_chars = (
            np.roll(self._characters, shift)[self._in_word] for shift in (0, 1, -1)
        )
        hashes = [chars * _HASH_MULTIPLIER]
        for neighbour in (prev_chars, next_chars):
            hashes.append(
                (hashes[-1] ^ hashes[-1] >> 15 ^ neighbour) * _HASH_MULTIPLIER
            )
        return [
            (ngram_hash >> 32 - NGRAM_BITS).astype(np.int64) for ngram_hash in hashes
        ]

    def scores(self, ngram_scores: np.ndarray) -> np.ndarray:
        """Sum the n-gram scores of each word, separately for each row of `ngram_scores`."""
        ngrams = self.grams()
        word_starts = lengths_to_offsets(self.lengths)[:-1]
        return np.array(
            [
                np.add.reduceat(sum(map(table.take, ngrams)), word_starts)
                for table in ngram_scores
            ]
        )
