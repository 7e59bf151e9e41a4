"""Language-independent statistics on a text's character composition, layout and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from tieout.llm.arrays import (
    RollingHash,
    find_equal_runs,
    offsets_to_run_ids,
    find_true_runs,
)
from tieout.llm.batches import (
    flatten_code_points,
    map_characters,
    to_struct_array,
    make_text_udf,
)

_CHAR_CLASSES = ("space", "lower", "upper", "digit", "stop", "punctuation", "symbol")
_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(len(_CHAR_CLASSES))
# Sentence terminators are counted separately from other common prose punctuation.
_SENTENCE_TERMINATORS = ".!?。！？"
_PROSE_PUNCTUATION = ",;:'\"()-‘’“”«»、，"
_NGRAM_SIZES = {"word": 1, "pair": 2, "phrase": 5}
_SHORT_WORD, _LONG_WORD = 3, 15

STATISTICS = (
    "characters",
    "words",
    "lines",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "finished_line_share",
    *(
        f"{metric}_{unit}_share"
        for unit in [*_NGRAM_SIZES, "line"]
        for metric in ("repeated", "top")
    ),
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` for the full text. All are 0 for null or empty text."""
    fields = ", ".join(f"{name} float" for name in STATISTICS)
    return make_text_udf(_measure, fields)(make_valid_utf8(text))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    if character in _SENTENCE_TERMINATORS:
        return _STOP
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


class _TextUnits:
    """The words, n-grams or lines of a chunk, grouped by the index of their source text."""

    def __init__(self, texts: np.ndarray, text_count: int) -> None:
        self.texts = texts
        self.counts = np.bincount(texts, minlength=text_count)
        self._divisors = np.maximum(self.counts, 1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, values, len(self.counts)) / self._divisors

    def repetition(self, name: str, hashes: np.ndarray) -> dict[str, np.ndarray]:
        """Return each text's fraction of duplicate units, overall and for its most frequent unit."""
        keys = np.sort(self.texts << 48 | (hashes >> 16).astype(np.int64))
        runs = find_equal_runs(keys)
        text_ids = keys[runs[:-1]] >> 48
        repeats = np.diff(runs) - 1
        max_repeats = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_repeats, text_ids, repeats)
        return {
            f"repeated_{name}_share": np.bincount(text_ids, repeats, len(max_repeats))
            / self._divisors,
            f"top_{name}_share": max_repeats / self._divisors,
        }


def _measure(texts: pa.Array) -> pa.StructArray:
    codes, offsets = flatten_code_points(texts)
    text_ids = offsets_to_run_ids(offsets)
    classes = map_characters(codes, _classify_character, np.uint8)
    char_counts = np.diff(offsets) - 1
    class_counts = np.bincount(
        text_ids * len(_CHAR_CLASSES) + classes,
        minlength=len(texts) * len(_CHAR_CLASSES),
    )
    class_counts = class_counts.reshape(len(texts), -1).T
    class_counts[_SPACE] -= 1  # Exclude the newline separator appended to each text.
    shares = class_counts / np.maximum(char_counts, 1)
    stats = {
        f"{char_class}_share": share
        for char_class, share in zip(_CHAR_CLASSES, shares, strict=True)
    }

    word_starts, word_ends = find_true_runs(classes != _SPACE)
    line_starts, line_ends = find_true_runs((codes != ord("\n")) & (codes != ord("\r")))
    words, lines = (
        _TextUnits(text_ids[starts], len(texts))
        for starts in (word_starts, line_starts)
    )
    lengths = word_ends - word_starts
    mean_length = words.mean(lengths)
    stats |= {
        "characters": char_counts,
        "words": words.counts,
        "lines": lines.counts,
        "word_length": mean_length,
        "word_length_spread": words.mean(np.abs(lengths - mean_length[words.texts])),
        "short_word_share": words.mean(lengths <= _SHORT_WORD),
        "long_word_share": words.mean(lengths >= _LONG_WORD),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "finished_line_share": lines.mean(classes[line_ends - 1] == _STOP),
    }

    char_hasher = RollingHash(codes)
    stats |= lines.repetition("line", char_hasher.between(line_starts, line_ends))
    ngram_hasher = RollingHash(char_hasher.between(word_starts, word_ends))
    for name, width in _NGRAM_SIZES.items():
        hashes = ngram_hasher.windows(width)
        within_text = np.flatnonzero(
            words.texts[: len(hashes)] == words.texts[width - 1 :]
        )
        stats |= _TextUnits(words.texts[within_text], len(texts)).repetition(
            name, hashes[within_text]
        )
    return to_struct_array(
        **{name: stats[name].astype(np.float32) for name in STATISTICS}
    )
