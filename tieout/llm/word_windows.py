"""Extract word n-grams that are too short to be found by a search with a minimum byte length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tieout.llm.arrays import find_equal_runs, find_true_runs
from tieout.llm.batches import flatten_bytes, to_list_array
from tieout.llm.strips import DIGEST_COLUMNS, OWNER_COLUMNS

WINDOW_SCHEMA = (
    "owner_high bigint, owner_low bigint, digest_high bigint, digest_low bigint, size int,"
    " starts array<int>"
)
# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
_SPACES = [
    chr(code).encode() for code in range(ord("\u3000") + 1) if chr(code).isspace()
]


def extract_short_windows(
    texts: pa.RecordBatch, words: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct windows of `words` words that are shorter than `length` bytes.

    Words are split on whitespace. Each row has a window's digest, byte `size` and all its `starts`.
    """
    data, offsets = flatten_bytes(texts["text"], b" ")
    content = normalized = data.tobytes()
    for space in _SPACES:
        if space[0] in content:
            normalized = normalized.replace(space, b" " * len(space))
    starts, ends = find_true_runs(np.frombuffer(normalized, np.uint8) != ord(" "))
    ends = ends[words - 1 :]
    short = np.flatnonzero(ends - starts[: len(ends)] < length)
    text_ids = np.searchsorted(offsets, starts[short], "right") - 1
    within_text = ends[short] < offsets[text_ids + 1]
    text_ids, starts, ends = (
        text_ids[within_text],
        starts[short[within_text]],
        ends[short[within_text]],
    )
    if not len(text_ids):
        return

    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = b"".join([xxh3_128_digest(content[start:end]) for start, end in spans])
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    order = np.lexsort((low, high, text_ids))
    runs = find_equal_runs(text_ids[order], high[order], low[order])
    unique_indices = order[runs[:-1]]
    yield pa.record_batch(
        {
            **{
                name: texts[name].take(text_ids[unique_indices])
                for name in OWNER_COLUMNS
            },
            **dict(
                zip(
                    DIGEST_COLUMNS,
                    (high[unique_indices], low[unique_indices]),
                    strict=True,
                )
            ),
            "size": (ends - starts)[unique_indices].astype(np.int32),
            "starts": to_list_array(
                runs, (starts - offsets[text_ids])[order].astype(np.int32)
            ),
        }
    )
