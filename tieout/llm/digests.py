"""Locality-sensitive digests: similar documents produce similar fingerprints.

Byte triplets from a sliding window are hashed into buckets, and the digest encodes the quartile of
each bucket's count (based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash", 2013).
Digests have a fixed size and are compared using built-in functions, without the original texts.
"""

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    concat,
    conv,
    crc32,
    least,
    lit,
    lower,
    lpad,
    substring,
    when,
)

from tieout.llm.arrays import offsets_to_run_ids
from tieout.llm.batches import to_binary_array, flatten_bytes, make_text_udf
from tieout.llm.columns import utf8_bytes

NUM_BUCKETS = 256
WINDOW_SIZE = 5
# Approximate distance between two digests with uncorrelated buckets.
MAX_DIGEST_DISTANCE = 2 * NUM_BUCKETS

_LENGTH_STEP = 1.2
_RATIO_STEPS = 15
# Widths in hex digits: checksum, length, two quartile ratios, and the buckets' high and low bits.
_FIELD_WIDTHS = {
    "checksum": 2,
    "length": 2,
    "lower": 1,
    "middle": 1,
    "high": 64,
    "low": 64,
}
_HEADER_PENALTIES = {"length": 8, "lower": 2, "middle": 2}
# Penalty for a bucket whose quartile codes differ by one, two or three.
_BUCKET_PENALTIES = 1, 2, 6
_DIGITS_PER_WORD = 8


def compute_digest(text: Column | str) -> Column:
    """Compute the full text's digest as 134 lowercase hex digits, treating null as empty."""
    content = utf8_bytes(text)
    checksum = lpad(F.hex(crc32(content) % 256), 2, "0")
    return lower(
        concat(checksum, F.hex(make_text_udf(_quartile_codes, "binary")(content)))
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance from 0 (equal) to `MAX_DIGEST_DISTANCE`, or null for a null digest."""

    def parse_field_pair(field: str, offset: int = 0) -> list[Column]:
        prior_widths = list(_FIELD_WIDTHS.values())[: list(_FIELD_WIDTHS).index(field)]
        start = sum(prior_widths) + offset + 1
        width = min(_FIELD_WIDTHS[field], _DIGITS_PER_WORD)
        hex_values = (substring(digest, start, width) for digest in (left, right))
        return [conv(hex_value, 16, 10).cast("bigint") for hex_value in hex_values]

    def field_distance(field: str) -> Column:
        a, b = parse_field_pair(field)
        return F.abs(a - b)

    total = least(field_distance("checksum"), lit(1))
    for field, penalty in _HEADER_PENALTIES.items():
        total += penalty * field_distance(field)
    for offset in range(0, _FIELD_WIDTHS["high"], _DIGITS_PER_WORD):
        total += _bucket_distance(
            *parse_field_pair("high", offset), *parse_field_pair("low", offset)
        )
    return when(total > MAX_DIGEST_DISTANCE, MAX_DIGEST_DISTANCE).otherwise(total)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert `digest_distance` to a similarity score in [0, 1], where 1 means equal digests."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def compare_texts(df: DataFrame, text_col: str, others: Mapping[str, str]) -> DataFrame:
    """Compare a text with other texts in the same row, such as its revisions, using digests.

    Adds or replaces `fingerprint` and, for each name in `others`, `NAME_fingerprint` (that column's
    digest) and `near_NAME` (its similarity to `text_col`). Null texts are treated as empty, and
    identical texts score 1. Rows are processed independently, so duplicates are preserved.
    """
    digests = {
        f"{name}_fingerprint": compute_digest(column) for name, column in others.items()
    }
    scores = {
        f"near_{name}": digest_similarity("fingerprint", f"{name}_fingerprint")
        for name in others
    }
    return df.withColumns(
        {"fingerprint": compute_digest(text_col), **digests}
    ).withColumns(scores)


def _bucket_distance(
    high_a: Column, high_b: Column, low_a: Column, low_b: Column
) -> Column:
    """Sum the penalties for 32 buckets, given the high and low quartile bits of both digests."""
    high = high_a.bitwiseXOR(high_b)
    low = low_a.bitwiseXOR(low_b)
    diff_two = high.bitwiseAND(bitwise_not(low))
    diff_three = high.bitwiseAND(low).bitwiseAND(bitwise_not(high_a.bitwiseXOR(low_a)))
    diff_one = low.bitwiseXOR(diff_three)
    penalty_masks = zip(
        _BUCKET_PENALTIES, (diff_one, diff_two, diff_three), strict=True
    )
    return sum(penalty * bit_count(mask) for penalty, mask in penalty_masks)


def _bucket_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's triplet counts per bucket and its byte length.

    The first byte of each window forms a triplet with every pair of the remaining bytes. Texts are
    zero-padded at the end, so even a single-byte text produces triplets.
    """
    data, offsets = flatten_bytes(texts, bytes(WINDOW_SIZE - 1))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, 0).astype(np.uint32), WINDOW_SIZE
    )
    row_ids = offsets_to_run_ids(offsets)
    # Assign windows that start in the padding to an extra row, which is dropped from the result.
    row_ids[offsets[1:, None] - np.arange(1, WINDOW_SIZE)] = len(texts)
    row_offsets = row_ids[: len(windows)] * NUM_BUCKETS
    counts = np.zeros((len(texts) + 1) * NUM_BUCKETS, np.int64)
    for salt, (second, third) in enumerate(combinations(range(1, WINDOW_SIZE), 2), 1):
        triplets = (
            salt << 24
            | windows[:, 0] << 16
            | windows[:, second] << 8
            | windows[:, third]
        )
        hashes = triplets * np.uint32(0x9E3779B1)
        buckets = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA77) >> 24
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    return counts.reshape(-1, NUM_BUCKETS)[:-1], np.diff(offsets) - (WINDOW_SIZE - 1)


def _quartile_codes(texts: pa.Array) -> pa.BinaryArray:
    counts, lengths = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 * np.arange(1, 4) - 1]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    q1_ratio, q2_ratio = _RATIO_STEPS * quartiles.T[:2] // np.maximum(quartiles.T[2], 1)
    fields = [
        np.log1p(lengths) // np.log(_LENGTH_STEP),
        q1_ratio << 4 | q2_ratio,
        np.packbits(codes >> 1, axis=1),
        np.packbits(codes & 1, axis=1),
    ]
    packed = np.column_stack(fields).astype(np.uint8)
    return to_binary_array(np.arange(len(texts) + 1) * packed.shape[1], packed.ravel())
