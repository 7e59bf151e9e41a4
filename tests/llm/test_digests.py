import math
from itertools import combinations
from zlib import crc32

from pyspark.sql.functions import concat_ws, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_dataframe
from tieout.llm.digests import compare_texts, digest_distance, compute_digest


def reference_digest_fields(text):
    """Compute the checksum, length code, two quartile ratios and bucket codes byte by byte."""
    data = (text or "").encode()
    bucket_counts = [0] * 256
    for offset in range(len(data)):
        first_byte, *next_bytes = data[offset : offset + 5].ljust(5, b"\0")
        for salt, pair in enumerate(combinations(next_bytes, 2), 1):
            hash_value = int.from_bytes([salt, first_byte, *pair]) * 0x9E3779B1 % 2**32
            bucket_counts[
                (hash_value ^ hash_value >> 15) * 0x85EBCA77 % 2**32 >> 24
            ] += 1
    quartiles = sorted(bucket_counts)[63:192:64]
    ratios = [15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    codes = [sum(count > quartile for quartile in quartiles) for count in bucket_counts]
    return crc32(data) % 256, int(math.log(len(data) + 1, 1.2)), *ratios, codes


def reference_digest(text):
    checksum, length, q1_ratio, q2_ratio, codes = reference_digest_fields(text)
    high_bits, low_bits = (
        int("".join(str(code >> bit & 1) for code in codes), 2) for bit in (1, 0)
    )
    return f"{checksum:02x}{length:02x}{q1_ratio:x}{q2_ratio:x}{high_bits:064x}{low_bits:064x}"


def reference_distance(text_a, text_b):
    (*a, a_codes), (*b, b_codes) = reference_digest_fields(
        text_a
    ), reference_digest_fields(text_b)
    header_distance = (
        (a[0] != b[0])
        + 8 * abs(a[1] - b[1])
        + 2 * abs(a[2] - b[2])
        + 2 * abs(a[3] - b[3])
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(x - y)] for x, y in zip(a_codes, b_codes, strict=True)
    )
    return min(header_distance + body_distance, 512)


def test_digests_and_distances_match_reference(spark, as_if_crowded):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(1, 100),
        generate_text(1, 110),
        generate_text(2, 100),
    ]
    pairs = list(combinations(texts, 2))
    digests_df = (
        make_dataframe(spark, "a string, b string", pairs)
        .select(compute_digest("a"), compute_digest("b"))
        .toDF("a", "b")
    )
    actual = digests_df.withColumn("difference", digest_distance("a", "b")).collect()
    assert actual == [
        (reference_digest(a), reference_digest(b), reference_distance(a, b))
        for a, b in pairs
    ]


def test_similarity_decreases_as_more_text_changes(spark):
    text = generate_text(1, 400)
    replacement = generate_text(2, 400)
    versions = [
        text[: len(text) - num_changed] + replacement[:num_changed]
        for num_changed in (0, 20, 300, 1000, len(text))
    ]
    df = make_documents(spark, versions).withColumn("original", lit(text))
    result_df = compare_texts(df, "original", {"new": "text"}).orderBy("doc_id")
    scores = [row.near_new for row in result_df.collect()]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.95 and 0 <= scores[-1] < 0.85


def test_edge_case_rows_match_themselves_and_suffix_lowers_similarity(spark):
    df = make_edge_case_documents(spark).withColumn(
        "longer", concat_ws("", "text", lit(" the end"))
    )
    actual = compare_texts(df, "text", {"self": "text", "longer": "longer"}).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS) + 4
    assert all(row.near_self == 1 and 0 <= row.near_longer < 1 for row in actual)


def test_distance_is_null_for_null_digest(spark):
    df = make_dataframe(spark, "a string, b string", [(None, reference_digest("a"))])
    assert df.select(digest_distance("a", "b")).collect() == [(None,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_texts(make_documents(spark, []), "text", {"self": "text"}).collect()
        == []
    )
