import subprocess
import sys
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tests.llm.brute_force import (
    build_hamming_adjacency,
    simhash,
    find_min_reachable_keys,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_dataframe
from tieout.llm import queries, tiles
from tieout.llm.simhash import (
    choose_chain_length,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)


def expected_groups(texts, shingle_words=4, max_distance=4):
    fingerprints = [simhash(text, shingle_words) for text in texts]
    component_ids = find_min_reachable_keys(
        list(range(len(texts))), build_hamming_adjacency(fingerprints, max_distance)
    )
    return list(zip(range(len(texts)), fingerprints, component_ids, strict=True))


def test_query_matches_brute_force_on_sample_data(
    spark, sample_tables, sample_documents
):
    expected = expected_groups([row["text"] for row in sample_documents])
    assert len(
        {(fingerprint, component_id) for _, fingerprint, component_id in expected}
    ) > len({row[2] for row in expected})
    actual = sorted(queries.simhash_groups(spark, sample_tables).collect())
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]


def test_large_duplicate_groups_and_edge_case_texts(spark, as_if_crowded):
    base_text = generate_text(0, 300)
    texts = [base_text] * 20 + [
        f"{base_text} {generate_text(seed, 4)}" for seed in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        base_text.upper().replace(" ", "\t\n"),
        "É",
        "é",
        generate_text(9, 300),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), shingle_words=3, max_distance=3
    )
    actual = sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups_df.collect()
    )
    assert actual == expected_groups(texts, 3, 3)


@pytest.mark.parametrize(
    ("distance", "links"),
    [(0, None), (1, None), (4, None), (4, 3), (4, 4), (4, 5), (9, None)],
)
def test_links_pairs_at_max_hamming_distance_but_not_beyond(
    spark, monkeypatch, distance, links
):
    monkeypatch.setattr(tiles, "ROWS_PER_BLOCK", 1)
    rng, fingerprints = Random(distance), set()
    for num_flips in [distance, distance + 1] * 300:
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)),
        }
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    neighbor_pairs = np.argwhere(
        build_hamming_adjacency(sorted(fingerprints), distance)
    )

    nodes_df = make_dataframe(spark, "node bigint", [(node,) for node in nodes])
    expected = {frozenset((nodes[a], nodes[b])) for a, b in neighbor_pairs if a != b}
    assert (
        set(map(frozenset, link_fingerprints(nodes_df, distance, links).collect()))
        == expected
    )


def test_chain_length_grows_with_corpus_size():
    sizes = [0, 10**6, 10**9, 10**11, 10**13]
    assert [choose_chain_length(size, 4) for size in sizes] == [2, 2, 3, 4, 5]
    assert {choose_chain_length(size, 0) for size in sizes} == {1}


def test_executor_code_unpickles_without_tieout_installed(spark):
    with patch("tieout.llm.simhash.map_tiles") as mock_map_tiles:
        link_fingerprints(spark.range(1).toDF("node"), 4)
    script = "import pickle, sys; sys.modules['tieout'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernel = cloudpickle.dumps(mock_map_tiles.call_args.args[2])
    subprocess.run([sys.executable, "-c", script], input=pickled_kernel, check=True)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    doc_ids = sorted((row.doc_id for row in deduped_df.collect()), key=str)
    assert doc_ids == [0, 100, 100, 3, 4, 5, 6, 7, 8, None]


def test_component_id_prefers_non_null_keys(spark):
    docs = make_dataframe(
        spark, "doc_id bigint, text string", [(None, "a"), (7, "a"), (None, "b")]
    )
    groups_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert groups_df.orderBy(col("component_id"), "doc_id").collect() == [
        (None, None),
        (None, 7),
        (7, 7),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0
