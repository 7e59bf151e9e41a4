import math

import numpy as np

from tests.llm.brute_force import build_cosine_adjacency, find_min_reachable_keys
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_dataframe
from tieout.llm import queries
from tieout.llm.embeddings import find_near_duplicate_vectors
from tieout.llm.quantizers import VectorIndex

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def make_vectors_with_cosines(rng, vectors, cosines):
    """Generate unit vectors with the given cosine similarities to `vectors`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return l2_normalize(
        cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def search(spark, vectors, labels, **options):
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    df = make_dataframe(spark, SCHEMA, rows).repartition(3)
    return sorted(find_near_duplicate_vectors(df, within="label", **options).collect())


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_with_cosines(
                rng, base_vectors, rng.uniform(0.925, 0.94, 3000)
            ),
        ]
    )
    labels = np.zeros(len(vectors), int)
    expected = build_cosine_adjacency(vectors, labels, 0.93).sum(axis=1)
    actual = np.array(
        [row.n_links for row in search(spark, vectors, labels, most_examples=2000)]
    )
    assert (actual <= expected).all() and (actual[:3000] == actual[3000:]).all()
    assert actual.sum() >= 0.97 * expected.sum() > 3000


def test_skewed_inverted_lists_count_each_link_once(spark, as_if_crowded):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(200, 20)))
    cluster = make_vectors_with_cosines(
        rng, base_vectors[[0] * 90], rng.uniform(0.94, 1, 90)
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:10],
            base_vectors[[1] * 30],
            3 * base_vectors[:5],
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 3).astype(int)
    adjacency = build_cosine_adjacency(vectors, labels, 0.93)
    component_ids = find_min_reachable_keys(list(range(len(vectors))), adjacency)
    expected = [
        (key, adjacency[key].sum(), component_id, key == component_id)
        for key, component_id in enumerate(component_ids)
    ]
    assert search(spark, vectors, labels, recall=1) == expected


def test_quantized_codes_prune_most_pairs_without_false_negatives():
    rng = np.random.default_rng(2)
    train_vectors, indexed_vectors = np.split(
        l2_normalize(rng.normal(size=(4400, 64))), [4000]
    )
    index = VectorIndex(train_vectors, 28**4, 0.93, 0.99)
    query_vectors = make_vectors_with_cosines(rng, indexed_vectors, np.full(400, 0.93))
    assert len(index.probes(query_vectors)[0]) < 400 * 0.05 * 28**2
    candidate_mask = index.candidates(
        0, query_vectors, *index.encode(indexed_vectors, np.zeros(400, int))
    )
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.02


def test_billion_vector_index_maintains_recall_with_few_probes():
    rng = np.random.default_rng(3)
    train_vectors, held_out = np.split(
        l2_normalize(rng.normal(size=(17_384, 64))), [16_384]
    )
    index = VectorIndex(train_vectors, 10**9, 0.93, 0.99)
    row_indices, cells = index.probes(
        np.vstack(
            [held_out, make_vectors_with_cosines(rng, held_out, np.full(1000, 0.93))]
        )
    )
    probed_cells = np.split(cells, np.flatnonzero(np.diff(row_indices)) + 1)
    hits = [
        a[0] in b or b[0] in a
        for a, b in zip(probed_cells[:1000], probed_cells[1000:], strict=True)
    ]
    assert np.mean(hits) > 0.975 and len(cells) < 2000 * 150


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(key, vector, 1) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected_singletons = [(key, 0, key, True) for key, _, _ in rows]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2.1e-300], 1),
    ]
    rows += [(40, [5.0], 1), (41, [7.0], 1)]

    df = with_conflicting_columns(
        make_dataframe(spark, SCHEMA.replace("float", "double"), rows)
    )
    actual = find_near_duplicate_vectors(df, within="label").orderBy("vec_id").collect()
    expected_duplicates = [
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert actual == [(None, 3, 30, False), *expected_singletons, *expected_duplicates]


def test_sample_data_has_no_near_duplicates(spark, sample_tables):
    actual = sorted(queries.embedding_groups(spark, sample_tables).collect())
    assert actual == [(key, 0, key, True) for key in range(500)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_dataframe(spark, SCHEMA, [])).collect() == []
    )
