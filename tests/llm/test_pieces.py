import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.brute_force import enumerate_segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_dataframe
from tieout.llm import batches, queries
from tieout.llm.piece_vocabulary import PieceVocabulary
from tieout.llm.pieces import decode_pieces, sample_segmentations


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(queries.get_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def chances_of(vocabulary, processor):
    """Return a function that computes exact segmentation probabilities for a short text."""
    piece_to_id = {
        processor.id_to_piece(piece_id): piece_id for piece_id in range(len(processor))
    }

    def compute_probabilities(text, alpha):
        segmentations = enumerate_segmentations(
            f" {text}".replace(" ", "▁"), piece_to_id
        )
        weights = {
            ids: math.exp(alpha * vocabulary.scores[list(ids)].sum())
            for ids in segmentations
        }
        total = sum(weights.values())
        return {ids: weight / total for ids, weight in weights.items()}

    return compute_probabilities


def group_by_document(samples_df):
    samples_by_doc = defaultdict(list)
    for row in sorted(samples_df.toArrow().to_pylist(), key=lambda row: row["sample"]):
        samples_by_doc[row["doc_id"]].append(row | {"ids": tuple(row["ids"])})
    return samples_by_doc


def test_samples_are_distinct_and_decode_to_original_text(
    spark, sample_tables, sample_documents, processor
):
    samples_by_doc = group_by_document(
        queries.sampled_segmentations(spark, sample_tables)
    )
    for document in sample_documents:
        samples = samples_by_doc[document["doc_id"]]
        assert len({row["ids"] for row in samples}) == len(samples)
        assert len(samples) == 3 or len(document["text"]) < 3
        assert {processor.decode(row["ids"]) for row in samples} == {document["text"]}
        assert all(row["round_trip"] and row["log_inclusion"] <= 0 for row in samples)


def test_large_sample_size_returns_every_segmentation_once(
    spark, vocabulary, chances_of
):
    texts = ["the", "a b", "in \U00020000é", "7"]
    samples_by_doc = group_by_document(
        sample_segmentations(make_documents(spark, texts), vocabulary, 12)
    )
    for doc_id, text in enumerate(texts):
        expected_probs = chances_of(text, 0.5)
        assert len(samples_by_doc[doc_id]) == len(expected_probs)
        actual_probs = {
            row["ids"]: math.exp(row["log_probability"])
            for row in samples_by_doc[doc_id]
        }
        assert actual_probs == pytest.approx(expected_probs)
        assert {row["log_inclusion"] for row in samples_by_doc[doc_id]} == {0}


def test_samples_without_replacement_with_unbiased_weights(
    spark, vocabulary, chances_of
):
    probs, trials = chances_of("the in", 0.1), 20_000
    docs = spark.range(trials).select(
        col("id").alias("doc_id"), lit("the in").alias("text")
    )
    samples_by_doc = group_by_document(
        sample_segmentations(docs, vocabulary, 3, alpha=0.1)
    )

    expected = Counter()
    observed = Counter()
    estimates = Counter()
    for a, b, c in permutations(probs, 3):
        prob = (
            probs[a] * probs[b] / (1 - probs[a]) * probs[c] / (1 - probs[a] - probs[b])
        )
        expected.update(dict.fromkeys([*enumerate((a, b, c)), (a, b)], prob))
    for samples in samples_by_doc.values():
        segmentations = [row["ids"] for row in samples]
        observed.update([*enumerate(segmentations), tuple(segmentations[:2])])
        for row in samples:
            estimates[row["ids"]] += (
                math.exp(row["log_probability"] - row["log_inclusion"]) / trials
            )
    for event, prob in expected.items():
        assert abs(observed[event] - prob * trials) < 5 * math.sqrt(prob * trials) + 3
    assert estimates == pytest.approx(probs, rel=0.06, abs=0.006)


def test_samples_depend_on_key_and_seed_but_not_partitioning(
    spark, vocabulary, monkeypatch
):
    docs = make_documents(spark, [generate_text(seed // 2, 40) for seed in range(20)])
    baseline = group_by_document(sample_segmentations(docs, vocabulary))
    assert baseline[0][0]["ids"] != baseline[1][0]["ids"]
    assert group_by_document(sample_segmentations(docs, vocabulary, seed=1)) != baseline
    monkeypatch.setattr(batches, "BYTES_PER_CHUNK", 900)
    assert (
        group_by_document(sample_segmentations(docs.repartition(2, "text"), vocabulary))
        == baseline
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    samples_df = sample_segmentations(make_edge_case_documents(spark), vocabulary, 2)
    by_doc = group_by_document(
        samples_df.withColumn("text", decode_pieces("ids", vocabulary))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert [row["text"] for row in by_doc[doc_id]] == ([text] * 2 if text else [""])
    assert (
        len(by_doc[100]),
        len({row["ids"] for row in by_doc[100]}),
        len(by_doc[None]),
    ) == (6, 4, 2)
    assert all(row["round_trip"] for rows in by_doc.values() for row in rows)


def test_decoding_skips_control_and_invalid_ids(spark, vocabulary, processor):
    hello_ids = processor.encode("Hello,  world")
    id_arrays = [
        None,
        [],
        [1, *hello_ids, None, -5, 99_999, 2],
        [processor.piece_to_id("<0xC3>")],
    ]
    df = make_dataframe(spark, "ids array<int>", [(ids,) for ids in id_arrays])
    decoded = [
        text for (text,) in df.select(decode_pieces("ids", vocabulary)).collect()
    ]
    assert decoded == [None, "", "Hello,  world", "�"]


def test_empty_input(spark, vocabulary):
    assert sample_segmentations(make_documents(spark, []), vocabulary).count() == 0
