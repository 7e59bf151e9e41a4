import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_dataframe
from tieout.llm import queries
from tieout.llm.boosting import BoostingTrainer
from tieout.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    scores = (
        queries.quality_scores(spark, sample_tables)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(scores) == 1000 and all(0 < row.score < 1 for row in scores)
    is_correct = [
        row.predicted == row.quality
        for row in scores
        if row.held_out and row.quality is not None
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.93


def test_statistics_match_hand_computed_values(spark):
    stats_df = compute_document_statistics(
        make_documents(spark, ["Go on.\nGo on.\n12 ###", None, ""])
    )
    stats_by_doc = {doc_id: stats.asDict() for doc_id, stats in stats_df.collect()}
    expected = {
        "characters": 20,
        "words": 6,
        "lines": 3,
        "space_share": 5 / 20,
        "upper_share": 2 / 20,
        "symbol_share": 3 / 20,
        "word_length": 15 / 6,
        "finished_line_share": 2 / 3,
        "repeated_word_share": 2 / 6,
        "top_word_share": 1 / 6,
        "repeated_pair_share": 1 / 5,
        "repeated_phrase_share": 0,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats_by_doc[0][name] for name in expected} == pytest.approx(expected)
    assert set(stats_by_doc[1].values()) == set(stats_by_doc[2].values()) == {0}


def test_trees_learn_xor_and_flat_traversal_matches_recursive_traversal():
    rows = np.random.default_rng(0).random((4000, 5), np.float32)
    labels = ((rows[:, 1] > 0.3) != (rows[:, 3] > 0.6)).astype(float)
    model = BoostingTrainer().fit(rows[:3000], labels[:3000])
    probs = model.probabilities(rows[3000:])
    assert np.mean((probs > 0.5) == labels[3000:]) > 0.98

    def traverse(row, features, thresholds, leaves, node=0):
        if node >= len(features):
            return leaves[node - len(features)]
        child = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return traverse(row, features, thresholds, leaves, child)

    trees = list(zip(model.features, model.thresholds, model.leaves, strict=True))
    margins = [
        model.base_margin + sum(traverse(row, *tree) for tree in trees)
        for row in rows[3000:]
    ]
    assert probs == pytest.approx(1 / (1 + np.exp(-np.array(margins))))


def test_training_with_capped_sample_and_dirty_labels_is_independent_of_partitioning(
    spark,
):
    texts = [
        generate_text(seed, 60) if seed % 2 else "buy $$$ now " * seed
        for seed in range(200)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (7, 1),
        (999, 0),
    ]
    stats_df = compute_document_statistics(make_documents(spark, texts))
    labels_df = make_dataframe(spark, LABEL_SCHEMA, label_rows)
    model = train_quality_model(
        stats_df, with_conflicting_columns(labels_df), most_examples=80
    )
    retrained_model = train_quality_model(
        stats_df.repartition(5), labels_df, most_examples=80
    )
    assert (model.leaves == retrained_model.leaves).all()
    scores = score_quality(stats_df, model).filter("doc_id > 4").collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scores)


def test_edge_case_rows_score_one_half_without_labels(spark):
    stats_df = compute_document_statistics(make_edge_case_documents(spark))
    model = train_quality_model(stats_df, make_dataframe(spark, LABEL_SCHEMA, []))
    scores = score_quality(stats_df, model).collect()
    assert [row.score for row in scores] == [0.5] * (len(EDGE_CASE_TEXTS) + 4)
    assert np.isfinite([row.statistics for row in scores]).all()


def test_empty_input(spark):
    stats_df = compute_document_statistics(make_documents(spark, []))
    model = train_quality_model(stats_df, make_dataframe(spark, LABEL_SCHEMA, [(1, 1)]))
    assert score_quality(stats_df, model).collect() == []
