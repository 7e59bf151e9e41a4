"""Check that results are unchanged when completed tasks are recomputed, as after executor loss."""

import pytest

import corpus_pipeline
from tieout.llm import queries


@pytest.mark.slow
@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.simhash_groups,
        queries.mixed_sources,
        queries.removed_repeats,
        queries.embedding_groups,
        corpus_pipeline.run,
    ],
)
def test_query_result_is_unchanged_after_shuffle_output_loss(
    spark, sample_tables, as_if_large, request, query
):
    expected = sorted(query(spark, sample_tables).collect())
    lost_outputs = request.getfixturevalue("lost_outputs")
    assert sorted(query(spark, sample_tables).collect()) == expected
    assert lost_outputs
