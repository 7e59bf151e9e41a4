from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct, when
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_dataframe
from tieout.llm import queries, token_tree
from tieout.llm.token_counts import ByteBpe, apply_edits, count_tokens
from tieout.scratch import stage

EDITED_TEXT_SCHEMA = (
    "text string, edits array<struct<start int, end int, replacement string>>"
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(queries.get_tokenizer_path(queries.BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def full_count():
    """Return a reference full-text token counter using Hugging Face with the same vocabulary."""
    reference_tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


fragment_strategy = st.sampled_from(
    [*" \n\t\x1c '.!sé7日", "  ", "the", "'ll", "re", "12", "\n\n"]
)
texts = st.lists(fragment_strategy, max_size=40).map("".join)


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts,
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 25), texts), max_size=6),
)
def test_incremental_count_matches_full_recount_after_each_edit(
    full_count, text, edits
):
    with patch.object(token_tree, "LEAF_CHARACTERS", 3):
        tree = token_tree.TokenTree(full_count, text)
        for offset, delete_length, replacement in edits:
            start = offset % (len(text) + 1)
            end = min(start + delete_length, len(text))
            tree.replace(start, end, replacement)
            text = text[:start] + replacement + text[end:]
            assert (tree.text, tree.characters[1], tree.tokens[1]) == (
                text,
                len(text),
                full_count(text),
            )


def test_persisted_trees_allow_incremental_recounts_across_jobs(
    spark, tokenizer, full_count
):
    text = generate_text(0, 20_000)
    counts_df = stage(count_tokens(make_documents(spark, [text]), tokenizer))
    for start in (50_000, 17):
        edits = array(struct(lit(start), lit(start + 30), lit("[cut]")))
        counts_df = stage(apply_edits(counts_df, edits, tokenizer))
        text = f"{text[:start]}[cut]{text[start + 30 :]}"
        [row] = counts_df.collect()
        assert (row.text, row.n_tokens) == (text, full_count(text))
        assert 0 < row.n_reencoded < 3 * token_tree.LEAF_CHARACTERS


def test_very_long_runs_of_one_character(tokenizer, full_count):
    text = f"a{' ' * 1_100_000}b\n\n{'x' * 200_000}\n"
    assert tokenizer.count(text) == full_count(text)


def test_edge_case_edits(spark, tokenizer, full_count):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 3, "x")], "one two"),
        ("one two", [(-5, 3, "1"), (2, 99, None)], "1 "),
        ("one two", [(3, None, ","), (99, 0, "!")], "one, two!"),
        ("one two", [(0, 7, ""), (0, 0, "new " * 500)], "new " * 500),
        (None, [], None),
        (None, [(4, 9, "new")], "new"),
    ]
    counts_df = count_tokens(
        make_dataframe(spark, EDITED_TEXT_SCHEMA, [case[:2] for case in cases]),
        tokenizer,
    )
    actual = (
        apply_edits(counts_df, "edits", tokenizer).select("text", "n_tokens").collect()
    )
    assert actual == [(text, full_count(text)) for *_, text in cases]


def test_edge_case_rows_and_null_token_trees(spark, tokenizer, full_count):
    counts_df = count_tokens(
        make_edge_case_documents(spark).withColumn("token_tree", lit("old")), tokenizer
    )
    null_trees_df = counts_df.withColumn(
        "token_tree", when(col("doc_id") % 2 == 0, col("token_tree"))
    )
    rows = apply_edits(
        null_trees_df.withColumnRenamed("n_tokens", "before"), array(), tokenizer
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 4
    assert all(row.before == row.n_tokens == full_count(row.text) for row in rows)


def test_empty_input(spark, tokenizer):
    counts_df = count_tokens(make_documents(spark, []), tokenizer)
    assert apply_edits(counts_df, array(), tokenizer).collect() == []
