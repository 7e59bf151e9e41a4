from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.brute_force import find_repeated_spans, remove_spans
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text
from tieout.llm import queries
from tieout.llm.repeats import remove_repeats, find_repeat_groups
from tieout.llm.suffix_array import Strip, SuffixArray
from tieout.llm.whole_repeats import maximal_repeats


def assert_removal_matches_brute_force(docs, length):
    results = remove_repeats(docs, length).collect()
    assert len(results) == docs.count()
    texts = [(result.row.text or "").encode() for result in results]
    spans = find_repeated_spans(texts, length)
    assert [result.removed for result in results] == spans
    assert [result.kept for result in results] == list(map(remove_spans, texts, spans))


def test_query_matches_brute_force_on_sample_data(
    spark, sample_tables, sample_documents
):
    texts = [row["text"].encode() for row in sample_documents]
    expected = []
    for doc_id, (text, spans) in enumerate(
        zip(texts, find_repeated_spans(texts, 400), strict=True)
    ):
        deduped = remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduped),
                len(spans),
                sha256(deduped).hexdigest(),
            )
        )
    assert sorted(queries.removed_repeats(spark, sample_tables).collect()) == expected


def test_edge_case_rows(spark):
    assert_removal_matches_brute_force(make_edge_case_documents(spark), 400)


def test_skewed_buckets_are_split_into_single_windows(spark, as_if_crowded):
    rng, passage = Random(0), generate_text(0, 200)
    texts = [f"<{passage[:size]}>" for size in (398, 399, 400)] + [
        f"[{generate_text(1, 90)[:399]}]"
    ]
    texts += [
        f"({generate_text(1, 90)[:399]})",
        "ab" * 200,
        "cd" * 201,
        generate_text(2, 90) * 2,
    ]
    for seed in range(10, 50):
        start = rng.randrange(40)
        texts.append(
            generate_text(seed, 50)
            + passage[start : start + rng.randint(390, 460)]
            + generate_text(-seed, 9)
        )
    assert_removal_matches_brute_force(make_documents(spark, texts), 400)


@pytest.mark.parametrize("length", [1, 12])
def test_short_repeats_in_random_texts(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    assert_removal_matches_brute_force(make_documents(spark, [*texts, "xyz"]), length)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # Each pair of accented letters shares one of its two UTF-8 bytes.
    docs = make_documents(spark, ["1 é shared é 2", "3 ĩ shared è 4"])
    results = (
        remove_repeats(docs, 8, whole_characters=True).orderBy("row.doc_id").collect()
    )
    assert [(result.kept, result.removed) for result in results] == [
        (b"1  2", [(2, 14)]),
        (b"3  4", [(2, 14)]),
    ]


def test_groups_list_every_occurrence_and_cover_removed_spans(spark):
    rng = Random(0)
    texts = ["".join(rng.choices("ab", k=70)).encode() for _ in range(30)]
    groups = defaultdict(set)
    for group_id, doc_id, start, end in find_repeat_groups(
        make_documents(spark, texts), 11
    ).collect():
        groups[group_id, texts[doc_id][start:end]].add((doc_id, start))

    assert len({group_id for group_id, _ in groups}) == len(groups)
    assert max(map(len, groups.values())) > 3
    covered = set()
    for (_, substring), occurrences in groups.items():
        expected_occurrences = {
            (doc_id, pos)
            for doc_id in range(30)
            for pos in range(70)
            if texts[doc_id].startswith(substring, pos)
        }
        assert occurrences == expected_occurrences and len(occurrences) > 1
        covered |= {
            (doc_id, pos)
            for doc_id, start in occurrences
            for pos in range(start, start + len(substring))
        }
    spans_by_doc = enumerate(find_repeated_spans(texts, 11))
    assert covered == {
        (doc_id, pos)
        for doc_id, spans in spans_by_doc
        for span in spans
        for pos in range(*span)
    }


def test_maximal_repeats_match_brute_force(spark):
    rng, passage = Random(1), generate_text(0, 20)
    texts = ["".join(rng.choices("ab", k=60)) for _ in range(15)] + ["xy" * 20, ""]
    texts += [
        passage,
        passage,
        f"{passage[:70]}!",
        f"<{passage[30:60]}>",
        f"{passage[20:]} {passage}",
    ]
    texts = [text.encode() for text in texts]
    groups, group_ids = defaultdict(set), set()
    for group_id, doc_id, start, end in maximal_repeats(
        make_documents(spark, [*texts, None]), 11
    ).collect():
        groups[texts[doc_id][start:end]].add((doc_id, start))
        group_ids.add(group_id)
    assert groups == brute_force.maximal_repeats(texts, 11)
    assert len(group_ids) == len(groups) and len(groups[passage.encode()]) == 3


padding_strategy = st.text("ab", max_size=5).map(str.encode)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(padding_strategy, padding_strategy), max_size=12))
def test_interval_scan_finds_exactly_the_maximal_repeats(paddings):
    strips = [Strip(left + b"CORE" + right, len(left), 1) for left, right in paddings]
    suffix_array, actual = SuffixArray(strips, 9), {}
    for length, ranks in suffix_array.maximal_repeats():
        strip_index, start = suffix_array.places[ranks][0]
        actual[strips[strip_index].text[start : start + length]] = set(
            suffix_array.places[ranks]
        )
    assert actual == brute_force.maximal_repeats([strip.text for strip in strips], 9)


def test_empty_input(spark):
    for operator in (remove_repeats, find_repeat_groups, maximal_repeats):
        assert operator(make_documents(spark, [])).count() == 0
