import pytest
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.rows import make_dataframe
from tieout.scratch import stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def make_corpus(spark, texts):
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 3 else None,
            f"site {doc_id % 2}" if doc_id % 5 else None,
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, SCHEMA, rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 400) for seed in range(30)]
    passage = generate_text(99, 100)
    dirty_texts = [
        clean_texts[3],
        clean_texts[4].upper(),
        "1 2 3",
        None,
        f"{generate_text(50, 300)}<{passage}",
        f"{passage}>{generate_text(51, 300)}",
    ]
    docs = make_corpus(spark, clean_texts + dirty_texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)))
        results[name] = sorted(docs.collect())
    assert [row.doc_id for row in results["language_id"]] == [*range(32), 34, 35]
    assert {row.lang for row in results["language_id"]} == {"en"}
    assert [row.doc_id for row in results["simhash_dedup"]] == [*range(30), 34, 35]
    expected_texts = [
        *clean_texts,
        f"{generate_text(50, 300)}<",
        f">{generate_text(51, 300)}",
    ]
    assert [(row.text, row.n_chars) for row in results["suffix_array_dedup"]] == [
        (text, len(text)) for text in expected_texts
    ]
    mixed_rows = results["source_mixing"]
    assert set(mixed_rows) < set(results["suffix_array_dedup"]) and len(
        mixed_rows
    ) > len(set(mixed_rows))

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in encoded_rows) == sorted(
        [row.doc_id for row in mixed_rows] * 3
    )
    assert all(row.round_trip for row in encoded_rows)


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    def make_passage(prefix, num_words, separator=" "):
        return separator.join(f"{prefix}{i % 10}" for i in range(num_words))

    # Synthetic passages, all under 250 bytes.
    cross_doc = make_passage("a", 51)
    within_doc = make_passage("b", 51, "\u00a0")
    too_short = make_passage("c", 50)
    texts = [
        f"one {cross_doc} two",
        f"é\n{cross_doc}",
        f"{within_doc} and {within_doc}",
        f"three {too_short}",
        f"{too_short} four",
    ]
    deduped_df = STAGES["suffix_array_dedup"](spark, make_corpus(spark, texts), "")
    assert [(row.text, row.n_chars) for row in sorted(deduped_df.collect())] == [
        (text, len(text)) for text in ["one  two", "é\n", " and ", *texts[3:]]
    ]


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("language_id", [None, 4, 5, 6, 7, 8, 9, 9]),
        ("simhash_dedup", [None, 0, 3, 4, 5, 6, 7, 8, 9]),
        ("suffix_array_dedup", [None, 0, 1, 2, 3, 4, 5, 6]),
        ("source_mixing", None),
        ("sentencepiece", None),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, keys):
    docs = make_corpus(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 200), generate_text(2, 200)]
    )
    docs = docs.withColumn("doc_id", nullif("doc_id", lit(10))).union(
        docs.filter("doc_id = 9")
    )
    docs = with_conflicting_columns(docs)
    result_df = STAGES[name](spark, docs, "")
    actual_keys = [row.doc_id for row in result_df.orderBy("doc_id").collect()]
    assert actual_keys == keys if keys else actual_keys
    assert result_df.dtypes == docs.dtypes or name == "sentencepiece"
    assert STAGES[name](spark, docs.limit(0), "").collect() == []
