from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_dataframe
from tieout.llm import language, queries
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.viterbi import viterbi_decode

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh",
    "es": "ción ar os ue ra do ña qué ll ci ez an",
    "ru": "на ст то ро по ен ов ни ра ко",
    "uk": "ні ст ії ро ює ен ві ця ґа ко",
    "ja": "の に は を た 日 本 人",
    "zh": "的 一 是 不 了 日 本 人",
}


def generate_language_text(lang, seed=0, words=30):
    return generate_text(seed, words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, seed, 200))
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [(None, "no label"), ("und", "no language"), ("xx", None), ("yy", "123")]
    return train_language_model(make_dataframe(spark, "lang string, text string", rows))


def identify_texts(spark, model, texts, **options):
    return (
        identify_languages(make_documents(spark, texts), model, **options)
        .orderBy("row.doc_id")
        .collect()
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_tables, sample_documents):
    predictions = sorted(queries.document_languages(spark, sample_tables).collect())
    pairs = zip(predictions, sample_documents, strict=True)
    is_correct = [
        row.lang_pred == expected["lang"] for row, expected in pairs if row.held_out
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) > 0.97


def test_distinguishes_languages_with_same_script(spark, model):
    assert model.languages == sorted(SYLLABLES)
    predictions = identify_texts(
        spark, model, [generate_language_text(lang).upper() for lang in SYLLABLES]
    )
    assert [row.lang for row in predictions] == list(SYLLABLES)
    assert all(row.score > 0.99 and len(row.spans) == 1 for row in predictions)


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [
        ("en", generate_language_text("en")),
        ("es", generate_language_text("es", 1, 70)),
        ("ru", generate_language_text("ru")),
    ]
    text = "\U0001f600 " + " - ".join(part for _, part in parts)
    [prediction] = identify_texts(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang == "es" and 0.5 < prediction.score < 0.7


def test_switch_penalty_keeps_loanword_in_span_unless_script_differs(spark, model):
    texts = [
        f"{generate_language_text('en')} {word} {generate_language_text('en', 7)}"
        for word in ("doña", "нато")
    ]
    languages = [
        [span.lang for span in row.spans] for row in identify_texts(spark, model, texts)
    ]
    assert languages == [["en"], ["en", "ru", "en"]]
    [low_penalty_prediction, _] = identify_texts(spark, model, texts, switch_penalty=3)
    assert [span.lang for span in low_penalty_prediction.spans] == ["en", "es", "en"]


def test_unknown_script_gets_known_language_with_zero_score(spark, model):
    [greek, combining_marks] = identify_texts(spark, model, ["αβγ δεζ", "́̂"])
    assert (greek.lang, greek.score, combining_marks.lang) == ("en", 0, "und")


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    result_df = identify_languages(docs, model)
    assert result_df.select("row.*").dtypes == docs.dtypes
    predictions = result_df.collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 4 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.row.doc_id, row.score, row.spans)
        for row in predictions
        if row.lang == "und"
    ]
    assert sorted(undetermined) == [(key, 0, []) for key in range(4)]
    assert [row.lang for row in identify_texts(spark, model, [None])] == ["und"]


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(
        make_dataframe(spark, "lang string, text string", [])
    )
    assert [row[1:] for row in identify_texts(spark, empty_model, ["some text"])] == [
        ("und", 0, [])
    ]
    assert identify_texts(spark, model, []) == []


def test_raises_when_language_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    docs = spark.range(3, numPartitions=3).select(col("id").cast("string"), lit("text"))
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(docs.toDF("lang", "text"))


@pytest.mark.parametrize("penalty", [0, 0.7, 3])
def test_viterbi_matches_exhaustive_search(penalty):
    bounds = np.cumsum([0, 3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(size=(3, bounds[-1]))
    scores[0, ::4] = -np.inf
    labels = viterbi_decode(scores, bounds, penalty)
    for start, end in pairwise(bounds):
        positions = range(start, end)
        path_scores = {
            path: scores[list(path), positions].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=len(positions))
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)
