"""Span-level language identification for mixed-language texts.

A word's script restricts its candidates to the languages written in that script. Character n-grams
then score the word for each candidate, and Viterbi decoding finds the best label sequence for the
whole text, with a penalty for each language switch. Training uses all labelled texts, and the model
size depends only on the number of languages.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_valid_utf8, struct

from tieout.llm.arrays import find_equal_runs, offsets_to_run_ids
from tieout.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    to_list_array,
    share,
    to_struct_array,
    make_text_udf,
)
from tieout.llm.viterbi import viterbi_decode
from tieout.llm.words import NGRAM_BITS, NGRAMS_PER_CHARACTER, SCRIPTS, Words
from tieout.scratch import stage

UNDETERMINED = "und"
# Capped because the model is broadcast and takes 1 MB per language.
MOST_LANGUAGES = 256
# A language is a candidate for the scripts that make up at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.02
# Smoothing weight: the share of a language's n-grams assumed to come from all languages equally.
_BORROWED = 0.02
_NUM_NGRAM_BUCKETS = 2**NGRAM_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + len(SCRIPTS)
_SPAN_TYPE = "struct<start bigint, end bigint, lang string>"
_LANGUAGE_TYPE = f"lang string, score double, spans array<{_SPAN_TYPE}>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language hashed n-gram scores and a mask of the scripts each language uses."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    docs: DataFrame, lang: str = "lang", text: str = "text"
) -> LanguageModel:
    """Train a model on the n-gram and script counts of all labelled texts that contain a letter.

    Duplicate rows are counted each time. Rows labelled `und` (undetermined) or null are ignored.
    """
    labelled_df = docs.select(
        col(lang).alias("lang"), make_valid_utf8(text).alias("text")
    )
    labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        _count_features, "lang string, cell bigint, count bigint"
    )
    totals_df = stage(
        partial_counts_df.groupBy("lang", "cell").agg(F.sum("count").alias("count"))
    )
    _check_language_count(totals_df.select("lang").distinct().count())

    totals = totals_df.toArrow()
    languages = sorted(totals["lang"].unique().to_pylist())
    language_ids = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts[language_ids, totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NUM_NGRAM_BUCKETS])
    )

    # Scores are relative to the mean over all languages, so an unseen n-gram favours no language.
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    ngram_scores = np.log(_BORROWED + (1 - _BORROWED) * ratios) / NGRAMS_PER_CHARACTER
    return LanguageModel(languages, ngram_scores, script_freqs >= _MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return each input row as the struct `row`, with its `lang`, `score` in [0, 1] and `spans`.

    Spans are `(start, end, lang)` with zero-based code point offsets. Each letter votes for its
    span's language, weighted by the span's confidence, unless its script is unknown to the model.
    `lang` is the language with the most votes, with ties going to the first in sorted order, and
    `score` is its votes per letter.

    A null text, a text without letters, or a model without languages gives `und`, 0 and no spans.
    Rows are classified independently, so duplicates are preserved.
    """
    broadcast_model = share(model)
    identify_udf = make_text_udf(
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        _LANGUAGE_TYPE,
    )
    fallback = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
        f"struct<{_LANGUAGE_TYPE}>"
    )
    prediction = identify_udf(make_valid_utf8(text)) if model.languages else fallback
    return docs.select(struct("*").alias("row"), prediction.alias("found")).select(
        "row", "found.*"
    )


def _check_language_count(count: int) -> None:
    if count > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition: n-grams first, then letters per script."""
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for chunk in iter_chunks(batches):
        for language in chunk["lang"].unique():
            words = Words(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            counts = counts_by_language[language.as_py()]
            for ngrams in words.grams():
                np.add.at(counts, ngrams, 1)
            np.add.at(counts, _NUM_NGRAM_BUCKETS + words.scripts, words.lengths)
            _check_language_count(len(counts_by_language))
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": labels, "cell": feature_ids, "count": counts[feature_ids]}
        )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = Words(texts)
    is_known_script = model.uses_script.any(axis=0)
    script_mask = np.where(model.uses_script | ~is_known_script, 0, -np.inf).astype(
        np.float32
    )
    scores = (
        words.scores(model.gram_scores) * is_known_script[words.scripts]
        + script_mask[:, words.scripts]
    )
    labels = viterbi_decode(scores, words.bounds, switch_penalty)
    word_text_ids = offsets_to_run_ids(words.bounds)

    span_offsets = find_equal_runs(word_text_ids, labels)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    span_text_ids = word_text_ids[first_words]
    span_labels = labels[first_words]
    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
    label_scores = span_scores[span_labels, np.arange(len(first_words))]
    confidence = np.exp(label_scores - np.logaddexp.reduce(span_scores, axis=0))
    known_letter_counts = np.add.reduceat(
        words.lengths * is_known_script[words.scripts], first_words
    )

    votes = np.zeros((len(texts), len(model.languages)))
    np.add.at(votes, (span_text_ids, span_labels), known_letter_counts * confidence)
    letter_counts = np.bincount(word_text_ids, words.lengths, len(texts))
    languages = pa.array([*model.languages, UNDETERMINED])
    spans = to_struct_array(
        start=words.starts[first_words],
        end=words.starts[last_words] + words.lengths[last_words],
        lang=languages.take(span_labels),
    )
    return to_struct_array(
        lang=languages.take(
            np.where(letter_counts > 0, votes.argmax(axis=1), len(model.languages))
        ),
        score=np.minimum(votes.max(axis=1) / np.maximum(letter_counts, 1), 1),
        spans=to_list_array(np.searchsorted(first_words, words.bounds), spans),
    )
