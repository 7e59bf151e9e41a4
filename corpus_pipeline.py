"""Five-stage pipeline that turns raw documents into sampled training tokens.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces an
empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.mixing import mix_sources, compute_sampling_rates
from tieout.llm.piece_vocabulary import PieceVocabulary
from tieout.llm.pieces import sample_segmentations
from tieout.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from tieout.llm.repeats import remove_repeats
from tieout.llm.simhash import drop_near_duplicates
from tieout.scratch import new_scratch_path, scratch_scope, stage_in_folder

# Minimum fraction of a document's letters that must be confidently assigned to one known language.
MIN_LANGUAGE_SCORE = 0.5
# A repeated passage is removed if it reaches either the byte or the word threshold.
MIN_REPEAT_BYTES = 250
MIN_REPEAT_WORDS = 51


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the labelled documents.

    Null texts and texts without letters are dropped. The result is empty if no document is
    labelled. A null `lang` is filled with the predicted language. Duplicate rows are preserved.
    """
    predictions_df = identify_languages(docs, train_language_model(docs))
    filled_row = col("row").withField("lang", coalesce("row.lang", "lang")).alias("row")
    return (
        predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(filled_row)
        .select("row.*")
    )


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, choosing the smallest `doc_id`.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and recompute `n_chars`.

    Documents that become empty are dropped, including every copy of a long duplicated row.
    Documents without repeats pass through unchanged, even if their text is null or empty.
    """
    text = col("kept").cast("string")
    n_chars = length(text).cast(docs.schema["n_chars"].dataType)
    updated_row = col("row").withField("text", text).withField("n_chars", n_chars)
    is_unchanged = size("removed") == 0
    deduplicated_df = remove_repeats(
        docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS, whole_characters=True
    )
    retained_df = deduplicated_df.filter(is_unchanged | (length("kept") > 0))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return retained_df.select(row.alias("row")).select("row.*")


def resample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample to weight each source by the square root of its size, then shuffle.

    Upsampled copies keep their `doc_id`. A null source is treated as a separate source, and null
    texts are sampled like any other.
    """
    return mix_sources(docs, compute_sampling_rates(docs)).select("row.*")


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per row and decode them to verify.

    Copies of a document get the same three segmentations. A null or empty text gets a single
    segmentation with no token IDs.
    """
    return sample_segmentations(docs, PieceVocabulary(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_dedup", deduplicate_by_simhash),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", resample_to_target_weights),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        staging_path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = stage_in_folder(spark, transform(spark, docs, sf_dir), staging_path)
    return docs
