"""Predefined queries for the corpus operators. Each takes a SparkSession and a table directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from tieout.llm.columns import utf8_bytes
from tieout.llm.embeddings import find_near_duplicate_vectors
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.mixing import mix_sources, compute_sampling_rates
from tieout.llm.piece_vocabulary import PieceVocabulary
from tieout.llm.pieces import sample_segmentations
from tieout.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from tieout.llm.repeats import remove_repeats
from tieout.llm.simhash import find_near_duplicate_groups

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
# Minimum score (inclusive) for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from the `tables` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(key: Column, fold: int, num_folds: int) -> Column:
    return crc32(key.cast("string")) % num_folds == fold


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality with a tree model, holding out a quarter from training."""
    is_held_out = _in_fold(col("doc_id"), 2, 4)
    features = compute_document_statistics(read_table(spark, tables, "documents"))
    model = train_quality_model(
        features, read_table(spark, tables, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(features, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def sampled_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Sample three different SentencePiece encodings per document, with a round-trip check."""
    vocabulary = PieceVocabulary(get_tokenizer_path(PIECE_MODEL))
    return sample_segmentations(read_table(spark, tables, "documents"), vocabulary)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Resample to a shuffled corpus of the same size, weighting each source by sqrt(its size)."""
    docs = read_table(spark, tables, "documents").drop("copy", "shuffle_key")
    return mix_sources(docs, compute_sampling_rates(docs)).select(
        "row.*", "copy", "shuffle_key"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language and language spans, holding out a third from training."""
    docs = read_table(spark, tables, "documents")
    model = train_language_model(docs.filter(~_in_fold(col("doc_id"), 1, 3)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id",
        _in_fold(col("row.doc_id"), 1, 3).alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def removed_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return per-document counts and a hash of the kept text."""
    n_bytes = length(utf8_bytes("row.text")).cast("bigint")
    return remove_repeats(
        read_table(spark, tables, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label, and the representative kept."""
    return find_near_duplicate_vectors(
        read_table(spark, tables, "embeddings"), within="label"
    )
