"""A document quality classifier using boosted trees over text statistics.

The texts are scanned once. Their statistics form a narrow feature table used for both training and
scoring, so only that table is joined to the labels.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from tieout.llm.boosting import BoostedTrees, BoostingTrainer
from tieout.llm.samples import bounded_sample
from tieout.llm.text_statistics import text_statistics
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage


def compute_document_statistics(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Materialise each row's key and text `statistics`. Null text is treated as empty."""
    return stage(docs.select(key, text_statistics(text).alias("statistics")))


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    *,
    most_examples: int = 100_000,
    trainer: BoostingTrainer = BoostingTrainer(),
) -> BoostedTrees:
    """Fit boosted trees on a deterministic sample of at most `most_examples` labelled documents.

    Labels are 1 for high quality and 0 for low. Null keys and other label values are ignored, and
    multiple labels for a key are averaged. With no examples, the model scores every text as 0.5.
    """
    labels_df = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    )
    targets_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    keyed_df = features.select(col(key).alias("key"), "statistics")
    examples = bounded_sample(
        stage(LookupTable(targets_df, "key").attach(keyed_df)), most_examples
    )
    return trainer.fit(
        _to_feature_matrix(examples["statistics"]), examples["label"].to_numpy()
    )


def score_quality(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace `score`, the probability that a text is high quality given its `statistics`.

    Rows are scored independently, so identical texts get equal scores and duplicates are preserved.
    """

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(statistics)))

    return features.withColumn("score", arrow_udf(score, "double")("statistics"))


def _to_feature_matrix(statistics: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    return np.column_stack([field.to_numpy() for field in statistics.flatten()])
