"""A persisted logistic regression over categorical features, shared by the review models.

Each training run adds a version to the model directory, and scoring uses the latest complete one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, concat_ws, lit

from tieout.scratch import checkpoint
from tieout.storage import list_names, partition_values, write_text

_NUM_HASH_FEATURES = 2**14
_REGULARISATION = 0.001
_MAX_ITERATIONS = 25
# Round scores to hide run-to-run floating-point differences from summing across partitions.
_SCORE_DECIMALS = 6
_COMPLETION_MARKER = "_complete"


def build_features(**values: Column | Sequence[Column]) -> Column:
    """Build the `traits` array of `name=value` strings. A column sequence forms a feature cross."""
    features = []
    for name, value in values.items():
        columns = [value] if isinstance(value, Column) else value
        filled = [coalesce(column.cast("string"), lit("?")) for column in columns]
        features.append(concat(lit(f"{name}="), concat_ws("/", *filled)))
    return array(*features).alias("traits")


def bucketize(value: Column, *thresholds: float) -> Column:
    """Return the number of thresholds that `value` exceeds, or null if it is null."""
    return sum((value > threshold).cast("int") for threshold in thresholds)


def train(
    examples: DataFrame, label_col: str, model_dir: str
) -> LogisticRegressionModel:
    """Fit a model on the `traits` of rows with a non-null boolean label and save it to `model_dir`.

    Identical examples are aggregated into one weighted row. One featureless example per class acts
    as a prior, so a model can be trained even before both classes have been observed.
    """
    spark = examples.sparkSession
    labelled = examples.dropna(subset=label_col)
    weighted = labelled.groupBy(
        "traits", col(label_col).cast("double").alias("label")
    ).count()
    prior = spark.range(0, 2, numPartitions=1).select(
        array().cast("array<string>"), col("id").cast("double"), lit(1)
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(
        _hash_features(checkpoint(weighted.union(prior)), _NUM_HASH_FEATURES)
    )

    version_dir = (
        f"{model_dir}/version={max(_versions(spark, model_dir), default=0) + 1}"
    )
    model.save(version_dir)
    write_text(spark, f"{version_dir}/{_COMPLETION_MARKER}", "")
    return model


def load(spark: SparkSession, model_dir: str) -> LogisticRegressionModel:
    """Load the latest model version in `model_dir` that has a completion marker."""
    for version in sorted(_versions(spark, model_dir), reverse=True):
        version_dir = f"{model_dir}/version={version}"
        if _COMPLETION_MARKER in list_names(spark, version_dir):
            return LogisticRegressionModel.load(version_dir)
    raise FileNotFoundError(f"no trained model in {model_dir}")


def score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace the `traits` column with the predicted `probability` of the positive class."""
    scored = model.transform(_hash_features(df, model.numFeatures))
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return scored.select(*df.columns, probability.alias("probability")).drop("traits")


def train_and_score(
    reviews: DataFrame, label_col: str, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on labelled reviews before `cutoff` and score all reviews on or after it."""
    reviews = checkpoint(reviews)
    before_cutoff = col("reviewed_at").cast("date") < cutoff
    model = train(reviews.filter(before_cutoff), label_col, model_dir)
    return score(reviews.filter(~before_cutoff).drop(label_col, "reviewed_at"), model)


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    ).transform(df)


def _versions(spark: SparkSession, model_dir: str) -> list[int]:
    return list(map(int, partition_values(spark, model_dir, "version")))
