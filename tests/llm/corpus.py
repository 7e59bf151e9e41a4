"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.rows import make_dataframe

# Covers null, empty, whitespace-only, non-alphabetic, non-BMP, control-character and long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12 + 34 = 46!",
    "a",
    "Ünï çödé İ ß \U0001f600 \U00020000 ▁ é",
    "nul\0 and\x1c and  and  <s> <|endoftext|>",
    "x" * 3000,
    "again and " * 30_000,
]
# Names of the intermediate columns that operators create.
CONFLICTING_COLUMN_NAMES = (
    "row key node copy copies count size seed found spans score kept cut document leader rate"
    " shard slot block part name fingerprint statistics sample group vector start a.b"
).split()


def generate_text(
    seed: int, words: int, syllables: str = "th er on an re he in ed nd ha at en"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    random = Random(seed)
    random_words = [
        "".join(random.choices(syllables.split(), k=random.randint(1, 3)))
        for _ in range(words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(random_words))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return make_dataframe(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which Spark cannot hash or compare, named to collide with internal ones."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, a duplicate row, a duplicate key and a null key."""
    extra_rows = [
        (100, generate_text(1, 90)),
        (100, generate_text(1, 90)),
        (100, generate_text(2, 90)),
        (None, generate_text(3, 90)),
    ]
    df = make_dataframe(
        spark, "doc_id bigint, text string", [*enumerate(EDGE_CASE_TEXTS), *extra_rows]
    )
    return with_conflicting_columns(df.repartition(3))
