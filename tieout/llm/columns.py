"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def size_with_terminator(text: Column | str) -> Column:
    """Return the byte length plus one for a terminator, so even empty text has a nonzero size."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def document_hashes(key_col: str, text_col: str) -> list[Column]:
    """Hash the key and text to identify documents, even if a key is null or has multiple texts."""
    return [xxhash64(key_col), xxhash64(text_col)]


def deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops each task's duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")


def uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)
