"""String expressions for parsing and comparing transaction keys and account names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    reverse,
    sequence,
    substring,
    substring_index,
    upper,
    when,
)


def account_code(account: Column) -> Column:
    """Extract the chart-of-accounts code: the text before the first colon, or the whole name."""
    return substring_index(account, ":", 1)


def extract_channel(key: Column) -> Column:
    """Extract the prefix of three uppercase letters or digits (CRD in CRD-7K2M9QXA), or OTHER."""
    return when(key.rlike(r"\A[A-Z0-9]{3}-"), substring(key, 1, 3)).otherwise("OTHER")


def normalize_key(key: Column) -> Column:
    """Strip everything except ASCII letters and digits, then convert to uppercase."""
    return upper(regexp_replace(key, "[^A-Za-z0-9]+", ""))


def char_positions(text: Column) -> Column:
    """Return the 1-based character positions of a non-empty string."""
    return sequence(lit(1), length(text))


def delete_char_at(text: Column, position: Column) -> Column:
    """Remove the character at `position`."""
    return overlay(text, lit(""), position, lit(1))


def swap_adjacent_chars(text: Column, position: Column) -> Column:
    """Swap the character at `position` with the next one."""
    return overlay(text, reverse(text.substr(position, lit(2))), position)


def is_adjacent_transposition(left: Column, right: Column) -> Column:
    """Check whether two strings differ by exactly one transposition of adjacent characters."""
    swap_matches = exists(
        char_positions(left), lambda i: swap_adjacent_chars(left, i) == right
    )
    return (left != right) & (length(left) == length(right)) & swap_matches


def classify_single_edit(source: Column, target: Column) -> Column:
    """Classify a single edit from `source` to `target`: INSERT, DELETE, REPLACE, SWAP, or null."""
    delta = length(target) - length(source)
    edit_type = when(delta > 0, "INSERT").when(delta < 0, "DELETE").otherwise("REPLACE")
    is_one_edit = levenshtein(source, target, 1) == 1
    return when(is_one_edit, edit_type).when(
        is_adjacent_transposition(source, target), "SWAP"
    )
