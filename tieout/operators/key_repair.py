"""Fuzzy-match unsettled ledger keys to orphan bank keys (settled, but with no ledger legs)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when, xxhash64

from tieout.domain import TOTAL_TYPE
from tieout.functions.keys import (
    normalize_key,
    char_positions,
    classify_single_edit,
    swap_adjacent_chars,
    delete_char_at,
)
from tieout.functions.money import is_within_tolerance
from tieout.functions.rows import is_settled
from tieout.operators.matching import match_keys
from tieout.scale.lookups import salted_join
from tieout.scratch import stage


def _split_unmatched_keys(
    legs: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    is_unsettled = col("settled_count") == 0
    is_orphan = col("leg_count") == 0
    unmatched = match_keys(legs, records.filter(is_settled())).filter(
        is_unsettled | is_orphan
    )
    unmatched = stage(unmatched.drop("credits", "record_count"))
    unsettled = unmatched.filter(is_unsettled).select(
        "txn_id", col("debits").alias("internal_amount")
    )
    orphans = unmatched.filter(is_orphan).select(
        col("txn_id").alias("bank_txn_id"), "settled_amount"
    )
    return unsettled, orphans


def folded_key_matches(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Match unsettled and orphan keys that differ only in case, padding or punctuation."""
    unsettled, orphans = _split_unmatched_keys(legs, records)
    unsettled = unsettled.withColumn("folded_key", normalize_key(col("txn_id"))).filter(
        "folded_key != ''"
    )
    orphans = orphans.withColumn("folded_key", normalize_key(col("bank_txn_id")))
    return salted_join(unsettled, orphans, "folded_key").select(
        "txn_id",
        "bank_txn_id",
        "folded_key",
        "internal_amount",
        "settled_amount",
        is_within_tolerance("internal_amount", "settled_amount").alias("amounts_agree"),
    )


def match_mistyped_keys(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Match unsettled and orphan keys one insertion, deletion, substitution or transposition apart.

    Each key generates a few signatures per character, such that two keys share one if and only if
    they are a single edit apart. The join therefore does no work on other pairs, however similar
    the keys are. Only hashes are shuffled; the original keys are joined back and verified afterwards.
    """
    unsettled, orphans = _split_unmatched_keys(legs, records)
    ledger_key = col("txn_id")
    bank_key = col("bank_txn_id")
    position = col("at")
    unsettled = unsettled.withColumn("our_hash", xxhash64(ledger_key))
    orphans = orphans.withColumn("their_hash", xxhash64(bank_key))
    ledger_signatures = _generate_edit_signatures(
        unsettled,
        ledger_key,
        insert=when(position == 1, ledger_key),
        delete=delete_char_at(ledger_key, position),
        replace=_mask_position(ledger_key, position),
        swap=swap_adjacent_chars(ledger_key, position),
    )
    bank_signatures = _generate_edit_signatures(
        orphans,
        bank_key,
        insert=delete_char_at(bank_key, position),
        delete=when(position == 1, bank_key),
        replace=_mask_position(bank_key, position),
        swap=when(position == 1, bank_key),
    )
    # Force a sort-merge join: Spark estimates size from the unexploded keys and might broadcast.
    signature_matches = ledger_signatures.hint("merge").join(
        bank_signatures, "signature"
    )
    candidates = signature_matches.select("our_hash", "their_hash").distinct()
    pairs = candidates.join(unsettled, "our_hash").join(orphans, "their_hash")
    difference = (col("settled_amount") - col("internal_amount")).cast(TOTAL_TYPE)
    edits = pairs.select(
        ledger_key,
        bank_key,
        classify_single_edit(ledger_key, bank_key).alias("edit"),
        difference.alias("difference"),
    )
    return edits.filter(col("edit").isNotNull())


def _mask_position(key: Column, position: Column) -> Column:
    """Return a value shared by keys that differ only in the character at `position`."""
    return concat_ws(":", position, delete_char_at(key, position))


def _generate_edit_signatures(
    df: DataFrame, key: Column, **variants: Column
) -> DataFrame:
    """Generate one row per key position `at` and edit type. Null variants get a null signature."""
    hashes = [
        when(variant.isNotNull(), xxhash64(lit(edit), variant))
        for edit, variant in variants.items()
    ]
    exploded = df.withColumn("at", explode(char_positions(key)))
    return exploded.withColumn("signature", explode(array(*hashes))).drop("at")
