"""Clear remaining breaks by matching sets of open transactions and receipts on their totals.

With enough items, some subset sums to any amount, so the most plausible rules run first. Sets that
share a business key are matched with joins, which scale to any data volume. The remaining items are
split into overlapping date windows, and one task runs a subset-sum search over both sides of each
window. A window is never split further, because any of its items may belong to the same match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unix_date,
    when,
)

from tieout.domain import TOLERANCE, TOTAL_TYPE, to_ddl
from tieout.functions.money import total
from tieout.operators.amount_matching import MAX_LAG_DAYS, match_dues_to_payments
from tieout.scale.lookups import LookupTable
from tieout.scale.subset_sums import search_block
from tieout.scratch import checkpoint, scratch_scope, stage

TRANSACTION = "TRANSACTION"
RECEIPT = "RECEIPT"

# Grouping keys for sets. `party` is the payee of a transaction or the bank key of a receipt.
_SINGLE_ITEM_KEYS = ("currency", "party", "date", "item_id", "amount")
_PARTY_DAY_KEYS = ("currency", "party", "date")


@dataclass(frozen=True)
class _MatchRule:
    name: str
    transactions_share: tuple[str, ...]
    may_leave_one_out: bool = False


_MATCH_RULES = (
    _MatchRule("PAYEE_DAY", _PARTY_DAY_KEYS, may_leave_one_out=True),
    _MatchRule("SINGLE", _SINGLE_ITEM_KEYS),
)


@dataclass(frozen=True)
class _SearchStrategy:
    name: str
    shifted: bool
    within_parties: bool = False
    exhaustive: bool = False


# Try small sets in both window alignments before the exhaustive search can consume their items.
_SEARCH_STRATEGIES = (
    _SearchStrategy("SAME_PARTIES", shifted=False, within_parties=True),
    _SearchStrategy("SAME_PARTIES", shifted=True, within_parties=True),
    _SearchStrategy("ANY_ITEMS", shifted=False),
    _SearchStrategy("ANY_ITEMS", shifted=True, exhaustive=True),
    _SearchStrategy("ANY_ITEMS", shifted=False, exhaustive=True),
)


def match_many_to_many(
    transactions: DataFrame, receipts: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Return every open transaction and receipt, assigning each at most one `match_id`.

    A match has a single currency and totals that differ by at most one cent. Its first receipt is
    dated 0 to `max_lag` days after each of its transactions, and its other receipts follow within
    `max_lag` days. `rule` gives the match type; later rules are more prone to false positives:

    - PAYEE_DAY: one receipt pays all, or all but one, of a payee's open transactions for a day.
    - SINGLE: one receipt pays a single transaction from such a group.
    - SAME_PARTIES: a subset of one bank key's receipts pays a subset of one payee's transactions.
    - ANY_ITEMS: any receipts pay any transactions.

    Unmatched items have a null `match_id` and `rule`. No match remains among those flagged
    `searched_in_full`. The rest are in windows with too many subsets to enumerate and open amounts
    over ten million on both sides; only matches with a total that large can remain among them.
    """
    steps: list[tuple[str, Callable[..., DataFrame]]] = [
        *((rule.name, partial(_apply_match_rule, rule)) for rule in _MATCH_RULES),
        *(
            (search.name, partial(_search_matches, search))
            for search in _SEARCH_STRATEGIES
        ),
    ]
    unmatched = stage(
        _items(transactions, TRANSACTION, "txn_id", coalesce("payee", "txn_id")).union(
            _items(receipts, RECEIPT, "record_id", col("bank_key"))
        )
    )
    results = []
    for name, step in steps:
        with scratch_scope(unmatched.sparkSession):
            step_result = checkpoint(step(unmatched, max_lag))
        results.append(
            step_result.filter("match_id IS NOT NULL").withColumn("rule", lit(name))
        )
        unmatched = step_result.filter("match_id IS NULL").drop("match_id")
    items = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), [*results, unmatched]
    )
    return items.select(
        "match_id",
        "rule",
        "item_type",
        "item_id",
        "date",
        "currency",
        "amount",
        "searched_in_full",
    )


def _items(df: DataFrame, item_type: str, id_column: str, party: Column) -> DataFrame:
    columns = {"item_type": lit(item_type), "item_id": col(id_column), "party": party}
    searched_in_full = lit(True).alias("searched_in_full")
    return df.withColumns(columns).select(
        "item_type", *_SINGLE_ITEM_KEYS, searched_in_full
    )


def _search_matches(
    search: _SearchStrategy, free: DataFrame, max_lag: int
) -> DataFrame:
    """Run a subset-sum search per date window and set `match_id` on the `free` items it matches.

    A window is twice the maximum date span of a match, so every match fits entirely within either
    a `shifted` or an unshifted window.
    """
    max_span = 2 * max_lag + 1
    blocks = free.withColumns(
        {
            "stretch": floor(
                (unix_date("date") + max_span * search.shifted) / (2 * max_span)
            ),
            "item": _digest("item_type", *_SINGLE_ITEM_KEYS),
            "is_due": col("item_type") == TRANSACTION,
            "match_id": lit(None).cast("string"),
        }
    )
    search_args = (
        max_lag,
        int(TOLERANCE * 100),
        search.within_parties,
        search.exhaustive,
    )
    results = blocks.groupBy("currency", "stretch").applyInArrow(
        lambda block: search_block(block, *search_args), to_ddl(dict(blocks.dtypes))
    )
    return results.select(*free.columns, "match_id")


def _digest(*columns: str) -> Column:
    return sha2(to_json(struct(*columns)), 224)


def _apply_match_rule(rule: _MatchRule, free: DataFrame, max_lag: int) -> DataFrame:
    """Apply `rule` to the unmatched items in `free`, setting `match_id` on those it matches."""
    is_due = col("item_type") == TRANSACTION
    txn_set_id = _digest("item_type", *rule.transactions_share)
    receipt_set_id = _digest("item_type", *_SINGLE_ITEM_KEYS)
    members = free.withColumns(
        {"is_due": is_due, "set": when(is_due, txn_set_id).otherwise(receipt_set_id)}
    )

    pairs = match_dues_to_payments(
        _build_candidate_sets(rule, members), max_lag
    ).dropna(subset="payment_id")
    # If several variants of a set match, keep only one, preferring the full set.
    matches = pairs.groupBy("id.set").agg(
        F.min(struct("id", "payment_id")).alias("pair")
    )
    both_sets = inline(array("pair.id", "pair.payment_id"))
    match_lookup = LookupTable(
        matches.select(_digest("pair").alias("match_id"), both_sets), "set"
    )

    is_included = ~col("item_id").eqNullSafe(col("left_out"))
    match_id = when(is_included, col("match_id")).alias("match_id")
    return match_lookup.attach(members, "left").select(*free.columns, match_id)


def _build_candidate_sets(rule: _MatchRule, members: DataFrame) -> DataFrame:
    """Aggregate each candidate set into one row for `match_dues_to_payments`.

    `id` identifies the set and its excluded item (`left_out`), if any.
    """
    sets = members.groupBy("set", "currency", "is_due").agg(
        total("amount").alias("amount"),
        F.min("date").alias("date"),
        count("*").alias("size"),
        lit(None).cast("string").alias("left_out"),
    )
    if rule.may_leave_one_out:
        full_sets = LookupTable(sets, "set", counted_by="size")
        due_items = members.filter("is_due").select(
            "set", "item_id", col("amount").alias("part")
        )
        remaining_amount = (col("amount") - col("part")).cast(TOTAL_TYPE)
        subsets = full_sets.attach(due_items).filter("size > 2")
        subsets = subsets.withColumns(
            {"amount": remaining_amount, "left_out": col("item_id")}
        )
        sets = full_sets.table.union(subsets.select(*sets.columns))
    return sets.withColumn("id", struct("set", "left_out"))
