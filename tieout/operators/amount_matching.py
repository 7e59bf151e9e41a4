"""Match unsettled transactions by amount and date to receipts that have no usable join key.

These operators never enumerate candidate pairs, which grow quadratically for common amounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tieout.domain import TOLERANCE, TOTAL_TYPE
from tieout.functions.money import total
from tieout.functions.rows import is_credit, is_settled, primary_account
from tieout.operators.matching import match_keys
from tieout.scale.lookups import LookupTable
from tieout.scale.ordering import add_running_totals
from tieout.scratch import stage

MAX_LAG_DAYS = 7

# Items with the same currency, amount and date are joined in runs of this size to limit skew.
ITEMS_PER_RUN = 100_000
_BUCKET_KEYS = ("currency", "amount", "date")


def open_items(legs: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the open transactions and receipts left unmatched after matching by key.

    An open transaction has no settled record. It has its debit total as `amount`, its earliest
    `date`, its minimum `currency` and the account of its largest credit as `payee`. A receipt
    is a distinct `record_id`, `date`, `amount` and `currency` among the settled records whose key
    has no legs; `bank_key` is its original key in the feed.
    """
    settled = records.filter(is_settled())
    totals = match_keys(
        legs,
        settled,
        F.min("date").alias("date"),
        F.min("currency").alias("currency"),
        primary_account(is_credit()).alias("payee"),
    )
    is_unmatched = (col("leg_count") == 0) | (col("settled_count") == 0)
    value_cols = [
        col("debits").alias("amount"),
        "date",
        "currency",
        "payee",
        "leg_count",
    ]
    unmatched_lookup = LookupTable(
        totals,
        "txn_id",
        values=value_cols,
        where=is_unmatched,
        counted_by="settled_count",
    )
    transactions = unmatched_lookup.table.filter("leg_count > 0").drop("leg_count")
    receipts = (
        unmatched_lookup.keep(settled)
        .groupBy(
            "record_id",
            "date",
            col("amount").cast(TOTAL_TYPE).alias("amount"),
            "currency",
        )
        .agg(F.min("txn_id").alias("bank_key"))
    )
    return transactions, receipts


def match_dues_to_payments(items: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Match each due to at most one payment of its amount and currency, up to `max_lag` days later.

    The items have `id`, `currency`, `amount`, `date` and `is_due`. The result has every due's `id`
    and `amount` with its `payment_id` and `lag_days`, which are null if unmatched. It is equivalent
    to greedy one-to-one matching over candidate pairs sorted by ascending lag, due and payment.

    At a given lag, one day's dues can match only one day's payments, and they are paired in id
    order. Daily counts therefore determine the number of matches at each lag, and an item's rank
    within its day determines its lag and its position among the matches at that lag.
    """
    items = stage(items.select("id", *_BUCKET_KEYS, "is_due"))
    ranked = add_running_totals(items, [*_BUCKET_KEYS, "is_due"], ["id"], rank=lit(1))
    quotas = _compute_match_quotas(items, max_lag)
    with_quotas = ranked.withColumn("run", _run_index(col("rank"))).join(
        quotas, [*_BUCKET_KEYS, "run"]
    )

    is_due = col("is_due")
    cumulative_matches = when(is_due, col("dues_filled")).otherwise(
        col("payments_filled")
    )
    lag = size(
        F.filter(cumulative_matches, lambda match_count: match_count < col("rank"))
    )
    with_lag = with_quotas.withColumn("lag_days", lag).filter(
        is_due | (col("lag_days") <= max_lag)
    )
    due_date = when(is_due, col("date")).otherwise(date_sub("date", "lag_days"))
    rank_within_lag = col("rank") - coalesce(
        get(cumulative_matches, col("lag_days") - 1), lit(0)
    )
    pairs = with_lag.groupBy(
        "currency", "amount", due_date, "lag_days", rank_within_lag
    ).agg(
        F.max(when(is_due, col("id"))).alias("id"),
        F.max(when(~is_due, col("id"))).alias("payment_id"),
    )
    lag_if_matched = when(col("payment_id").isNotNull(), col("lag_days"))
    return pairs.select("id", "amount", "payment_id", lag_if_matched.alias("lag_days"))


def _run_index(rank: Column) -> Column:
    return floor(rank / ITEMS_PER_RUN)


def _compute_match_quotas(items: DataFrame, max_lag: int) -> DataFrame:
    """Count each bucket's matched dues and payments cumulatively by lag, replicated per run."""
    # The columns dues_N and payments_N count the items still unmatched before lag N is processed.
    buckets = items.groupBy(*_BUCKET_KEYS).agg(
        count_if("is_due").alias("dues_0"), count_if(~col("is_due")).alias("payments_0")
    )
    date_window = Window.partitionBy("currency", "amount").orderBy(unix_date("date"))

    def count_unmatched(
        count_col: str, counterpart_col: str, day_offset: int
    ) -> Column:
        counterpart_count = F.max(counterpart_col).over(
            date_window.rangeBetween(day_offset, day_offset)
        )
        return greatest(col(count_col) - zeroifnull(counterpart_count), lit(0))

    lags = range(max_lag + 1)
    for lag in lags:
        dues_col = f"dues_{lag}"
        payments_col = f"payments_{lag}"
        buckets = buckets.withColumns(
            {
                f"dues_{lag + 1}": count_unmatched(dues_col, payments_col, lag),
                f"payments_{lag + 1}": count_unmatched(payments_col, dues_col, -lag),
            }
        )

    def count_cumulative_matches(side: str) -> Column:
        match_counts = [col(f"{side}_0") - col(f"{side}_{lag + 1}") for lag in lags]
        return array(*match_counts).alias(f"{side}_filled")

    run_indices = sequence(lit(0), _run_index(greatest("dues_0", "payments_0")))
    return buckets.select(
        *_BUCKET_KEYS,
        count_cumulative_matches("dues"),
        count_cumulative_matches("payments"),
        explode(run_indices).alias("run"),
    )


def match_one_to_one(
    transactions: DataFrame, receipts: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Return every open transaction with its matched receipt, if any. No receipt is used twice."""
    dues = transactions.select(
        col("txn_id").alias("id"), *_BUCKET_KEYS, lit(True).alias("is_due")
    )
    pairs = match_dues_to_payments(
        dues.union(receipts.select("record_id", *_BUCKET_KEYS, lit(False))), max_lag
    )
    return pairs.withColumnsRenamed({"id": "txn_id", "payment_id": "record_id"})


def lump_sum_matches(
    transactions: DataFrame, receipts: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Find groups of two or more open transactions whose total matches a single receipt.

    Transactions are grouped by payee, date and currency, then equi-joined to receipt counts on a
    few candidate (currency, amount, date) keys. `record_id` is the earliest matching receipt.
    """
    group_keys = ["payee", "date", "currency"]
    groups = (
        transactions.filter(col("payee").isNotNull())
        .groupBy(*group_keys)
        .agg(count("*").alias("txn_count"), total("amount").alias("total_amount"))
        .filter("txn_count > 1")
    )
    receipt_buckets = receipts.groupBy(
        "currency", "amount", col("date").alias("paid_on")
    ).agg(count("*").alias("receipt_count"), F.min("record_id").alias("record_id"))
    candidate_amounts = [
        (col("total_amount") + step * TOLERANCE).cast(TOTAL_TYPE) for step in (-1, 0, 1)
    ]
    candidate_dates = [date_add("date", lag) for lag in range(max_lag + 1)]
    probes = groups.withColumn("amount", explode(array(*candidate_amounts)))
    probes = probes.withColumn("paid_on", explode(array(*candidate_dates)))
    matches = probes.join(receipt_buckets, ["currency", "amount", "paid_on"])
    return matches.groupBy(*groups.columns).agg(
        F.sum("receipt_count").alias("fit_count"),
        F.min(struct("paid_on", "record_id"))["record_id"].alias("record_id"),
    )
