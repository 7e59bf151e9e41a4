"""Nest flat ledger legs by transaction for export to downstream systems.

The library's own checks and matching never nest legs.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, collect_list, lit, sort_array, struct

from tieout.domain import LEDGER, TOLERANCE
from tieout.operators.integrity import is_broken, transaction_totals
from tieout.scale.lookups import LookupTable
from tieout.scale.ordering import add_running_totals
from tieout.scratch import stage

LEGS_PER_PAGE = 100


def _sorted_legs() -> Column:
    return sort_array(collect_list(struct(*LEDGER.columns))).alias("legs")


def nest_transactions(legs: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return one row per transaction with its sorted legs, amount and validity flag.

    Each row must fit in memory. Use `transaction_pages` if transaction size is unbounded.
    """
    return transaction_totals(legs, _sorted_legs()).select(
        "txn_id",
        "legs",
        col("debits").alias("amount"),
        (~is_broken(tolerance)).alias("is_sound"),
    )


def transaction_pages(legs: DataFrame, page_size: int = LEGS_PER_PAGE) -> DataFrame:
    """Split each transaction's sorted legs into `page_count` numbered pages of up to `page_size`.

    Only multi-page transactions go through a distributed sort.
    """
    page_count = ceil(col("count") / page_size)
    multi_page_lookup = LookupTable(
        legs.groupBy("txn_id").count(),
        "txn_id",
        values=[page_count.alias("page_count")],
        where=page_count > 1,
        counted_by="count",
    )
    enriched = stage(
        multi_page_lookup.attach(legs.select(*LEDGER.columns), "left").fillna(
            1, "page_count"
        )
    )
    sort_cols = [name for name in LEDGER.columns if name != "txn_id"]
    numbered = add_running_totals(
        enriched.filter("page_count > 1"), ["txn_id"], sort_cols, line=lit(1)
    )
    all_legs = (
        enriched.filter("page_count = 1")
        .withColumn("line", lit(1))
        .unionByName(numbered)
    )

    page_no = ceil(col("line") / page_size).alias("page_no")
    return all_legs.groupBy("txn_id", page_no, "page_count").agg(_sorted_legs())
