"""Trace breaks and unsettled funds through customer accounts using graph algorithms.

The graphs use both transactions and accounts as nodes. This needs at most one edge per leg,
whereas linking transactions or accounts directly would need one edge per pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    substr,
    when,
)

from tieout.domain import CUSTOMER
from tieout.functions.cells import null_to_false
from tieout.functions.money import total
from tieout.functions.rows import (
    is_break,
    is_credit,
    is_debit,
    is_leg,
    is_settled,
    max_where,
    min_where,
)
from tieout.operators.accounts import with_holder
from tieout.operators.matching import classify, match_keys
from tieout.scale.graphs import connected_components, earliest_arrivals
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage


def _transaction_node() -> Column:
    return concat(lit("T"), "txn_id")


def _account_node(account: Column | str = "account") -> Column:
    return concat(lit("A"), account)


def _is_customer() -> Column:
    return null_to_false(col("holder") == CUSTOMER)


def break_cases(legs: DataFrame, records: DataFrame, chart: DataFrame) -> DataFrame:
    """Assign each break to a case: a connected component of breaks sharing customer accounts."""
    breaks = LookupTable(
        classify(match_keys(legs, records)),
        "txn_id",
        values=["break_amount"],
        where=is_break(),
        counted_by="leg_count",
    )
    break_legs = breaks.keep(with_holder(legs, chart).filter(_is_customer()))
    edges = break_legs.select(
        _transaction_node().alias("a"), _account_node().alias("b")
    )

    nodes = breaks.table.withColumn("node", _transaction_node())
    joined = nodes.join(connected_components(edges), "node", "left")
    # A break with no customer account forms its own case.
    members = joined.select(
        "txn_id", "break_amount", coalesce("component", "node").alias("case")
    )
    cases = members.groupBy("case").agg(
        F.min("txn_id").alias("case_id"),
        count("*").alias("case_size"),
        total("break_amount").alias("case_amount"),
    )
    enriched = LookupTable(cases, "case", counted_by="case_size").attach(members)
    return enriched.select("txn_id", "case_id", "case_size", "case_amount")


def trace_unsettled_funds(
    legs: DataFrame, records: DataFrame, chart: DataFrame
) -> DataFrame:
    """Return customer accounts that unsettled funds may have reached, with first exposure dates.

    An unsettled transaction directly exposes the customers it credits (`direct_on`). Exposure
    propagates through any transaction that debits a customer on or after that customer's exposure
    date (`exposed_on`).
    """
    flows = stage(_customer_flows(with_holder(legs, chart), records))
    unsettled_by_target = flows.filter("unsettled").groupBy(col("target").alias("node"))
    seeds = unsettled_by_target.agg(F.min("day").alias("day"))
    reachable = earliest_arrivals(
        seeds, flows.filter("NOT unsettled").drop("unsettled")
    )

    accounts = reachable.filter(col("node").startswith(_account_node(lit(""))))
    return accounts.join(
        seeds.withColumnRenamed("day", "direct_on"), "node", "left"
    ).select(
        substr("node", lit(2)).alias("account"),
        col("day").alias("exposed_on"),
        "direct_on",
    )


def _customer_flows(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Build edges from debited customers to a transaction, and from it to credited customers.

    A settled transaction with a single paying customer is collapsed into that payer's node, which
    halves the iterations needed to traverse a chain of simple transfers.
    """
    is_payer = _is_customer() & is_debit()
    is_payee = _is_customer() & is_credit()
    totals = match_keys(
        legs,
        records.filter(is_settled()),
        min_where("date", is_leg()).alias("day"),
        min_where("account", is_payer).alias("first_payer"),
        max_where("account", is_payer).alias("last_payer"),
        bool_or(is_payee).alias("pays_customers"),
    )
    is_unsettled = col("settled_count") == 0
    payer = col("first_payer")
    sole_payer = when(
        ~is_unsettled & (payer == col("last_payer")), _account_node(payer)
    )
    hub = coalesce(sole_payer, _transaction_node())
    txn_lookup = LookupTable(
        totals,
        "txn_id",
        values=["day", is_unsettled.alias("unsettled"), hub.alias("hub")],
        where=col("pays_customers") & (is_unsettled | payer.isNotNull()),
        counted_by="leg_count",
    )
    postings = legs.filter(_is_customer()).select(
        "txn_id", "side", _account_node().alias("party")
    )
    flows = txn_lookup.attach(postings).filter("party != hub")
    return flows.select(
        when(is_debit(), col("party")).otherwise(col("hub")).alias("node"),
        when(is_debit(), col("hub")).otherwise(col("party")).alias("target"),
        "day",
        "unsettled",
    )
