"""Monetary unit sampling for auditors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from tieout.functions.money import to_cents, total, floor_divide
from tieout.functions.rows import is_debit
from tieout.scale.ordering import add_running_totals
from tieout.scratch import checkpoint

SAMPLE_POINTS = 500

# Safety margin as a fraction of the sampling interval, well above double-precision error.
_MARGIN = 1e-4


def draw_audit_sample(legs: DataFrame, num_points: int = SAMPLE_POINTS) -> DataFrame:
    """Draw a deterministic sample of transactions in which every cent has equal weight.

    Transaction amounts are accumulated in key order and the total is split into `num_points` equal
    intervals. The transaction containing the midpoint of each interval is selected.
    """
    debits = legs.filter(is_debit() & (col("amount") > 0))
    txn_amounts = checkpoint(
        debits.groupBy("txn_id").agg(total("amount").alias("amount"))
    )
    grand_total = txn_amounts.agg(total("amount")).scalar()

    def count_points_below(amount: Column) -> Column:
        """Count the points k where (2k - 1) * grand_total / (2 * num_points) < `amount`."""
        total_cents = to_cents(grand_total)
        return floor_divide(
            to_cents(amount) * (2 * num_points) + total_cents - 1, total_cents * 2
        ).cast("int")

    def estimate_points_below(amount: Column, margin: float) -> Column:
        return floor(
            amount.cast("double") / grand_total.cast("double") * num_points
            + 0.5
            + margin
        )

    cumulative = add_running_totals(
        txn_amounts, by=[], order=["txn_id"], end=col("amount")
    )
    start = col("end") - col("amount")
    end = col("end")
    # Exact division is slow, so prefilter to transactions near a sampling point.
    candidates = cumulative.filter(
        estimate_points_below(start, -_MARGIN) < estimate_points_below(end, _MARGIN)
    )
    hits = candidates.select(
        "txn_id",
        "amount",
        (count_points_below(end) - count_points_below(start)).alias("hit_count"),
        (count_points_below(start) + 1).alias("first_hit"),
    )
    return hits.filter("hit_count > 0")
