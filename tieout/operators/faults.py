"""Inject labelled faults into a feed of real payments to verify that the checks detect them.

All sampling is based on a hash of the seed and the payment key, so results are independent of row
order and partitioning, and deterministic across task retries.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    format_string,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from tieout.domain import (
    AMOUNT_LIMIT,
    AMOUNT_MISMATCH,
    AMOUNT_TYPE,
    BREAK_TYPES,
    DUPLICATE,
    EXCESS_CREDIT,
    FEED,
    MATCHED,
    PENDING,
    STUCK_UNSETTLED,
    TOLERANCE,
)
from tieout.errors import InputRefused
from tieout.functions.money import from_cents, total
from tieout.functions.shapes import explode_rows
from tieout.operators.posting import add_settlement_columns, valid_payments
from tieout.scale.ordering import add_row_numbers

DEFAULT_SEED = 20260626

# Fault injection parameters: the drift range and lower bound for mismatched amounts, the amount
# range and key format for orphans, and the record id suffix for duplicate settlements.
DRIFT_RANGE = (Decimal("1.00"), Decimal("75.00"))
MIN_AMOUNT = Decimal("0.50")
ORPHAN_RANGE = (Decimal("10.00"), Decimal("5000.00"))
ORPHAN_KEY_FORMAT = "TXN-ORPHAN-%05d"
DUPLICATE_SUFFIX = "-DUP"

_MAX_VALID_AMOUNT = AMOUNT_LIMIT - Decimal("0.01")


@dataclass(frozen=True)
class FaultMix:
    """Relative scenario weights. The first four split the payments; orphans are additional rows."""

    clean: int = 80
    mismatched: int = 6
    stuck: int = 5
    duplicated: int = 3
    orphaned: int = 4

    def __post_init__(self) -> None:
        if (
            min(vars(self).values()) < 0
            or self._whole == 0
            or self.orphaned > self._whole
        ):
            raise ValueError(f"not a possible mix: {self}")

    @property
    def _whole(self) -> int:
        return self.clean + self.mismatched + self.stuck + self.duplicated

    def expected_breaks(self, payment_count: int) -> dict[str, int]:
        """Return the break count per type for `payment_count` payments, rounded down."""
        weights = (self.mismatched, self.stuck, self.duplicated, self.orphaned)
        return {
            break_type: weight * payment_count // self._whole
            for break_type, weight in zip(BREAK_TYPES, weights, strict=True)
        }


@dataclass(frozen=True)
class FaultCounts:
    """Fixed fault counts, independent of the number of payments."""

    mismatched: int = 0
    stuck: int = 0
    duplicated: int = 0
    orphaned: int = 0

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 0:
            raise ValueError(f"not possible counts: {self}")

    def expected_breaks(self, payment_count: int) -> dict[str, int]:
        """The counts by break type. Raises `InputRefused` if the payments are too few for them."""
        if (
            max(self.mismatched + self.stuck + self.duplicated, self.orphaned)
            > payment_count
        ):
            raise InputRefused(
                f"{payment_count} usable payments are too few for {self}"
            )
        return dict(zip(BREAK_TYPES, vars(self).values(), strict=True))


Faults = FaultMix | FaultCounts
DEFAULT_MIX = FaultMix()


def _seeded_hash(seed: int, salt: str) -> Column:
    return xxhash64(lit(f"{seed}:{salt}"), "txn_id")


def _sample_amount(seed: int, salt: str, low: Decimal, high: Decimal) -> Column:
    value_count = int((high - low) * 100) + 1
    return (from_cents(pmod(_seeded_hash(seed, salt), lit(value_count))) + low).cast(
        AMOUNT_TYPE
    )


def _has_scenario(scenario: str) -> Column:
    return col("scenario") == scenario


def _allocate_scenarios(
    payments: DataFrame, seed: int, mix: Faults
) -> tuple[DataFrame, dict[str, int]]:
    """Sort valid payments by seeded hash and assign scenarios by row range, so counts are exact."""
    valid = valid_payments(payments).select("txn_id", "date", "amount")
    numbered = add_row_numbers(
        valid, [_seeded_hash(seed, "scenario"), "txn_id"], "place"
    )
    counts = mix.expected_breaks(valid.count())
    scenario, offset = lit(MATCHED), 0
    for fault in (AMOUNT_MISMATCH, STUCK_UNSETTLED, DUPLICATE):
        in_range = col("place").between(offset + 1, offset + counts[fault])
        scenario = when(in_range, fault).otherwise(scenario)
        offset += counts[fault]
    return numbered.withColumn("scenario", scenario), counts


def assign_scenarios(
    payments: DataFrame, seed: int = DEFAULT_SEED, mix: Faults = DEFAULT_MIX
) -> DataFrame:
    """Assign a `scenario` to each valid payment, sampling payments uniformly."""
    assigned, _ = _allocate_scenarios(payments, seed, mix)
    return assigned.select("txn_id", "amount", "scenario")


def plan_faults(
    payments: DataFrame, seed: int = DEFAULT_SEED, mix: Faults = DEFAULT_MIX
) -> DataFrame:
    """Build the ground truth: `txn_id`, `date`, `amount` and `scenario` per payment and orphan."""
    assigned, counts = _allocate_scenarios(payments, seed, mix)
    return inject_orphans(assigned, counts[EXCESS_CREDIT], seed, payments).drop("place")


def inject_orphans(
    assigned: DataFrame, orphan_count: int, seed: int, payments: DataFrame
) -> DataFrame:
    """Add orphan keys, which have no ledger legs, using the dates of randomly sampled payments.

    Keys are numbered from 1, skipping any that would collide with a key in `payments`.
    """
    orphans = assigned.filter(col("place") <= orphan_count).withColumns(
        {
            "amount": _sample_amount(seed, "orphan", *ORPHAN_RANGE),
            "scenario": lit(EXCESS_CREDIT),
        }
    )
    existing = payments.filter(
        col("txn_id").startswith(ORPHAN_KEY_FORMAT.partition("%")[0])
    )
    if not (existing_count := existing.count()):
        return assigned.unionByName(
            orphans.withColumn("txn_id", format_string(ORPHAN_KEY_FORMAT, "place"))
        )
    candidate_ids = assigned.sparkSession.range(1, orphan_count + existing_count + 1)
    keys = candidate_ids.withColumn("txn_id", format_string(ORPHAN_KEY_FORMAT, "id"))
    unused_keys = add_row_numbers(
        keys.join(existing, "txn_id", "left_anti"), ["id"], "place"
    ).drop("id")
    return assigned.unionByName(orphans.drop("txn_id").join(unused_keys, "place"))


def inject_mismatches(records: DataFrame, seed: int) -> DataFrame:
    """Increase or decrease the amount of each record in the `AMOUNT_MISMATCH` scenario.

    An amount always increases if clamping to `MIN_AMOUNT` could mask the mismatch, and always
    decreases if an increase would exceed the maximum valid amount.
    """
    amount = col("amount")
    drift = _sample_amount(seed, "drift", *DRIFT_RANGE)
    can_decrease = amount > MIN_AMOUNT + TOLERANCE
    is_decrease = ((_seeded_hash(seed, "direction") < 0) & can_decrease) | (
        amount + drift > _MAX_VALID_AMOUNT
    )
    decreased = greatest(amount - drift, lit(MIN_AMOUNT))
    perturbed = when(is_decrease, decreased).otherwise(amount + drift).cast(AMOUNT_TYPE)
    return records.withColumn(
        "amount", when(_has_scenario(AMOUNT_MISMATCH), perturbed).otherwise(amount)
    )


def inject_stuck(records: DataFrame) -> DataFrame:
    """Mark records in the `STUCK_UNSETTLED` scenario as pending."""
    status = when(_has_scenario(STUCK_UNSETTLED), PENDING).otherwise(col("status"))
    return records.withColumn("status", status)


def inject_duplicates(records: DataFrame) -> DataFrame:
    """Add a copy of each record in the `DUPLICATE` scenario under a new record id."""
    id_pair = array("record_id", concat("record_id", lit(DUPLICATE_SUFFIX)))
    record_ids = when(_has_scenario(DUPLICATE), id_pair).otherwise(array("record_id"))
    return records.withColumn("record_id", explode(record_ids))


def build_faulty_feed(plan: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build a bank feed containing the faults specified by `plan_faults`."""
    records = inject_duplicates(
        inject_stuck(inject_mismatches(add_settlement_columns(plan), seed))
    )
    return records.select(*FEED.columns)


def score_detection(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare each key's expected and detected status, returning one summary row per status."""
    joined = plan.select("txn_id", "scenario").join(outcomes, "txn_id", "full")
    is_missed = ~col("status").eqNullSafe(col("scenario"))
    return joined.agg(
        explode_rows(
            {
                "status": status,
                "planted_count": count_if(_has_scenario(status)),
                "detected_count": count_if(col("status") == status),
                "missed_count": count_if(_has_scenario(status) & is_missed),
                "break_amount": total("break_amount", col("status") == status),
            }
            for status in (MATCHED, *BREAK_TYPES)
        )
    )
