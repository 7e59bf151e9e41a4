"""Reconciliation domain definitions: monetary types, input schemas and outcome statuses."""

from dataclasses import dataclass
from decimal import Decimal

# Decimal types for individual leg or bank record amounts, and for aggregated totals.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
# Exclusive upper bound for a valid amount.
AMOUNT_LIMIT = Decimal(10**15)

# Maximum absolute difference (inclusive) for two amounts to match.
TOLERANCE = Decimal("0.01")
BASE_CURRENCY = "USD"

DEBIT = "debit"
CREDIT = "credit"
SETTLED = "settled"
PENDING = "pending"
CUSTOMER = "customer"

MATCHED = "MATCHED"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
STUCK_UNSETTLED = "STUCK_UNSETTLED"
DUPLICATE = "DUPLICATE"
EXCESS_CREDIT = "EXCESS_CREDIT"

# Break types in report order, mapped to their audit report descriptions.
BREAK_DESCRIPTIONS = {
    AMOUNT_MISMATCH: "Bank settled a different amount than the ledger recorded.",
    STUCK_UNSETTLED: "Posted internally but never settled by the bank (pending).",
    DUPLICATE: "Same settlement posted more than once in the external feed.",
    EXCESS_CREDIT: "Money present externally with no matching internal transaction.",
}
BREAK_TYPES = tuple(BREAK_DESCRIPTIONS)

OUTCOME_FIELDS = {
    "txn_id": "string",
    "status": "string",
    "internal_amount": TOTAL_TYPE,
    "settled_amount": TOTAL_TYPE,
    "settled_count": "bigint",
    "break_amount": TOTAL_TYPE,
}


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class InputLayout:
    """The name, file name and schema of an input dataset (ledger or feed).

    `row_id` names the row identifier column, and `kind` names the row type column.
    """

    name: str
    file_name: str
    row_id: str
    kind: str
    fields: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)


LEDGER = InputLayout(
    name="ledger",
    file_name="ledger.csv",
    row_id="entry_id",
    kind="side",
    fields={
        "entry_id": "string",
        "txn_id": "string",
        "date": "date",
        "account": "string",
        "side": "string",
        "amount": AMOUNT_TYPE,
        "currency": "string",
    },
)

FEED = InputLayout(
    name="feed",
    file_name="external.csv",
    row_id="record_id",
    kind="status",
    fields={
        "record_id": "string",
        "txn_id": "string",
        "date": "date",
        "amount": AMOUNT_TYPE,
        "status": "string",
        "currency": "string",
    },
)

# Metadata columns added by the CSV readers: a flag for rows whose field count differs from the
# header's, and the row's source file.
MALFORMED_FLAG = "ragged"
SOURCE_FILE = "source_file"
