"""Brute-force reference implementations of the business rules, for queries with no SQL version."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from tieout.domain import FEED, LEDGER, InputLayout

CENT = Decimal("0.01")
_ALLOWED_VALUES = {"side": ("debit", "credit"), "status": ("settled", "pending")}


class OpenItem(NamedTuple):
    """An unsettled transaction or an unmatched receipt."""

    id: str
    date: date
    amount: Decimal
    currency: str


def parse_row(row: dict, layout: InputLayout) -> dict | None:
    """Parse the layout's columns into typed values, or return None if the row is invalid."""
    fields = {name: row.get(name) for name in layout.columns}
    fields["currency"] = fields["currency"] or "USD"
    if (
        not all(fields.values())
        or fields[layout.kind] not in _ALLOWED_VALUES[layout.kind]
    ):
        return None
    if not re.fullmatch(r"[0-9]{1,15}(\.[0-9]{1,18})?", fields["amount"]):
        return None
    try:
        parsed_date = date.fromisoformat(fields["date"])
        amount = Decimal(fields["amount"])
    except ValueError:
        return None
    if str(parsed_date) != fields["date"] or amount == 0:
        return None
    return fields | {
        "date": parsed_date,
        "amount": amount.quantize(CENT, ROUND_HALF_UP),
    }


def parse_valid_inputs(tables: dict[str, list[dict]]) -> list[list[dict]]:
    """Return the parsed ledger legs and bank records, dropping invalid rows."""
    return [
        [row | fields for row in tables[name] if (fields := parse_row(row, layout))]
        for name, layout in (("ledger_entries", LEDGER), ("bank_records", FEED))
    ]


def parse_csv_rows(text: str | None, layout: InputLayout) -> Iterator[dict | None]:
    """Yield each parsed CSV data row, or None for an invalid row."""
    rows = filter(None, csv.reader(io.StringIO(text or "", newline="")))
    header = next(rows, [])
    for fields in rows:
        matches_header = len(fields) == len(header)
        yield (
            parse_row(dict(zip(header, fields, strict=True)), layout)
            if matches_header
            else None
        )


def group_by_key(rows: Iterable[dict]) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["txn_id"]].append(row)
    return dict(groups)


def sum_side(legs: Iterable[dict], side: str = "debit") -> Decimal:
    return sum((leg["amount"] for leg in legs if leg["side"] == side), Decimal("0.00"))


def get_primary_account(legs: list[dict], side: str) -> str | None:
    """Return the account of the largest leg on `side`, breaking ties by ascending account."""
    ranked = sorted(
        (-leg["amount"], leg["account"]) for leg in legs if leg["side"] == side
    )
    return ranked[0][1] if ranked else None


def is_balanced(legs: list[dict]) -> bool:
    return abs(sum_side(legs) - sum_side(legs, "credit")) <= CENT


def filter_settled(records: Iterable[dict]) -> list[dict]:
    return [record for record in records if record["status"] == "settled"]


def outcomes(legs: list[dict], records: list[dict]) -> dict[str, tuple[str, Decimal]]:
    """Return the reconciliation status and break amount for each `txn_id`."""
    legs_by_key = group_by_key(legs)
    records_by_key = group_by_key(records)
    results = {}
    for key in legs_by_key | records_by_key:
        ledger_amount = sum_side(legs_by_key.get(key, []))
        match [
            record["amount"] for record in filter_settled(records_by_key.get(key, []))
        ]:
            case settled_amounts if key not in legs_by_key:
                results[key] = "EXCESS_CREDIT", max(settled_amounts, default=0)
            case []:
                results[key] = "STUCK_UNSETTLED", ledger_amount
            case [settled_amount] if abs(settled_amount - ledger_amount) <= CENT:
                results[key] = "MATCHED", 0
            case [settled_amount]:
                results[key] = "AMOUNT_MISMATCH", abs(settled_amount - ledger_amount)
            case settled_amounts:
                results[key] = "DUPLICATE", max(settled_amounts) * (
                    len(settled_amounts) - 1
                )
    return results


def find_open_items(
    legs: list[dict], records: list[dict]
) -> tuple[list[OpenItem], set[OpenItem]]:
    """Return transactions with no settlement and settlements with no matching transaction."""
    legs_by_key = group_by_key(legs)
    settlements_by_key = group_by_key(filter_settled(records))
    transactions = [
        OpenItem(
            key,
            min(r["date"] for r in rows),
            sum_side(rows),
            min(r["currency"] for r in rows),
        )
        for key, rows in legs_by_key.items()
        if key not in settlements_by_key
    ]
    receipts = {
        OpenItem(row["record_id"], row["date"], row["amount"], row["currency"])
        for row in filter_settled(records)
        if row["txn_id"] not in legs_by_key
    }
    return transactions, receipts
