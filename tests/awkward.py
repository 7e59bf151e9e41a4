"""Edge-case test data: ties, skewed keys, boundary values, unusual text and invalid values.

All data is synthetic, including the deliberately corrupted values and files.
"""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import (
    make_timestamp,
    make_leg,
    make_record,
    make_transaction,
    make_transfer,
)
from tieout.domain import FEED, LEDGER

EDGE_CASE_TEXTS = [
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\n",
    "\r",
    "\ttab",
    "\0nul",
    "\ufeffmark",
    "#comment",
    "null",
    "NA",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f4b6",
    "line\u2028separator",
    "long" * 600,
]

INVALID_DATES = [
    "2026-02-30",
    "2026-13-01",
    "0000-01-01",
    "2026-1-5",
    "2026-01-5 ",
    "20260105",
    "2026-01-05T",
    "2026-01-05\n",
    " 2026-01-05",
    "+026-01-05",
    "05/01/2026",
    "\u0662026-01-05",
]
INVALID_AMOUNTS = [
    "0",
    "0.000",
    "-1",
    "+1",
    "1.",
    ".5",
    "1e3",
    "1,000",
    " 1",
    "1\n",
    "NaN",
    "inf",
    "\u0661",
    "1" * 16,
    "1." + "1" * 19,
]
INVALID_VALUES_BY_COLUMN = {
    "entry_id": [],
    "record_id": [],
    "txn_id": [],
    "account": [],
    "date": INVALID_DATES,
    "amount": INVALID_AMOUNTS,
    "side": ["DEBIT", "debit ", "settled", "rejected"],
    "status": ["Settled", "failed", "debit", "rejected"],
}

MAX_AMOUNT = "999999999999999.99"

_AMOUNTS = [
    "10",
    "10.00",
    "10.01",
    "10.02",
    "9.995",
    "20",
    "30",
    "100",
    "0.003",
    "12.34",
    "13.24",
]
_CURRENCIES = ["USD"] * 12 + [None, "", "usd", "EUR", "EUR", "EUR ", "XTS", "ZZZ"]
_ACCOUNTS = [f"21111:purse_{name}" for name in "abcdefghijkl"] + [
    "11110:bank",
    "no colon",
    ":x",
]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Return edge-case rows keyed by table name. Their IDs don't collide with the sample data."""
    random = Random(seed)
    legs, records = [], []
    for generate_rows in (
        _generate_similar_key_rows,
        _hot_keys,
        _generate_edge_case_text_rows,
        _generate_boundary_rows,
        _generate_invalid_rows,
    ):
        new_legs, new_records = generate_rows(random)
        legs += new_legs
        records += new_records
    random.shuffle(legs)
    random.shuffle(records)
    return {
        "ledger_entries": legs,
        "bank_records": records,
        "deliveries": _generate_deliveries(random),
        "journals": _generate_journals(random),
        "payments": _generate_payments(random),
        "break_reviews": _generate_reviews(random, "written_off"),
        "match_reviews": _generate_reviews(random, "accepted"),
        "gl_accounts": _generate_chart_of_accounts(),
        "fx_rates": _generate_fx_rates(),
        "bank_statements": _generate_statements(random),
    }


def _random_time_fields(random: Random, day: int) -> dict:
    """Return a date and a coarse arrival time, so many rows tie or fall exactly on a deadline."""
    received_at = make_timestamp(
        day + random.choice([0, 0, 0, 1, 4, 7]), random.choice([0, 1, 2, 6, 23])
    )
    return {"date": str(make_timestamp(day).date()), "received_at": received_at}


def _generate_similar_key_rows(random: Random) -> tuple[list[dict], list[dict]]:
    """Generate many similar keys that share a few accounts, amounts and dates around month end."""
    keys = {
        "".join(random.choices("aAb-\U0001f4b6", k=random.randint(1, 5)))
        for _ in range(900)
    }
    legs, records = [], []
    for key in sorted(keys):
        day = random.randint(27, 36)
        amount = random.choice(_AMOUNTS)
        currency = random.choice(_CURRENCIES)
        if random.random() < 0.7:
            for _ in range(random.choice([1] * 6 + [2])):
                for row in make_transfer(key, *random.choices(_ACCOUNTS, k=2), amount):
                    rows = [
                        row | _random_time_fields(random, day) | {"currency": currency}
                    ]
                    legs += rows * random.choice([0, 2] + [1] * 20)
        for _ in range(random.choice([0, 0, 1, 1, 1, 2, 3])):
            row = make_record(
                key,
                random.choice([amount, amount, random.choice(_AMOUNTS)]),
                random.choice(["settled"] * 3 + ["pending"]),
                record_id=f"{random.choice(['X', 'x', '7'])}-{random.randint(0, 260):03d}",
                currency=random.choice([currency] * 5 + _CURRENCIES[-3:]),
                **_random_time_fields(
                    random, day + random.choice([-1, 0, 0, 1, 2, 7, 8])
                ),
            )
            records += [row] + [row | {"received_at": make_timestamp(50)}] * (
                random.random() < 0.1
            )
    return legs, records


def _hot_keys(random: Random) -> tuple[list[dict], list[dict]]:
    """Generate skewed keys: a large batch, a frequent placeholder ID and many duplicate rows."""
    legs = [
        make_leg(
            "BAT-HOT",
            side,
            random.choice(_AMOUNTS),
            account=f"21112:{random.randint(1, 40)}",
        )
        for side in ["debit", "credit"] * 100
    ]
    legs += make_transaction("BAT-COPIES", "0.07") * 60
    records = [make_record("BAT-HOT", "1000.01"), make_record("BAT-COPIES", "4.20")]
    records += [
        make_record(
            "NOREF",
            "10",
            record_id=f"HOT-{i}",
            **_random_time_fields(random, random.randint(29, 31)),
        )
        for i in range(30)
    ]
    return (
        legs,
        records + [make_record("NOREF", "20", **_random_time_fields(random, 33))] * 80,
    )


def _generate_edge_case_text_rows(random: Random) -> tuple[list[dict], list[dict]]:
    legs, records = [], []
    for text in EDGE_CASE_TEXTS:
        legs += make_transfer(text, text, f"21111:{text}", entry_id=text, currency=text)
        records.append(
            make_record(text, random.choice(["9", "11"]), record_id=text, currency=text)
        )
    return legs, records


def _generate_boundary_rows(_: Random) -> tuple[list[dict], list[dict]]:
    just_before_deadline = datetime(2026, 2, 3) + timedelta(days=1, microseconds=-1)
    legs = [
        *make_transaction("BIG-1", MAX_AMOUNT) * 3,
        *make_transfer("BIG-1", "11120:other", "4000:sales", "0.01"),
        *make_transaction("BIG-2", "999999999999999.995", currency="EUR"),
        *make_transaction("TINY", "0." + "0" * 17 + "1"),
        *make_transaction("ZEROS", "000000000000007.5"),
        *make_transaction("ANCIENT", date="0001-01-01"),
        *make_transaction("REFORM", date="1582-10-10"),
        *make_transaction("DISTANT", date="9999-12-31"),
        *make_transaction("LEAP", date="2024-02-29"),
        *make_transaction(
            "IN-TIME", date="2026-01-31", received_at=just_before_deadline
        ),
        *make_transaction(
            "TOO-LATE", date="2026-01-31", received_at=datetime(2026, 2, 4)
        ),
        make_leg("CREDITS-ONLY", "credit"),
    ]
    records = [
        make_record("BIG-1", MAX_AMOUNT, record_id="BIG-" + "9" * 18),
        make_record("TINY", "5", record_id="BIG-0"),
        make_record("REFORM", date="1582-11-01", record_id="BIG-" + "9" * 19),
        make_record("DISTANT", date="9999-11-30", record_id="BIG-63"),
        make_record("LEAP", record_id="BIG-64"),
        make_record("CREDITS-ONLY", "0.01", record_id="BIG-128\n"),
        *[make_record("BIG-3", MAX_AMOUNT)] * 2,
    ]
    return legs, records


def _generate_invalid_rows(_: Random) -> tuple[list[dict], list[dict]]:
    def make_invalid_variants(row: dict) -> list[dict]:
        variants = [
            row | {column: value}
            for column, invalid_values in INVALID_VALUES_BY_COLUMN.items()
            if column in row
            for value in [None, "", *invalid_values]
        ]
        return [
            *variants,
            *variants[:3],
            dict.fromkeys(row) | {"received_at": make_timestamp(1)},
        ]

    return [
        make_leg("SPOILED", "credit"),
        *make_invalid_variants(make_leg("SPOILED")),
    ], make_invalid_variants(make_record("SPOILED"))


def _generate_deliveries(random: Random) -> list[dict]:
    csv_pairs = [
        (None, ""),
        ("", None),
        (None, None),
        ("", ""),
        ("\n\r\n", "record_id\n"),
    ]
    for _ in range(150):
        legs, records = [], []
        for key in random.sample(EDGE_CASE_TEXTS + ["A", "B"], random.randint(0, 4)):
            amount = random.choice(_AMOUNTS[:3])
            legs += [make_leg(key, "debit", amount), make_leg(key, "credit")][
                : random.choice([1] + [2] * 30)
            ]
            txn_records = [
                make_record(
                    key,
                    random.choice(_AMOUNTS[:5]),
                    random.choice(["settled", "pending"]),
                )
            ]
            records += txn_records * random.randint(0, 2) + [make_record("STRAY")] * (
                random.random() < 0.2
            )
        csv_pair = _generate_csv_text(random, LEDGER.columns, legs), _generate_csv_text(
            random, FEED.columns, records
        )
        csv_pairs += [csv_pair] * random.choice([1] * 20 + [2, 8])
    return [
        {
            "delivery_id": -i,
            "branch": random.choice(["north", "south", None]),
            "received_at": make_timestamp(random.randint(1, 3)),
            "ledger_csv": ledger_csv,
            "external_csv": feed_csv,
        }
        for i, (ledger_csv, feed_csv) in enumerate(csv_pairs, start=1)
    ]


def _generate_csv_text(random: Random, columns: list[str], rows: list[dict]) -> str:
    """Serialize rows as CSV with a random dialect and column order, occasionally malformed."""
    missing_column = random.choice([None] * 25 + ["currency"] * 8 + ["side", "status"])
    header = [
        name for name in random.sample(columns, len(columns)) if name != missing_column
    ]
    extra_columns = random.choice([[], [], ["note"], ["amount"], ["Amount", ""]])
    body = [
        [random.choice(EDGE_CASE_TEXTS) for _ in extra_columns]
        + [row[c] for c in header]
        for row in rows
    ]
    if body and random.random() < 0.1:
        last_row = body.pop()
        body.append(
            random.choice(
                [
                    last_row[:-1],
                    [*last_row, ""],
                    [*last_row[:-1], ""],
                    last_row[:1],
                    [""],
                ]
            )
        )
    lines = [extra_columns + header, *body]
    lines.insert(random.randint(0, len(lines)), [])

    buffer = io.StringIO()
    line_terminator = random.choice(["\n", "\r\n"])
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(lines)
    return buffer.getvalue().removesuffix(random.choice(["", line_terminator]))


def _generate_journals(random: Random) -> list[dict]:
    overrides = [{}] * 40 + [
        {"txn_id": "other"},
        {"txn_id": "Other"},
        {"txn_id": ""},
        {"side": "DEBIT"},
        {"amount": Decimal(0)},
        {"amount": Decimal("10.01")},
        {"amount": Decimal("10.02")},
        {"currency": ""},
        *({name: None} for name in LEDGER.columns),
    ]
    journals = []
    for i, key in enumerate([*EDGE_CASE_TEXTS, "", None] * 6, start=1):
        typed_fields = {"date": date(2026, 1, i % 28 + 1), "amount": Decimal(10)}
        pair = [
            row | typed_fields | random.choice(overrides)
            for row in make_transfer(key, "a", key)
        ]
        legs = random.choice(
            [pair] * 10 + [pair * 3, pair[:1], [], None, [*pair, None]]
        )
        journals.append({"journal_id": -i, "txn_id": key, "legs": legs})
    return journals


def _generate_payments(random: Random) -> list[dict]:
    amounts = ["0.01", "0.49", "0.50", "0.51", "0.52", "1.49", "80", MAX_AMOUNT]
    overrides = [{}] * 40 + [
        {"date": None},
        {"amount": None},
        {"amount": Decimal(0)},
        {"debit_account": None},
        {"credit_account": ""},
        {"debit_account": "same", "credit_account": "same"},
    ]
    return [
        {
            "txn_id": key,
            "date": random.choice([date.min, date(2026, 1, 1), date.max]),
            "amount": Decimal(random.choice(amounts)),
            "debit_account": random.choice(EDGE_CASE_TEXTS),
            "credit_account": "4000:sales",
        }
        | random.choice(overrides)
        for key in ["", *EDGE_CASE_TEXTS, *(f"ODD-{i}" for i in range(400))]
    ]


def _generate_reviews(random: Random, label_column: str) -> list[dict]:
    return [
        {
            "review_id": -i,
            "txn_id": key,
            "record_id": key,
            "reviewed_at": make_timestamp(random.choice([100, 150])),
            label_column: random.choice([True, False, None]),
        }
        for i, key in enumerate(
            [*EDGE_CASE_TEXTS, "", "TINY", "BIG-1", "no rows"] * 6, start=1
        )
    ]


def _generate_statements(random: Random) -> list[dict]:
    balances = [None, *map(Decimal, ["-10", "0", "0.01", "0.02", "10", "20"])]
    return [
        {
            "statement_id": -i,
            "link": random.choice(["X", "x", "7", "HOT", "", None]),
            "currency": random.choice(_CURRENCIES),
            "date": make_timestamp(random.randint(25, 45)).date(),
            "opening_balance": random.choice(balances),
            "closing_balance": random.choice(balances),
            "received_at": make_timestamp(random.choice([50, 51])),
        }
        for i in range(1, 300)
    ]


def _generate_chart_of_accounts() -> list[dict]:
    """Generate a hierarchy with a cycle and its descendant, a self-reference and a deep chain."""
    parents = {
        "1000": "4000",
        "4000": "",
        "": "1000",
        "no colon": "4000",
        "loop": "loop",
    }
    parents |= {f"step{n}": f"step{n + 1}" for n in range(9)} | {"step9": "10000"}
    return [{"code": code, "parent_code": parent} for code, parent in parents.items()]


def _generate_fx_rates() -> list[dict]:
    rates_by_day = {
        29: "0.333333",
        30: None,
        31: "0",
        32: "-1",
        34: "999999.999999",
        59: "0.0005",
    }
    rate_rows = [
        {
            "currency": "ZZZ",
            "rate_date": make_timestamp(day).date(),
            "usd_rate": rate and Decimal(rate),
        }
        for day, rate in rates_by_day.items()
    ]
    return [
        *rate_rows,
        {"currency": "USD", "rate_date": date(2026, 1, 1), "usd_rate": Decimal(2)},
    ]
