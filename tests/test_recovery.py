from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import chain, combinations, product
from random import Random

import pytest

from tests import brute_force
from tests.brute_force import OpenItem
from tests.rows import (
    make_timestamp,
    format_rows,
    make_record,
    sides,
    make_transaction,
    make_transfer,
)
from tieout.operators.accounts import account_balances
from tieout.operators.amount_matching import open_items
from tieout.operators.clearing import adjusting_entries, find_explained_breaks
from tieout.operators.set_matching import match_many_to_many
from tieout.queries import recovery


@pytest.fixture(scope="module")
def valid_sides(mixed_rows):
    return brute_force.parse_valid_inputs(mixed_rows)


def reference_edit_type(ledger_key, bank_key):
    def single_deletions(text):
        return {text[:pos] + text[pos + 1 :] for pos in range(len(text))}

    if len(bank_key) == len(ledger_key) + 1:
        return "INSERT" if ledger_key in single_deletions(bank_key) else None
    if len(ledger_key) == len(bank_key) + 1:
        return "DELETE" if bank_key in single_deletions(ledger_key) else None
    if len(ledger_key) != len(bank_key):
        return None
    match [pos for pos in range(len(ledger_key)) if ledger_key[pos] != bank_key[pos]]:
        case [_]:
            return "REPLACE"
        case [i, j] if j == i + 1 and (ledger_key[i], ledger_key[j]) == (
            bank_key[j],
            bank_key[i],
        ):
            return "SWAP"
    return None


def test_mistyped_keys_are_all_pairs_one_edit_apart(spark, mixed_tables, valid_sides):
    legs, records = valid_sides
    booked = brute_force.group_by_key(legs)
    settled = brute_force.group_by_key(brute_force.filter_settled(records))
    expected = []
    for ledger_key, bank_key in product(
        booked.keys() - settled.keys(), settled.keys() - booked.keys()
    ):
        if edit := reference_edit_type(ledger_key, bank_key):
            max_amount = max(row["amount"] for row in settled[bank_key])
            expected.append(
                (
                    ledger_key,
                    bank_key,
                    edit,
                    max_amount - brute_force.sum_side(booked[ledger_key]),
                )
            )

    assert len({edit for _, _, edit, _ in expected}) == 4
    assert sorted(
        recovery.mistyped_key_matches(spark, mixed_tables).collect()
    ) == sorted(expected)


def test_one_to_one_matching_agrees_with_brute_force(
    spark, mixed_tables, valid_sides, as_if_large
):
    transactions, receipts = brute_force.find_open_items(*valid_sides)
    candidates = sorted(
        ((receipt.date - txn.date).days, txn.id, receipt)
        for txn, receipt in product(transactions, receipts)
        if (txn.amount, txn.currency) == (receipt.amount, receipt.currency)
    )
    matches, unmatched_receipts = {}, set(receipts)
    for lag, txn_id, receipt in candidates:
        if 0 <= lag <= 7 and txn_id not in matches and receipt in unmatched_receipts:
            matches[txn_id] = receipt.id, lag
            unmatched_receipts.remove(receipt)

    assert len({lag for _, lag in matches.values()}) > 3
    expected = [
        (txn.id, txn.amount, *matches.get(txn.id, (None, None))) for txn in transactions
    ]
    assert sorted(
        recovery.one_to_one_matching(spark, mixed_tables).collect()
    ) == sorted(expected)


def group_by_match_id(items):
    """Collect items and group them by `match_id`, with unmatched items under None."""
    matches = defaultdict(list)
    for item in items.collect():
        matches[item.match_id].append(item)
    return matches


def is_match(items):
    transactions, receipts = (
        [i for i in items if i.item_type == item_type]
        for item_type in ("TRANSACTION", "RECEIPT")
    )
    if not (transactions and receipts) or len({item.currency for item in items}) > 1:
        return False
    first, last = (agg(receipt.date for receipt in receipts) for agg in (min, max))
    in_window = (
        all(0 <= (first - txn.date).days <= 7 for txn in transactions)
        and (last - first).days <= 7
    )
    amount_diff = sum(txn.amount for txn in transactions) - sum(
        receipt.amount for receipt in receipts
    )
    return in_window and abs(amount_diff) <= Decimal("0.01")


def test_set_matches_are_valid_and_use_each_item_once(
    spark, mixed_tables, valid_sides, as_if_large
):
    matches = group_by_match_id(recovery.many_to_many_matching(spark, mixed_tables))
    actual = [
        OpenItem(i.item_id, i.date, i.amount, i.currency)
        for group in matches.values()
        for i in group
    ]
    assert sorted(actual) == sorted(chain(*brute_force.find_open_items(*valid_sides)))

    unmatched = matches.pop(None)
    assert len(matches) > 20 and all(map(is_match, matches.values()))
    assert not any(map(is_match, combinations(unmatched, 2)))


def test_unmatched_items_contain_no_matching_subset(spark):
    rng, legs, records = Random(3), [], []
    for currency, index in product(range(25), range(7)):
        txn_fields, receipt_fields = (
            {
                "date": str(
                    make_timestamp(currency + rng.randint(1, 12) + day_offset).date()
                ),
                "currency": str(currency),
            }
            for day_offset in (0, 3)
        )
        amounts = [f"{rng.randint(1, 30)}.0{rng.randint(0, 2)}" for _ in range(2)]
        legs += make_transfer(
            f"T{currency}-{index}", "cash", rng.choice("abc"), amounts[0], **txn_fields
        )
        records.append(
            make_record(
                rng.choice("xyz"), amounts[1], record_id=str(index), **receipt_fields
            )
        )

    matches = group_by_match_id(
        match_many_to_many(*open_items(*sides(spark, legs, records)))
    )
    unmatched = matches.pop(None)
    assert all(map(is_match, matches.values())) and max(map(len, matches.values())) > 4
    assert all(item.searched_in_full for item in unmatched)
    for currency in range(25):
        items = [item for item in unmatched if item.currency == str(currency)]
        assert not any(
            is_match(subset)
            for size in range(15)
            for subset in combinations(items, size)
        )


def test_set_matching_applies_each_rule(spark):
    # Each case uses its own currency. Item format: payee or bank key, amount, day.
    cases = [
        ("PAYEE_DAY", "a 1 1, a 2 1, a 4 1", "NOREF 7 8", ""),
        ("PAYEE_DAY", "a 100 1, a 200 1, a 400 1", "NOREF 500 8", "200"),
        ("SINGLE", "a 1000 1, a 3000 1", "NOREF 3000 8", "1000"),
        ("SAME_PARTIES", "a 50 1, a 70 1", "SUM 30 8, SUM 90 15", ""),
        ("SAME_PARTIES", "a 10 1, a 20 1", "NOREF 30.01 2", ""),
        ("SAME_PARTIES", "a 100 1, a 200 2", "NOREF 300 3", ""),
        ("SAME_PARTIES", "a 1000 1", "NOREF 600 2, NOREF 400 3, NOREF 5 60", "5"),
        (
            "SAME_PARTIES",
            "a 820 1",
            ", ".join(f"SUM {part} 3" for part in range(1, 41)),
            "",
        ),
        ("ANY_ITEMS", "a 5000 1", "one 2000 2, two 3000 2", ""),
        ("ANY_ITEMS", "a 11 1, b 32 2", "one 20 3, two 23 4", ""),
        (None, "a 999 1", "NOREF 998.98 2, TOO-LATE 999 9", ""),
    ]
    legs, records, expected = [], [], []
    for case_id, (rule, txn_specs, receipt_specs, unmatched_amount) in enumerate(cases):
        for is_txn, items in ((True, txn_specs), (False, receipt_specs)):
            for party, amount, day in map(str.split, items.split(",")):
                item_id = f"{case_id} {party} {amount}"
                fields = {
                    "date": str(make_timestamp(int(day)).date()),
                    "currency": str(case_id),
                }
                legs += make_transfer(item_id, "cash", party, amount, **fields) * is_txn
                records += [make_record(party, amount, record_id=item_id, **fields)] * (
                    not is_txn
                )
                expected.append((item_id, None if amount == unmatched_amount else rule))

    actual = match_many_to_many(*open_items(*sides(spark, legs, records))).collect()
    assert sorted((item.item_id, item.rule) for item in actual) == sorted(expected)
    assert len({item.match_id for item in actual} - {None}) == len(cases) - 1


def test_finds_set_matches_among_ten_thousand_unrelated_items(spark):
    # Synthetic item format: payee or bank key, amount, day. Items cannot match across cases.
    cases = [
        ("SAME_PARTIES", "a 0.10 1", "CENT 0.11 2"),
        ("SAME_PARTIES", "b 1 1, b 2 2", "NOREF 3 3"),
        (
            "SAME_PARTIES",
            "c 40780 1",
            ", ".join(f"SUM {1000 + n} 3" for n in range(40)),
        ),
        ("ANY_ITEMS", "d 50 1", "one 20 2, two 30 2"),
        ("ANY_ITEMS", "e 110 1, f 120 1, g 140 2, h 180 2", "pool 550 4"),
    ]
    unrelated_specs = ", ".join(
        f"other{n} {100_000 + n} {1 + n % 4}" for n in range(10_000)
    )
    txn_rows, receipt_rows, expected = [], [], []
    for rule, *specs in [*cases, (None, unrelated_specs, "stray 0.03 2")]:
        item_ids = []
        for rows, items in zip((txn_rows, receipt_rows), specs, strict=True):
            for party, amount, day in map(str.split, items.split(",")):
                item_ids.append(f"{party} {amount}")
                rows.append(
                    (
                        item_ids[-1],
                        party,
                        Decimal(amount),
                        make_timestamp(int(day)).date(),
                        "USD",
                    )
                )
        expected.append((sorted(item_ids), rule))

    common_ddl = "amount decimal(38, 2), date date, currency string"
    transactions_df = spark.createDataFrame(
        txn_rows, f"txn_id string, payee string, {common_ddl}"
    )
    receipts_df = spark.createDataFrame(
        receipt_rows, f"record_id string, bank_key string, {common_ddl}"
    )
    matches = group_by_match_id(
        match_many_to_many(transactions_df, receipts_df)
    ).values()
    actual = [
        (sorted(item.item_id for item in items), items[0].rule) for items in matches
    ]
    assert len(actual) == len(expected) and sorted(actual) == sorted(expected)
    assert all(item.searched_in_full for item in chain(*matches))


def test_flags_blocks_too_large_for_exhaustive_search(spark):
    sizes = {"few": 3, "many subsets": 20, "many items": 40}
    legs = [
        row
        for name, size in sizes.items()
        for n in range(size)
        for row in make_transaction(f"{name}{n}", currency=name)
    ]
    records = [make_record("NOREF", "7", currency=name) for name in sizes]
    legs += [
        row
        for n in range(20)
        for row in make_transaction(f"v{n}", "20000000", currency="vast")
    ]
    records.append(make_record("NOREF", "70000000", currency="vast"))
    result_df = match_many_to_many(*open_items(*sides(spark, legs, records)))
    assert format_rows(result_df.groupBy("currency", "searched_in_full").count()) == [
        "few True 4",
        "many items True 41",
        "many subsets True 21",
        "vast False 21",
    ]


def test_explains_only_breaks_that_are_fully_accounted_for(spark):
    keys = ["resent", "split", "twice", "CRD-1", "twin", "TWIN"]
    records = [
        *[make_record("resent")] * 2,
        *(make_record("split", amount, record_id=amount) for amount in ("4", "6")),
        *(
            make_record("twice", record_id=record_id)
            for record_id in ("first", "second")
        ),
        make_record(" crd1"),
        make_record("Twin"),
    ]
    legs = [row for key in keys for row in make_transaction(key)]
    assert format_rows(find_explained_breaks(*sides(spark, legs, records))) == [
        " crd1 EXCESS_CREDIT 10.00 CRD-1 REKEYED",
        "CRD-1 STUCK_UNSETTLED 10.00 CRD-1 REKEYED",
        "resent DUPLICATE 10.00 resent RESENT",
        "split DUPLICATE 6.00 split SPLIT",
    ]


def test_adjusting_entries_post_difference_between_bank_and_ledger(spark):
    legs = (
        make_transaction("open", "30")
        + make_transaction("over")
        + make_transaction("clean")
    )
    records = [
        make_record("over", "12"),
        make_record("clean", "10.01"),
        make_record("stray", "5"),
    ]
    entries = adjusting_entries(
        *sides(spark, legs, records), date(2026, 1, 31), "1000:cash"
    )
    assert format_rows(account_balances(entries)) == [
        "1000:cash -23.00",
        "suspense:amount_mismatch -2.00",
        "suspense:excess_credit -5.00",
        "suspense:stuck_unsettled 30.00",
    ]


def test_adjusting_entries_ignore_resends_and_separate_currencies(spark):
    legs = (
        make_transaction("resent")
        + make_transaction("twice")
        + make_transaction("abroad", "100", currency="EUR")
    )
    records = [
        *[make_record("resent")] * 2,
        *(
            make_record("twice", record_id=record_id)
            for record_id in ("first", "second", "second")
        ),
        make_record("abroad", "16000", currency="JPY"),
    ]
    entries = adjusting_entries(*sides(spark, legs, records), date(2026, 1, 31))
    assert format_rows(
        entries.filter("account = 'bank'").select(
            "txn_id", "side", "amount", "currency"
        )
    ) == [
        "ADJ-abroad/EUR credit 100.00 EUR",
        "ADJ-abroad/JPY debit 16000.00 JPY",
        "ADJ-twice/USD debit 10.00 USD",
    ]
