import tracemalloc
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product
from random import Random
from time import thread_time
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.rows import make_timestamp
from tests.test_recovery import is_match
from tieout.scale import subset_sums


def make_random_block(seed):
    rng = Random(seed)
    rows = [
        {
            "item": str(index),
            "item_type": "TRANSACTION" if index % 2 else "RECEIPT",
            "is_due": index % 2 == 1,
            "party": "a",
            "currency": "USD",
            "date": make_timestamp(rng.randint(1, 12)).date(),
            "amount": Decimal(rng.randint(0, 30 if seed % 2 else 300)).scaleb(-2),
            "searched_in_full": True,
        }
        for index in range(11)
    ]
    return pa.Table.from_pylist(rows)


@pytest.mark.parametrize(
    ("bound", "exhaustive"), [("SUBSETS_PER_ITEM", True), ("CANDIDATE_ITEMS", False)]
)
def test_enumeration_limits_do_not_drop_matches(monkeypatch, bound, exhaustive):
    monkeypatch.setattr(subset_sums, bound, 1)
    monkeypatch.setattr(subset_sums, "_FIRST_BITS", 2)
    for seed in range(200):
        matches = defaultdict(list)
        result = subset_sums.search_block(
            make_random_block(seed), 7, 1, False, exhaustive
        )
        for row in result.to_pylist():
            matches[row["match_id"]].append(SimpleNamespace(**row))
        unmatched = matches.pop(None, [])
        assert all(map(is_match, matches.values()))
        assert all(item.searched_in_full for item in unmatched)
        assert not any(
            is_match(subset)
            for size in range(12)
            for subset in combinations(unmatched, size)
        )


def make_block(transactions, receipts):
    """Build a block of synthetic items from (party, day, amount in cents) tuples."""
    tagged_items = [("TRANSACTION", item) for item in transactions] + [
        ("RECEIPT", item) for item in receipts
    ]
    rows = [
        {
            "item": f"{index:06}",
            "item_type": item_type,
            "is_due": item_type == "TRANSACTION",
            "party": party,
            "currency": "USD",
            "date": make_timestamp(day).date(),
            "amount": Decimal(cents).scaleb(-2),
            "searched_in_full": True,
        }
        for index, (item_type, (party, day, cents)) in enumerate(tagged_items)
    ]
    return pa.Table.from_pylist(rows)


def extract_matches(result):
    matches = defaultdict(list)
    for row in result.filter(result["match_id"].is_valid()).to_pylist():
        matches[row["match_id"]].append(SimpleNamespace(**row))
    return list(matches.values())


def test_search_time_scales_linearly_with_block_size():
    def time_search(txn_count):
        rng = Random(0)
        transactions = [("a", 1, rng.randint(1000, 2000)) for _ in range(txn_count)]
        receipts = [("x", 2, rng.randint(4001, 5000)) for _ in range(txn_count // 20)]
        # Pad with unmatchable items: a block's last items have few subsets, so they are enumerated.
        block = make_block(transactions + [("a", 3, 10**6)] * 50, receipts)
        start = thread_time()
        result = subset_sums.search_block(block, 7, 1, False, True)
        seconds = thread_time() - start
        matches = extract_matches(result)
        assert len(matches) == len(receipts) and all(map(is_match, matches))
        return seconds

    assert time_search(32_000) < 2 * 16 * time_search(2000)


def test_large_party_does_not_inflate_memory_for_small_parties(monkeypatch):
    monkeypatch.setattr(subset_sums, "SUBSETS_PER_ITEM", 1)
    transactions = [(f"shop{n}", 1, 10 * n) for n in range(1, 2001) for _ in range(3)]
    block = make_block(
        transactions + [("house", 1, 100_000)] * 10_000,
        [("x", 2, 60_000), ("y", 2, 10**9)],
    )
    tracemalloc.start()
    try:
        result = subset_sums.search_block(block, 7, 1, True, False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(map(len, extract_matches(result))) == [4, 10_001]
    assert peak_bytes < 2000 * len(block)


@pytest.mark.parametrize("base", [1000, 10**18])
def test_one_to_one_matches_prefer_closest_amount_then_shortest_lag(base):
    rng = Random(1)
    transactions, receipts = (
        [(str(n), rng.randint(1, 20), base + rng.randint(0, 12)) for n in range(150)]
        for _ in range(2)
    )
    candidates = sorted(
        (
            abs(receipt_cents - txn_cents),
            receipt_day - txn_day,
            txn_id,
            receipt_cents,
            len(transactions) + receipt_index,
        )
        for (txn_id, (_, txn_day, txn_cents)), (
            receipt_index,
            (_, receipt_day, receipt_cents),
        ) in product(enumerate(transactions), enumerate(receipts))
    )
    expected = {}
    for amount_diff, lag, txn_id, _, receipt_id in candidates:
        if (
            amount_diff <= 1
            and 0 <= lag <= 7
            and txn_id not in expected
            and receipt_id not in expected.values()
        ):
            expected[txn_id] = receipt_id

    matches = extract_matches(
        subset_sums.search_block(make_block(transactions, receipts), 7, 1, True, False)
    )
    assert {int(txn.item): int(receipt.item) for txn, receipt in matches} == expected


@pytest.mark.parametrize("bits_per_try", [1, 2**30])
def test_sum_splitter_agrees_with_brute_force(monkeypatch, bits_per_try):
    def enumerate_subset_sums(cents):
        return {
            sum(subset) for size in range(8) for subset in combinations(cents, size)
        }

    monkeypatch.setattr(subset_sums, "_BITS_PER_TRY", bits_per_try)
    rng = Random(2)
    for _ in range(1000):
        amount_lists = [
            sorted(rng.choices(range(30), k=rng.randrange(8))) for _ in range(2)
        ]
        total, min_share = rng.randrange(150), rng.randrange(2)
        shares = enumerate_subset_sums(amount_lists[0]) & {
            total - remainder for remainder in enumerate_subset_sums(amount_lists[1])
        }
        left, right = (
            subset_sums._Amounts(cents, 0, len(cents)) for cents in amount_lists
        )
        actual = subset_sums._SumSplitter(left, right, total).least_share(min_share)
        assert actual == min(
            (share for share in shares if share >= min_share), default=-1
        )
