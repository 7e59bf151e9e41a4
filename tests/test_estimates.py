"""Check that each estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tieout.queries import predictions


@pytest.fixture(scope="module", params=["mixed_tables", "sample_tables"])
def tables(request, spark):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def valid_sides(tables):
    names = ("ledger_entries", "bank_records")
    return brute_force.parse_valid_inputs(
        {name: pq.read_table(f"{tables}/{name}.parquet").to_pylist() for name in names}
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, tables, valid_sides):
    amounts_by_status = defaultdict(list)
    for status, amount in sorted(brute_force.outcomes(*valid_sides).values()):
        amounts_by_status[status].append(amount)

    estimates = predictions.approx_break_quantiles(spark, tables).collect()
    assert len(estimates) == 12
    for status, percent, count, amount in estimates:
        exact = amounts_by_status[status]
        ranks = range(bisect_left(exact, amount) + 1, bisect_right(exact, amount) + 1)
        assert count == len(exact)
        assert any(
            abs(rank - count * percent / 100) <= 0.002 * count + 1 for rank in ranks
        )


def test_key_overlap_is_within_two_percent(spark, tables, valid_sides):
    legs, records = valid_sides
    ledger_keys, feed_keys = (
        set(brute_force.group_by_key(rows)) for rows in valid_sides
    )
    [overlap] = predictions.approx_key_overlap(spark, tables).collect()

    assert overlap[:2] == (len(legs), len(records))
    assert overlap[2:5] == pytest.approx(
        (len(ledger_keys), len(feed_keys), len(ledger_keys | feed_keys)), rel=0.02
    )
    unmatched_counts = len(ledger_keys - feed_keys), len(feed_keys - ledger_keys)
    assert overlap[5:] == pytest.approx(
        unmatched_counts, abs=0.02 * len(ledger_keys | feed_keys)
    )


def test_rolling_activity_is_within_five_percent(spark, tables, valid_sides):
    legs_by_day = defaultdict(list)
    for leg in valid_sides[0]:
        legs_by_day[leg["date"]].append(leg)

    windows = predictions.approx_rolling_activity(spark, tables).collect()
    assert sorted(window.date for window in windows) == sorted(legs_by_day)
    for window_end, leg_count, *estimates in windows:
        legs = [
            leg
            for day in legs_by_day
            if 0 <= (window_end - day).days < 30
            for leg in legs_by_day[day]
        ]
        exact = [len({leg[column] for leg in legs}) for column in ("account", "txn_id")]
        assert leg_count == len(legs)
        assert estimates == pytest.approx(exact, rel=0.05)


def test_prescreen_returns_orphans_with_exact_values(spark, tables, valid_sides):
    records_by_key = brute_force.group_by_key(valid_sides[1])
    orphans = [
        (key, len(records_by_key[key]), amount)
        for key, (status, amount) in brute_force.outcomes(*valid_sides).items()
        if status == "EXCESS_CREDIT"
    ]
    assert sorted(predictions.orphan_prescreen(spark, tables).collect()) == sorted(
        orphans
    )
