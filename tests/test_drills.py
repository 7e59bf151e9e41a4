from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests import brute_force
from tests.rows import format_rows, read_csv, table
from tieout.errors import InputRefused
from tieout.operators.faults import (
    FaultCounts,
    FaultMix,
    assign_scenarios,
    plan_faults,
    score_detection,
)
from tieout.operators.matching import outcomes
from tieout.operators.posting import build_expected_feed, post_legs
from tieout.plans.drill import (
    describe_drill_books,
    post_payments,
    run_drill,
    write_drill_books,
)
from tieout.sources.tables import read_table


def make_payment(txn_id, **overrides):
    accounts = {"debit_account": "1000:cash", "credit_account": "4000:sales"}
    return (
        {"txn_id": txn_id, "date": date(2026, 1, 1), "amount": Decimal(100)}
        | accounts
        | overrides
    )


def make_default_payments(spark, count):
    return table(spark, "payments", [make_payment(f"P{i:05d}") for i in range(count)])


@pytest.fixture(scope="module")
def payments(spark, mixed_tables):
    return read_table(spark, mixed_tables, "payments")


@pytest.fixture(scope="module")
def usable(mixed_rows):
    """Return the valid rows of `payments`, keyed by transaction ID."""
    return {
        row["txn_id"]: row
        for row in mixed_rows["payments"]
        if all(row.values())
        and row["amount"] > 0
        and row["debit_account"] != row["credit_account"]
    }


def expected_status_counts(payment_count):
    fault_weights = {"AMOUNT_MISMATCH": 6, "STUCK_UNSETTLED": 5, "DUPLICATE": 3}
    counts = {
        fault: weight * payment_count // 94 for fault, weight in fault_weights.items()
    }
    return counts | {
        "MATCHED": payment_count - sum(counts.values()),
        "EXCESS_CREDIT": 4 * payment_count // 94,
    }


def test_invalid_payments_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_payment("good"),
        make_payment("loop", credit_account="1000:cash"),
        make_payment("blank", date=None, amount=Decimal(0), debit_account=""),
    ]
    legs_df = post_payments(table(spark, "payments", rows), str(tmp_path))

    assert format_rows(legs_df.select("entry_id", "account")) == [
        "good-C 4000:sales",
        "good-D 1000:cash",
    ]
    quarantined = read_csv(tmp_path / "unusable_payments.csv")
    reasons = {row["txn_id"]: row["reason"] for row in quarantined}
    assert reasons == {"loop": "same_account", "blank": "date,amount,debit_account"}


def test_posted_payments_match_their_expected_feed(payments, usable):
    outcomes_df = outcomes(post_legs(payments), build_expected_feed(payments))
    assert {row.txn_id: row.status for row in outcomes_df.collect()} == dict.fromkeys(
        usable, "MATCHED"
    )


def test_scenario_assignment_depends_on_seed_not_partitioning(payments, usable):
    baseline_rows = format_rows(assign_scenarios(payments))
    assert (
        format_rows(assign_scenarios(payments.repartition(7, "amount")))
        == baseline_rows
    )

    reseeded_df = assign_scenarios(payments, seed=1)
    assert format_rows(reseeded_df) != baseline_rows
    expected_counts = expected_status_counts(len(usable))
    del expected_counts["EXCESS_CREDIT"]
    assert Counter(row.scenario for row in reseeded_df.collect()) == expected_counts


def test_faults_are_uniformly_distributed_across_keys(spark):
    faults_df = assign_scenarios(make_default_payments(spark, 9400)).filter(
        "scenario != 'MATCHED'"
    )
    faults_per_decile = Counter(
        int(row.txn_id[1:]) // 940 for row in faults_df.collect()
    )
    assert all(100 < faults_per_decile[decile] < 180 for decile in range(10))


def test_drill_files_contain_exactly_the_injected_faults(
    spark, payments, usable, tmp_path
):
    plan = write_drill_books(payments, str(tmp_path))
    summary_rows = describe_drill_books(spark, str(tmp_path), plan).collect()
    legs_by_txn = brute_force.group_by_key(read_csv(tmp_path / "ledger.csv"))
    records_by_txn = brute_force.group_by_key(read_csv(tmp_path / "external.csv"))

    expected_counts = expected_status_counts(len(usable))
    assert Counter(row.scenario for row in summary_rows) == expected_counts
    orphan_ids = {
        f"TXN-ORPHAN-{i + 1:05d}" for i in range(expected_counts["EXCESS_CREDIT"])
    }
    assert set(legs_by_txn) == set(usable)
    assert set(records_by_txn) == set(usable) | orphan_ids

    for (
        txn_id,
        scenario,
        leg_count,
        ledger_amount,
        record_count,
        status,
        feed_amount,
    ) in summary_rows:
        expected_ids = [f"EXT-{txn_id}", f"EXT-{txn_id}-DUP"][
            : 2 if scenario == "DUPLICATE" else 1
        ]
        assert (
            sorted(row["record_id"] for row in records_by_txn[txn_id]) == expected_ids
        )
        assert record_count == len(expected_ids)
        assert status == ("pending" if scenario == "STUCK_UNSETTLED" else "settled")
        if scenario == "EXCESS_CREDIT":
            assert (leg_count, ledger_amount) == (0, None)
            assert 10 <= feed_amount <= 5000
            continue
        assert (leg_count, ledger_amount) == (2, usable[txn_id]["amount"])
        assert {
            row["date"] for row in legs_by_txn[txn_id] + records_by_txn[txn_id]
        } == {str(usable[txn_id]["date"])}
        if scenario == "AMOUNT_MISMATCH":
            assert feed_amount >= Decimal("0.50")
            min_difference = Decimal("0.02") if feed_amount == Decimal("0.50") else 1
            assert min_difference <= abs(feed_amount - ledger_amount) <= 75
        else:
            assert feed_amount == ledger_amount


def test_drill_detects_all_faults_in_edge_case_payments(payments, usable, tmp_path):
    score_rows = run_drill(
        payments, str(tmp_path / "data"), str(tmp_path / "out"), seed=5
    ).collect()

    expected_counts = expected_status_counts(len(usable))
    assert {row.status: row[1:4] for row in score_rows} == {
        status: (n, n, 0) for status, n in expected_counts.items()
    }
    assert all(
        (row.break_amount == 0) == (row.status == "MATCHED") for row in score_rows
    )
    reported_breaks = read_csv(tmp_path / "out" / "breaks.csv")
    assert (
        len(reported_breaks)
        == sum(expected_counts.values()) - expected_counts["MATCHED"]
    )


def test_mismatch_injection_handles_extreme_amounts(payments, usable, tmp_path):
    mix = FaultMix(clean=0, mismatched=1, stuck=0, duplicated=0, orphaned=0)
    score_df = run_drill(
        payments, str(tmp_path / "data"), str(tmp_path / "out"), mix=mix
    )
    detected_df = score_df.filter("detected_count > 0").select(
        "status", "detected_count"
    )
    assert detected_df.collect() == [("AMOUNT_MISMATCH", len(usable))]


def test_exact_fault_counts_with_oversized_payment_and_orphan_id_collisions(
    spark, tmp_path
):
    rows = [make_payment(f"P{i}") for i in range(9)] + [
        make_payment("TXN-ORPHAN-00001"),
        make_payment("TXN-ORPHAN-00003", amount=Decimal(10**15)),
    ]
    fault_counts = FaultCounts(mismatched=6, stuck=1, duplicated=2, orphaned=3)
    score_df = run_drill(
        table(spark, "payments", rows),
        str(tmp_path),
        str(tmp_path / "out"),
        mix=fault_counts,
    )

    assert format_rows(score_df.drop("break_amount")) == [
        "AMOUNT_MISMATCH 6 6 0",
        "DUPLICATE 2 2 0",
        "EXCESS_CREDIT 3 3 0",
        "MATCHED 1 1 0",
        "STUCK_UNSETTLED 1 1 0",
    ]
    breaks = read_csv(tmp_path / "out" / "breaks.csv")
    orphan_suffixes = [
        row["txn_id"][-5:] for row in breaks if row["status"] == "EXCESS_CREDIT"
    ]
    assert orphan_suffixes == ["00002", "00004", "00005"]
    oversized_payments = read_csv(tmp_path / "oversized_payments.csv")
    assert oversized_payments == [
        {"txn_id": "TXN-ORPHAN-00003", "amount": "1000000000000000.00"}
    ]


def test_plan_faults_rejects_more_faults_than_payments(spark):
    with pytest.raises(InputRefused, match="2 usable payments are too few"):
        plan_faults(make_default_payments(spark, 2), mix=FaultCounts(stuck=3))


def test_score_detection_reports_missed_faults(spark):
    payments_df = make_default_payments(spark, 94)
    all_matched_df = outcomes(post_legs(payments_df), build_expected_feed(payments_df))
    assert format_rows(
        score_detection(plan_faults(payments_df), all_matched_df).drop("break_amount")
    ) == [
        "AMOUNT_MISMATCH 6 0 6",
        "DUPLICATE 3 0 3",
        "EXCESS_CREDIT 4 0 4",
        "MATCHED 80 94 0",
        "STUCK_UNSETTLED 5 0 5",
    ]


@pytest.mark.parametrize("shares", [(0, 0, 0, 0, 0), (5, -1, 0, 0, 0), (1, 0, 0, 0, 2)])
def test_invalid_fault_mix_is_rejected(shares):
    with pytest.raises(ValueError, match="not a possible mix"):
        FaultMix(*shares)
