"""Check the physical plan properties that keep the core queries efficient on large datasets."""

import re

import pytest

from tieout.operators.matching import outcomes
from tieout.plans.reconciliation import reconcile
from tieout.queries.books import Books
from tieout.queries.catalog import all_queries
from tieout.scale.lookups import aggregate_for_keys


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def books(spark, sample_tables):
    return Books(spark, sample_tables)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("headline_totals", 2, 1),
        ("tolerance_sweep", 2, 1),
        ("ledger_to_bank_bridge", 2, 1),
        ("matched_transactions", 2, 1),
        ("month_end_in_transit", 2, 1),
        ("adjusting_entries", 2, 3),
        ("integrity_gate", 1, 1),
        ("short_transactions", 1, 1),
        ("account_balances", 1, 1),
        ("global_balance", 1, 0),
        ("ledger_rejects", 1, 0),
        ("validate_journals", 1, 0),
    ],
)
def test_each_input_is_scanned_once_and_never_joined(
    spark, books, plan_of, name, scans, shuffles
):
    plan = plan_of(all_queries()[name](spark, books.folder))
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Join|Python|CartesianProduct", plan)


def test_key_overlap_shuffles_only_hll_sketches(spark, books, plan_of):
    plan = plan_of(all_queries()["approx_key_overlap"](spark, books.folder))
    assert plan.count("FileScan") == 2
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["group"]
    assert "partial_hll_sketch_agg" in plan.partition("hashpartitioning")[2]


def test_prescreen_scans_each_input_once_without_sum_or_sort(spark, books, plan_of):
    plan = plan_of(all_queries()["orphan_prescreen"](spark, books.folder))
    assert plan.count("FileScan") == 2 and not re.search(r"sum\(|Sort", plan)


def test_matching_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    books, plan_of
):
    after_shuffle, before_shuffle = plan_of(books.outcomes).split("Exchange")
    assert "HashAggregate" in after_shuffle and "partial_sum" in before_shuffle
    assert before_shuffle.count("PushedFilters: [IsNotNull") == 2
    assert "received_at" not in before_shuffle and "currency" not in before_shuffle


def test_small_key_set_is_semi_joined_before_aggregation(books, plan_of):
    plan = plan_of(
        aggregate_for_keys(
            books.table("break_reviews"), "txn_id", outcomes, *books.sides
        )
    )
    assert plan.index("partial_sum") < plan.index("LeftSemi")


def test_large_key_set_is_semi_joined_after_aggregation(books, plan_of, as_if_large):
    plan = plan_of(
        aggregate_for_keys(
            books.table("break_reviews"), "txn_id", outcomes, *books.sides
        )
    )
    assert plan.index("LeftSemi") < plan.index("partial_sum")
    assert "Broadcast" not in plan


def test_result_tables_do_not_rescan_input_files(books):
    result = reconcile(books.ledger, books.feed, strict=False)
    input_files = {*books.ledger.inputFiles(), *books.feed.inputFiles()}
    for df in (
        result.outcomes,
        result.rejected_legs,
        result.rejected_records,
        result.broken_transactions,
    ):
        assert input_files.isdisjoint(df.inputFiles())
