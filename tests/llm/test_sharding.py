from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit

from tests.llm.corpus import make_documents, make_edge_case_documents
from tieout.llm import sharding
from tieout.llm.columns import size_with_terminator
from tieout.llm.sharding import ShardSet
from tieout.llm.transfers import FlowNetwork, apportion, plan_transfers


@pytest.fixture
def shards(spark, tmp_path):
    """Return three skewed shards, with two thirds of the rows in the first."""
    docs = make_documents(spark, ["x" * (doc_id * 7 % 40) for doc_id in range(1200)])
    shard_set = ShardSet(spark, str(tmp_path / "shards"))
    shard_set.append(
        docs,
        greatest(col("doc_id") % 6 - 3, lit(0)),
        size_with_terminator("text"),
        "doc_id",
        1500,
    )
    return shard_set


def get_shard_assignments(shards):
    """Return (shard, slot) by doc_id, asserting that slots are contiguous and shard sizes match."""
    rows = shards.read().collect()
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sizes == shards.sizes()
    return {row.row.doc_id: (row.shard, row.slot) for row in rows}


def test_adding_shards_moves_only_surplus_and_rewrites_only_affected_blocks(shards):
    before = get_shard_assignments(shards)
    old_sizes = shards.sizes()
    old_blocks = shards.blocks
    assert max(block.end - block.start for block in old_blocks) < 2200
    transfers = shards.reshard(5)

    after = get_shard_assignments(shards)
    target_size = sum(old_sizes.values()) / 5
    assert sum(transfer.size for transfer in transfers) == pytest.approx(
        old_sizes[0] - target_size, abs=1
    )
    assert shards.sizes() == pytest.approx(dict.fromkeys(range(5), target_size), abs=41)
    assert after.keys() == before.keys()
    assert all(
        after[doc_id] == assignment or assignment[0] == 0 != after[doc_id][0]
        for doc_id, assignment in before.items()
    )
    assert set(old_blocks) & set(shards.blocks) == {
        block for block in old_blocks if block.end <= target_size
    }


def test_reopened_shard_set_supports_weighted_reshard_and_append(spark, shards):
    reopened = ShardSet(spark, shards.folder)
    reopened.reshard({1: 3, 7: 1})
    total_size = sum(shards.sizes().values())
    assert reopened.sizes() == pytest.approx(
        {1: total_size * 0.75, 7: total_size * 0.25}, abs=41
    )
    new_docs = make_documents(spark, ["new"]).withColumn(
        "doc_id", lit(5000).cast("bigint")
    )
    reopened.append(new_docs, lit(7), size_with_terminator("text"), "doc_id")
    assert (
        len(get_shard_assignments(reopened)) == 1201
        and len(get_shard_assignments(shards)) == 1200
    )


def test_failure_before_commit_preserves_previous_layout(
    spark, shards, stop_before_commit
):
    before = get_shard_assignments(shards)
    with stop_before_commit(sharding, "layout.json"):
        shards.reshard(4)
    reopened = ShardSet(spark, shards.folder)
    assert get_shard_assignments(reopened) == before
    reopened.reshard(4)
    assert len(get_shard_assignments(reopened)) == 1200


def test_heavily_duplicated_rows_are_spread_across_blocks(spark, tmp_path):
    docs = spark.range(3000).select(greatest("id", lit(1000)), lit("some text"))
    shards = ShardSet(spark, str(tmp_path))
    shards.append(
        docs.toDF("doc_id", "text"),
        lit(0),
        size_with_terminator("text"),
        "doc_id",
        3000,
    )
    assert max(block.end - block.start for block in shards.blocks) < 3700
    assert len(get_shard_assignments(shards)) == 2000 and shards.sizes() == {0: 30_000}


def test_edge_case_rows_preserve_all_columns(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    shards = ShardSet(spark, str(tmp_path))
    shards.append(docs, col("doc_id") % 2, size_with_terminator("text"), "doc_id")
    assert get_shard_assignments(shards)[None] == (sharding.UNASSIGNED, 0)
    shards.reshard(3)
    assert {shard for shard, _ in get_shard_assignments(shards).values()} <= {0, 1, 2}
    assert sorted(map(str, shards.read().select("row.*").collect())) == sorted(
        map(str, docs.collect())
    )


def test_empty_input(spark, tmp_path):
    shards = ShardSet(spark, str(tmp_path))
    shards.append(
        make_documents(spark, []), lit(0), size_with_terminator("text"), "doc_id"
    )
    assert shards.reshard(8) == [] and shards.read().collect() == []


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 12), st.integers(0, 10**15)),
    st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1),
)
def test_plan_minimizes_total_and_cross_site_transfer_size(sizes, weights):
    capacities = apportion(sum(sizes.values()), weights)
    transfers = plan_transfers(sizes, capacities, site_of=lambda shard: shard % 3)

    surplus = {
        shard: sizes.get(shard, 0) - capacities.get(shard, 0) for shard in range(13)
    }
    surplus_by_site = [
        sum(surplus[shard] for shard in range(site, 13, 3)) for site in range(3)
    ]
    assert sum(size for *_, size in transfers) == sum(
        max(size, 0) for size in surplus.values()
    )
    cross_site_size = sum(
        size for source, target, size in transfers if source % 3 != target % 3
    )
    assert cross_site_size == sum(max(size, 0) for size in surplus_by_site)
    for source, target, size in transfers:
        surplus[source] -= size
        surplus[target] += size
    assert not any(surplus.values())


def test_min_cost_flow_reroutes_cheapest_path_to_reach_max_flow():
    network = FlowNetwork()
    costs = {"sa": 1, "sb": 5, "ab": 1, "at": 5, "bt": 1}
    arcs = {
        endpoints: network.add_arc(*endpoints, 1, cost)
        for endpoints, cost in costs.items()
    }
    network.send_all("s", "t")
    assert [endpoints for endpoints, arc in arcs.items() if network.flow(arc)] == [
        "sa",
        "sb",
        "at",
        "bt",
    ]


def test_plan_scales_to_many_shards():
    sizes = {shard: 1000 + shard * 37 % 900 for shard in range(20_000)}
    capacities = apportion(sum(sizes.values()), dict.fromkeys(range(25_000), 1))
    assert len(plan_transfers(sizes, capacities, lambda shard: shard % 50)) < 25_000


def test_plan_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="don't hold"):
        plan_transfers({0: 5}, {0: 2, 1: 2})
