from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from tests.rows import make_dataframe, format_rows
from tieout.scale import graphs
from tieout.scale.graphs import find_ancestors, connected_components, earliest_arrivals


def collect_components(spark, edges):
    nodes_by_component = defaultdict(list)
    graph = make_dataframe(spark, "a string, b string", edges)
    for node, component in connected_components(graph).collect():
        nodes_by_component[component].append(node)
    return sorted(map(sorted, nodes_by_component.values()))


@pytest.fixture(scope="module")
def shapes():
    """Return edges (with duplicates) and expected components for a long chain, a star and pairs."""
    chain = [f"chain {i}" for i in Random(1).sample(range(200), 200)]
    star = [f"star\0{i}" for i in range(60)]
    pairs = [[f"left {i}", f"right {i}"] for i in range(10)]
    edges = [*pairwise(chain), *((node, "") for node in star), *map(tuple, pairs)]
    reversed_edges = [(b, a) for a, b in edges[::7]]
    return [*edges, *reversed_edges, ("loop", "loop")], sorted(
        map(sorted, [chain, ["", *star], *pairs])
    )


def test_connected_components_in_single_task(spark, shapes):
    edges, expected = shapes
    assert collect_components(spark, edges) == expected


def test_connected_components_across_multiple_tasks(spark, shapes, as_if_large):
    edges, expected = shapes
    assert collect_components(spark, edges) == expected


def test_earliest_arrivals_respect_time_order_and_improve_via_longer_paths(spark):
    edge_spec = (
        "s a 1, s a 9, s b 2, b c 2, c a 3, a d 5, d s 6, d too_early 4, unreached a 1"
    )
    edges = [
        (a, b, date(2026, 1, int(day)))
        for a, b, day in map(str.split, edge_spec.split(","))
    ]
    arrivals = earliest_arrivals(
        make_dataframe(spark, "node string, day date", [("s", date(2026, 1, 2))]),
        make_dataframe(spark, "node string, target string, day date", edges),
    )
    arrival_days = {node: day.day for node, day in arrivals.collect()}
    assert arrival_days == {"s": 2, "b": 2, "c": 2, "a": 3, "d": 5}


def test_earliest_arrivals_traverse_entire_long_chain(spark):
    day_by_node = {str(i): date(2026, 1, 1) + timedelta(i // 500) for i in range(3000)}
    edges = [(a, b, day_by_node[b]) for a, b in pairwise(day_by_node)]
    arrivals = earliest_arrivals(
        make_dataframe(spark, "node string, day date", [("0", day_by_node["0"])]),
        make_dataframe(spark, "node string, target string, day date", edges),
    )
    assert dict(arrivals.collect()) == day_by_node


def test_same_day_chain_across_partitions_converges_in_logarithmic_iterations(spark):
    day = date(2026, 1, 1)
    nodes = list(map(str, Random(0).sample(range(4000), 4000)))
    edges = [(a, b, day) for a, b in pairwise(nodes)] + [
        ("unreached", b, day) for b in nodes[::3]
    ]
    with patch.object(graphs, "_advance", wraps=graphs._advance) as advance_spy:
        arrivals = earliest_arrivals(
            make_dataframe(spark, "node string, day date", [(nodes[0], day)]),
            make_dataframe(
                spark, "node string, target string, day date", edges
            ).repartition(16),
        )
    assert arrivals.count() == 4000 and advance_spy.call_count <= 15


def test_earliest_arrivals_match_edge_relaxation_on_random_graph(spark):
    rng = Random(2)
    days = [date(2026, 1, day) for day in range(1, 5)]
    edges = [
        (*map(str, rng.choices(range(150), k=2)), rng.choice(days)) for _ in range(400)
    ]
    expected = {str(node): rng.choice(days[:2]) for node in range(3)}
    arrivals = earliest_arrivals(
        make_dataframe(spark, "node string, day date", list(expected.items())),
        make_dataframe(spark, "node string, target string, day date", edges),
    )
    for node, target, day in edges * 150:
        if expected.get(node, date.max) <= day < expected.get(target, date.max):
            expected[target] = day
    assert dict(arrivals.collect()) == expected and 20 < len(expected) < 150


def test_find_ancestors_traverses_cycle_once_and_stops_at_unknown_parent(spark):
    parents = [("a", "b"), ("b", "c"), ("c", "b"), ("x", "gone"), ("y", None)]
    ancestors = find_ancestors(
        make_dataframe(spark, "node string, parent string", parents)
    )
    assert format_rows(ancestors) == [
        "a a",
        "a b",
        "a c",
        "b b",
        "b c",
        "c b",
        "c c",
        "x x",
        "y y",
    ]
