"""Plan shard rebalancing as a minimum-cost flow problem.

The network has one node per shard and site rather than per row, so it is solved in one process.
"""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple


class Transfer(NamedTuple):
    """A transfer of `size` bytes from the `source` shard to the `target` shard."""

    source: int
    target: int
    size: int


class FlowNetwork:
    """A flow network. Each forward arc has an even index and is followed by its reverse arc."""

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[int]] = defaultdict(list)
        self._heads: list[Hashable] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> int:
        """Add an arc with a non-negative unit cost and return its index."""
        arc = len(self._heads)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._heads += [head, tail]
        self._room += [capacity, 0]
        self._costs += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        return self._room[arc + 1]

    def send_all(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow using successive shortest paths."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._leaving[node]
                    if distances.get(self._heads[arc])
                    == (cost + self._costs[arc], hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            while path := self._open_path(admissible_arcs, source, sink):
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum `(cost, hops)` to each reachable node in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for arc in self._leaving[node]:
                candidate = cost + self._costs[arc], hops + 1
                if self._room[arc] and candidate < distances.get(
                    self._heads[arc], (math.inf, 0)
                ):
                    distances[self._heads[arc]] = candidate
                    queue.append(self._heads[arc])
        return distances

    def _open_path(
        self,
        admissible_arcs: dict[Hashable, list[int]],
        source: Hashable,
        sink: Hashable,
    ) -> list[int]:
        """Find an augmenting path, pruning saturated arcs and dead ends from `admissible_arcs`."""
        stack = [source]
        while stack and stack[-1] != sink:
            arcs = admissible_arcs[stack[-1]]
            if not arcs:
                stack.pop()
            elif self._room[arcs[-1]] and (
                (head := self._heads[arcs[-1]]) == sink or admissible_arcs[head]
            ):
                stack.append(head)
            else:
                arcs.pop()
        return [admissible_arcs[node][-1] for node in stack[:-1]]


def apportion(total: int, weights: Mapping[int, float]) -> dict[int, int]:
    """Return integer capacities proportional to `weights` that sum to exactly `total`."""
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("some shard needs a weight above 0, and none may be below")
    prefix_sums = list(accumulate(map(Fraction, weights.values()), initial=0))
    offsets = (total * prefix_sum // prefix_sums[-1] for prefix_sum in prefix_sums)
    return {
        shard: end - start
        for shard, (start, end) in zip(weights, pairwise(offsets), strict=True)
    }


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    site_of: Callable[[int], Hashable] = lambda shard: None,
) -> list[Transfer]:
    """Plan transfers that bring every shard within its capacity while moving the fewest bytes.

    Ties are broken by minimising the bytes moved between sites, such as racks or regions.
    Shards missing from `capacities` are drained.
    """
    total = sum(sizes.values())
    if total > sum(capacities.values()):
        raise ValueError(f"the capacities don't hold all {total} bytes")
    network = FlowNetwork()
    outbound_arcs = defaultdict(dict)
    inbound_arcs = defaultdict(dict)
    for shard in sorted({*sizes, *capacities}):
        site = "site", site_of(shard)
        network.add_arc("source", shard, sizes.get(shard, 0))
        network.add_arc(shard, "sink", capacities.get(shard, 0))
        outbound_arcs[site][shard] = network.add_arc(shard, site, total, cost=1)
        inbound_arcs[site][shard] = network.add_arc(site, shard, total)
    for site in outbound_arcs:
        network.add_arc(site, "backbone", total, cost=1)
        network.add_arc("backbone", site, total)
    network.send_all("source", "sink")

    def get_nonzero_flows(arcs: dict[int, int]) -> list[list[int]]:
        return [
            [shard, network.flow(arc)]
            for shard, arc in arcs.items()
            if network.flow(arc)
        ]

    transfers = []
    cross_site_outflows = []
    cross_site_inflows = []
    for site in outbound_arcs:
        outflows = get_nonzero_flows(outbound_arcs[site])
        inflows = get_nonzero_flows(inbound_arcs[site])
        transfers += _match_transfers(outflows, inflows)
        cross_site_outflows += outflows
        cross_site_inflows += inflows
    return sorted(
        [*transfers, *_match_transfers(cross_site_outflows, cross_site_inflows)]
    )


def _match_transfers(
    outflows: list[list[int]], inflows: list[list[int]]
) -> Iterator[Transfer]:
    """Yield transfers, consuming both lists of `[shard, bytes]` in place until either is empty."""
    while outflows and inflows:
        size = min(outflows[-1][1], inflows[-1][1])
        yield Transfer(outflows[-1][0], inflows[-1][0], size)
        for flows in (outflows, inflows):
            flows[-1][1] -= size
            if not flows[-1][1]:
                flows.pop()
