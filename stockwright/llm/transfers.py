"""Plan byte transfers from old shards to new shards as a minimum-cost flow problem.

The network has only a few arcs per shard, so it is small enough to solve on the driver.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

Giver = TypeVar("Giver")
Taker = TypeVar("Taker")

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"
_STAY_COST, _ZONE_COST, _BACKBONE_COST = 0, 1, 2


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from shard ``old`` to ``new``. No data moves if they are equal."""

    old: int
    new: int
    size: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: _Arc | None = None

    @property
    def flow(self) -> int:
        return self.back.room


class _FlowNetwork:
    """A min-cost max-flow solver that uses successive shortest paths."""

    def __init__(self) -> None:
        self._leaving: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, arc)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc.back)
        return arc

    def _cheapest_arcs(self) -> dict[Hashable, list[_Arc]]:
        """Return shortest-path arcs per reachable node. Hop count breaks ties to prevent cycles."""
        dist, queue = {_SOURCE: (0, 0)}, deque([_SOURCE])

        def dist_via(node: Hashable, arc: _Arc) -> tuple[int, int]:
            return dist[node][0] + arc.cost, dist[node][1] + 1

        while queue:
            node = queue.popleft()
            for arc in self._leaving[node]:
                if arc.room and dist_via(node, arc) < dist.get(arc.head, (math.inf, 0)):
                    dist[arc.head] = dist_via(node, arc)
                    queue.append(arc.head)
        return {
            node: [
                arc
                for arc in self._leaving[node]
                if dist_via(node, arc) == dist.get(arc.head)
            ]
            for node in dist
        }

    def _push(
        self, arcs: dict[Hashable, list[_Arc]], node: Hashable, limit: float
    ) -> int:
        """Push up to ``limit`` flow along one augmenting path, pruning dead-end arcs."""
        if node == _SINK:
            return limit
        while arcs[node]:
            arc = arcs[node][-1]
            if arc.room and (
                pushed := self._push(arcs, arc.head, min(limit, arc.room))
            ):
                arc.room -= pushed
                arc.back.room += pushed
                return pushed
            arcs[node].pop()
        return 0

    def fill(self) -> None:
        """Compute the minimum-cost maximum flow from source to sink."""
        while _SINK in (arcs := self._cheapest_arcs()):
            while self._push(arcs, _SOURCE, math.inf):
                pass


def allocate_in_order(
    sources: Iterable[tuple[Giver, int]], targets: Iterable[tuple[Taker, int]]
) -> Iterator[tuple[Giver, Taker, int]]:
    """Allocate source amounts to targets, consuming both in order. The totals must be equal."""
    targets, target, capacity = iter(targets), None, 0
    for source, remaining in sources:
        while remaining:
            while not capacity:
                target, capacity = next(targets)
            amount = min(remaining, capacity)
            yield source, target, amount
            remaining = remaining - amount
            capacity = capacity - amount


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers from old shards (``sizes``) to new ones (``capacities``), minimizing bytes moved.

    New shards are numbered from 0, and bytes assigned to the same shard number stay in place. Ties
    are broken by minimizing traffic across ``zones``.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards cannot hold all bytes")
    network, zones = _FlowNetwork(), zones or {}
    inbound = defaultdict(list)
    outbound = defaultdict(list)

    def route_costs(shard: int) -> dict[Hashable, int]:
        zone = ("zone", zones.get(shard))
        return {
            ("stay", shard): _STAY_COST,
            zone: _ZONE_COST,
            _BACKBONE: _BACKBONE_COST,
        }

    for shard, size in sorted(sizes.items()):
        network.connect(_SOURCE, ("old", shard), size)
        for route, cost in route_costs(shard).items():
            inbound[route].append(
                (shard, network.connect(("old", shard), route, size, cost))
            )
    for shard, capacity in enumerate(capacities):
        network.connect(("new", shard), _SINK, capacity)
        for route in route_costs(shard):
            outbound[route].append(
                (shard, network.connect(route, ("new", shard), capacity))
            )
    network.fill()

    transfer_sizes: Counter[tuple[int, int]] = Counter()
    for route in inbound:
        flows = [
            [(shard, arc.flow) for shard, arc in arcs[route]]
            for arcs in (inbound, outbound)
        ]
        for old, new, size in allocate_in_order(*flows):
            transfer_sizes[old, new] += size
    return [
        Transfer(old, new, size) for (old, new), size in sorted(transfer_sizes.items())
    ]
