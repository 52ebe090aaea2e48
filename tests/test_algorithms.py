"""Test the distributed algorithms against pure-Python references on multi-partition inputs."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id, upper

from stockwright.algorithms.allocation import allocate
from stockwright.algorithms.graphs import (
    find_roots,
    find_shortest_paths,
    with_connected_components,
)
from stockwright.algorithms.lookups import compute_per_key
from stockwright.algorithms.medians import compute_exact_medians
from stockwright.algorithms.ordering import SLICE, GroupOrder, number_rows
from stockwright.algorithms.prefilter import build_membership_filter
from stockwright.algorithms.similarity import (
    build_connectivity_edges,
    similarity_join,
    similarity_self_join,
)
from stockwright.algorithms.tiles import tiled_join, tiled_self_join
from stockwright.demand.baskets import find_co_requested_pairs
from stockwright.sourcing.consolidation import consolidate_suppliers
from tests.tables import make_df, values

SKEWED_KEYS = ["hot"] * 12 + [None, None, *"abcxyz"]


@pytest.fixture
def rng():
    return random.Random(7)


def test_running_aggregates_span_slices(spread, rng):
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, rng.randint(-9, 99)]))
        for n in range(300)
    ]
    order = GroupOrder(["key"], ["n"])
    amount = col("amount")
    sliced_df = order.sliced(make_df(spread, "key n amount", rows))
    result_df = order.total_before(sliced_df, total=amount)
    result_df = order.min_after(order.max_before(result_df, high=amount), low=amount)
    expected = []
    for key, n, _ in rows:
        preceding = [a for k, m, a in rows if k == key and m < n and a is not None]
        following = [a for k, m, a in rows if k == key and m > n and a is not None]
        expected.append(
            (
                n,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert len(set(values(sliced_df.filter("key = 'hot'"), SLICE))) >= 3
    assert values(result_df, "n", "total", "high", "low") == expected


def test_rows_are_numbered_in_order(spread, rng):
    sort_keys = rng.sample(range(-(10**15), 10**15), 500)
    numbered_df = number_rows(
        make_df(spread, "place", zip(sort_keys)), ["place"], "number"
    )
    assert values(numbered_df, "number", "place") == list(
        enumerate(sorted(sort_keys), start=1)
    )


def test_salting_distributes_hot_key_and_preserves_rows(spread):
    keys = ["hot"] * 600 + ["warm"] * 30 + ["cold"]
    df = make_df(spread, "row_seq key", enumerate(keys))
    joined_df = compute_per_key(
        df, "key", lambda keys_df: keys_df.withColumn("loud", upper("key"))
    )
    assert values(joined_df) == [(n, key, key.upper()) for n, key in enumerate(keys)]
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 300


@pytest.mark.parametrize(
    ("known", "max_bitmaps", "share"), [(0, 8, 0), (5000, 8, 0.05), (30_000, 1, 0.7)]
)
def test_membership_filter_has_no_false_negatives_and_bounded_false_positives(
    spread, known, max_bitmaps, share
):
    df = spread.range(50_000).selectExpr(
        "id", "string(nullif(id, 0)) AS a", "id % 3 AS b"
    )
    is_known = col("id") < known
    passes_filter = build_membership_filter(
        df.filter(is_known).select("a", "b"), max_bitmaps
    )
    counts = Counter(
        values(df.select(is_known.alias("known"), passes_filter.alias("passes")))
    )
    assert counts[True, True] == known
    assert counts[False, False] >= (1 - share) * (50_000 - known)


def test_tiled_join_matches_inner_join(spread, rng):
    left, right = [[(rng.choice(SKEWED_KEYS), n) for n in range(60)] for _ in range(2)]
    joined_df = tiled_join(
        make_df(spread, "key a", left), make_df(spread, "key b", right), "key", 4
    )
    assert values(joined_df, "a", "b") == [
        (a, b) for k, a in left for j, b in right if k and k == j
    ]


def test_tiled_self_join_emits_each_pair_once_and_balances_hot_key(spread):
    members_df = spread.range(330).selectExpr("if(id < 300, 0, id div 3) AS key", "id")
    pairs_df = tiled_self_join(members_df, "key", "id", 16).withColumn(
        "task", spark_partition_id()
    )
    actual = values(pairs_df, "low", "high", "task")
    groups = [range(300), *[range(start, start + 3) for start in range(300, 330, 3)]]
    assert [row[:2] for row in actual] == [
        pair for group in groups for pair in itertools.combinations(group, 2)
    ]
    assert max(Counter(task for *_, task in actual).values()) < 0.3 * len(actual)


def test_exact_medians(spread, rng):
    rows = [(rng.choice(SKEWED_KEYS), float(rng.randint(1, 40))) for _ in range(301)]
    groups = {key: [value for k, value in rows if k == key] for key, _ in rows}
    medians_df = compute_exact_medians(
        make_df(spread, "key value", rows), ["key"], "value"
    )
    assert set(values(medians_df)) == {
        (k, len(g), statistics.median(g)) for k, g in groups.items()
    }


def test_allocation_is_fifo_without_floating_point_residue(spread, rng):
    demands, supplies = [
        [(rng.choice(SKEWED_KEYS), n, rng.randint(1, 6)) for n in range(size)]
        for size in (200, 170)
    ]
    remaining = {position: tenths for _, position, tenths in supplies}
    expected = set()
    for key, demand, shortfall in demands:
        for supply in [position for k, position, _ in supplies if k == key]:
            if allocated := min(shortfall, remaining[supply]):
                expected.add((key, demand, supply, allocated / 10))
                shortfall, remaining[supply] = (
                    shortfall - allocated,
                    remaining[supply] - allocated,
                )
        if shortfall:
            expected.add((key, demand, None, shortfall / 10))
    input_dfs = [
        make_df(
            spread,
            "key place quantity",
            [(key, n, tenths / 10) for key, n, tenths in rows],
        )
        for rows in (demands, supplies)
    ]
    actual = values(allocate(*input_dfs, ["key"]))
    assert len(actual) == len(expected) and set(actual) == expected


def test_allocation_preserves_precision_after_large_demand(spark):
    demands_df = make_df(
        spark, "key place quantity", [("M", 1, 1e15), ("M", 2, 0.1), ("M", 3, 1e-7)]
    )
    supplies_df = make_df(spark, "key place quantity", [("M", 1, 1e15), ("M", 2, 0.1)])
    actual = values(allocate(demands_df, supplies_df, ["key"]).drop("key"))
    assert actual == [(1, 1, 1e15), (2, 2, 0.1), (3, None, 1e-7)]


def test_connected_components_of_chain_star_and_cycle(spread):
    edges = [(n, n + 1) for n in range(400)] + [(999, n) for n in range(500, 800)]
    edges += [(900, 901), (901, 902), (902, 900), (901, 900), (950, 950)]
    expected = [set(range(401)), {999, *range(500, 800)}, {900, 901, 902}, {950}, {960}]
    nodes_df = make_df(spread, "node", zip(set.union(*expected)))
    actual = defaultdict(set)
    for node, component in values(
        with_connected_components(nodes_df, "node", make_df(spread, "x y", edges))
    ):
        actual[component].add(node)
    assert sorted(actual.values(), key=min) == expected


def test_find_roots_handles_chains_and_cycles(spread, rng):
    parents = {n: rng.randrange(110) for n in range(100)}
    parents |= {n: n + 1 for n in range(200, 300)} | {300: 263, 400: 400, 401: 400}

    def expected_root(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return min(path[path.index(node) :]) if node in path else node

    roots_df = find_roots(make_df(spread, "node parent", parents.items()))
    assert dict(values(roots_df)) == {node: expected_root(node) for node in parents}


def test_shortest_paths_match_breadth_first_search(spread, rng):
    edges = {(n, n + 1): 2.0 for n in range(20)}
    for _ in range(40):
        edges[rng.randrange(15, 30), rng.randrange(15, 30)] = rng.choice([0.5, 3.0])
    expected = []
    for source in range(30):
        visited, frontier, hops = {source}, {source: 1.0}, 0
        while frontier:
            next_frontier = defaultdict(lambda: math.inf)
            for (start, end), factor in edges.items():
                if start in frontier and end not in visited:
                    next_frontier[end] = min(
                        next_frontier[end], frontier[start] * factor
                    )
            visited, frontier, hops = (
                visited | set(next_frontier),
                next_frontier,
                hops + 1,
            )
            expected += [
                (source, end, hops, factor) for end, factor in next_frontier.items()
            ]
    edges_df = make_df(
        spread, "source target factor", [(*edge, f) for edge, f in edges.items()]
    )
    assert values(find_shortest_paths(edges_df)) == sorted(expected)


def generate_word_sets(rng, count):
    """Generate sets of 1 to 24 words from a small vocabulary so that many pairs are similar."""
    sizes = [rng.randint(1, 24) for _ in range(count)]
    return {
        " ".join(sorted(f"w{n}" for n in rng.sample(range(size + 3), size)))
        for size in sizes
    }


def expected_similar_pairs(pairs, threshold):
    tokenized_pairs = [(a, b, set(a.split()), set(b.split())) for a, b in pairs]
    scored_pairs = [
        (a, b, Fraction(len(x & y), len(x | y))) for a, b, x, y in tokenized_pairs
    ]
    return sorted(
        (a, b, float(jaccard)) for a, b, jaccard in scored_pairs if jaccard >= threshold
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)], ids=str)
def test_similarity_self_join_matches_brute_force(spread, rng, threshold):
    word_sets = generate_word_sets(rng, 300)
    actual = values(
        similarity_self_join(make_df(spread, "wording", zip(word_sets)), threshold)
    )
    expected = expected_similar_pairs(
        itertools.combinations(sorted(word_sets), 2), threshold
    )
    assert len(expected) > 100
    assert sorted((*sorted(pair), jaccard) for *pair, jaccard in actual) == expected


def test_similarity_join_matches_brute_force(spread, rng):
    left = generate_word_sets(rng, 150)
    right = generate_word_sets(rng, 200)
    pairs_df = similarity_join(
        *[make_df(spread, "wording", zip(word_sets)) for word_sets in (left, right)]
    )
    assert values(pairs_df) == expected_similar_pairs(
        itertools.product(left, right), Fraction(4, 5)
    )


def expected_components(edges):
    components = {}
    for a, b, *_ in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_connectivity_edges_preserve_components_without_enumerating_pairs(spread, rng):
    # Variants of the first template connect directly, the second only via its base text, the third not at all.
    templates = [
        "a b c d e f g h i #{0}",
        "j k l m n o p q #{0}x #{0}y",
        "r s t u v w x y #{0}p #{0}q",
    ]
    word_sets = {
        " ".join(sorted(text.format(n).split()))
        for text in templates
        for n in range(100)
    }
    word_sets |= {"j k l m n o p q"} | generate_word_sets(rng, 60)
    edges = values(build_connectivity_edges(make_df(spread, "wording", zip(word_sets))))
    pairs = expected_similar_pairs(itertools.combinations(word_sets, 2), Fraction(4, 5))
    assert expected_components(edges) == expected_components(pairs)
    assert len(edges) < len(pairs) / 10


def test_two_large_baskets_are_not_expanded_into_pairs(spark):
    columns = ["string(id % 2) AS req_number", "string(id div 2) AS material"]
    large_df = spark.range(100_000).selectExpr(*columns)
    small_df = make_df(
        spark, "req_number material", [("x", "1"), ("x", "2"), ("y", "3")]
    )
    assert values(find_co_requested_pairs(large_df.union(small_df))) == [
        ("1", "2", 3, 3, 3, 3 * 4 / 9)
    ]


def test_consolidation_selects_no_redundant_suppliers(spread, rng):
    offers = {(f"chain{n}", f"V{n + offset}") for n in range(200) for offset in (0, 1)}
    offers |= {
        (f"dense{n}", f"W{v}") for n in range(80) for v in rng.sample(range(25), 4)
    }
    approved = {vendor for _, vendor in offers} - {"W0"}
    actual = values(
        consolidate_suppliers(
            make_df(
                spread, "material vendor_number", [*offers, *offers, ("lone", None)]
            ),
            make_df(spread, "vendor_number", zip([*approved, None])),
        )
    )
    vendors_by_material = {
        m: {v for n, v in offers if n == m and v in approved} for m, _ in offers
    }
    material_counts = {
        vendor: sum(vendor in s for s in vendors_by_material.values())
        for vendor in approved
    }
    selected = {vendor for _, _, vendor in actual}
    assert actual == sorted(
        (
            material,
            len(candidates),
            min(candidates & selected, key=lambda v: (-material_counts[v], v)),
        )
        for material, candidates in vendors_by_material.items()
    )
    assert all(
        any(
            candidates & selected == {vendor}
            for candidates in vendors_by_material.values()
        )
        for vendor in selected
    )
