"""Test graph operators on topologies that require many iterations: long chains and nested cycles."""

import random
from itertools import pairwise, product
from unittest.mock import Mock

from lotflow.operators import graphs
from lotflow.operators.graphs import (
    find_connected_components,
    find_roots,
    find_shortest_routes,
)
from lotflow.reports.network import find_circular_flows


def compute_transitive_closure(edges):
    nodes = {node for edge in edges for node in edge}
    pairs = set(edges) | {(node, node) for node in nodes}
    for via, tail, head in product(nodes, repeat=3):
        if (tail, via) in pairs and (via, head) in pairs:
            pairs.add((tail, head))
    return pairs


def test_shortest_routes_traverse_long_chain_and_break_ties_lexicographically(spark):
    chain = [f"N{i:02}" for i in range(21)]
    edges = [
        *pairwise(chain),
        ("N20", "Z"),
        ("N20", "Y"),
        ("Z", "END"),
        ("Y", "END"),
        ("Y", "Y"),
    ]
    routes = find_shortest_routes(
        spark.createDataFrame(edges, "from_branch string, to_branch string")
    ).collect()
    routes_by_endpoints = {row[:2]: row for row in routes}
    assert sorted(row[:2] for row in routes) == sorted(
        (tail, head) for tail, head in compute_transitive_closure(edges) if tail != head
    )
    assert routes_by_endpoints["N00", "END"][2:] == (22, [*chain, "Y", "END"])


def test_finds_connected_components_of_chained_cycles(spark):
    nodes = [f"N{i:02}" for i in range(26)]
    random.Random(4).shuffle(nodes)
    back_edges = [(nodes[start + 3], nodes[start]) for start in (0, 5, 9, 15)]
    edges = [*pairwise(nodes[:20]), *back_edges, *pairwise(nodes[20:])]
    directed_closure = compute_transitive_closure(edges)
    undirected_closure = compute_transitive_closure(
        edges + [edge[::-1] for edge in edges]
    )
    assert set(
        find_connected_components(
            spark.createDataFrame(edges, "tail string, head string")
        ).collect()
    ) == {
        (
            node,
            min(
                other
                for other in nodes
                if {(node, other), (other, node)} <= directed_closure
            ),
            min(other for other in nodes if (node, other) in undirected_closure),
        )
        for node in nodes
    }


def test_long_cycles_and_chains_converge_in_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    cycle, chain = ([f"{prefix}{i:03}" for i in range(300)] for prefix in "RC")
    edges = [
        *pairwise([*cycle, cycle[0]]),
        *pairwise(["A", *chain[::-1]]),
        *pairwise([*chain, "A"]),
    ]
    materialize_spy = Mock(wraps=graphs.materialize)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "tail string, head string")
    )
    assert sorted(
        row["count"]
        for row in components_df.groupBy("strong", "weak").count().collect()
    ) == [300, 301]
    assert materialize_spy.call_count < 40


def test_finds_roots_of_deep_tree(spark):
    links = [
        (0, None),
        *((node, node - 1) for node in range(1, 70)),
        (100, 5),
        (200, None),
    ]
    expected = {*((node, 0, node) for node in range(70)), (100, 0, 6), (200, 200, 0)}
    assert (
        set(
            find_roots(
                spark.createDataFrame(links, "node bigint, parent bigint")
            ).collect()
        )
        == expected
    )


def test_circular_flows_are_per_item_and_exclude_edges_between_cycles(spark):
    flows = [(1, *edge) for edge in ("AB", "BC", "CA", "CD", "DE", "ED")] + [
        (2, "D", "C")
    ]
    moves_df = spark.createDataFrame(
        flows, "sku_number bigint, source_branch string, destination_branch string"
    )
    circular_flows = find_circular_flows(
        moves_df.selectExpr("*", "'X' AS sku_source", "1D AS optimized_move_qty")
    ).collect()
    assert {
        row.source_branch + row.destination_branch: row[-2:] for row in circular_flows
    } == (
        dict.fromkeys(["AB", "BC", "CA"], ("A", 3))
        | dict.fromkeys(["DE", "ED"], ("D", 2))
    )
