"""Tests for graph algorithms against single-machine reference implementations."""

import random
from itertools import pairwise

import pytest

from tests.support import assert_same_rows, solve_page_rank
from tillhouse.operators import graph


def random_edges(num_vertices: int, num_edges: int, seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


GRAPHS = {
    "sparse": random_edges(60, 55, seed=1),
    "dense": random_edges(150, 700, seed=2),
    "shuffled chain": list(pairwise(random.Random(3).sample(range(200), 200))),
    "hub in a cycle": [(leaf, 0) for leaf in range(1, 200)] + [(0, 1)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, edges):
    components = {vertex: {vertex} for vertex in range(-1, 200)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = graph.connected_components(
        spark.range(-1, 200), spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert_same_rows(
        result_df.collect(),
        [(vertex, min(group), len(group)) for vertex, group in components.items()],
    )


def test_long_chain_forms_single_component(spark):
    length = 100_000
    edges_df = spark.range(length).selectExpr("id AS src", "id + 1 AS dst")
    result_df = graph.connected_components(spark.range(length + 1), edges_df)
    assert_same_rows(
        result_df.select("component", "size").distinct().collect(), [(0, length + 1)]
    )


@pytest.mark.parametrize(
    "name, strides_per_edge", [*((name, 8) for name in GRAPHS), ("dense", 1)]
)
def test_shortest_paths(spark, monkeypatch, name, strides_per_edge):
    monkeypatch.setattr(graph, "STRIDES_PER_EDGE", strides_per_edge)
    edges = GRAPHS[name]
    expected = []
    for start in {src for src, _ in edges}:
        visited, frontier, hops = {start}, {start: None}, 0
        while frontier:
            hops += 1
            frontier_edges = [
                (src, dst)
                for src, dst in edges
                if src in frontier and dst not in visited
            ]
            first_hops = [
                (dst, dst if src == start else frontier[src])
                for src, dst in frontier_edges
            ]
            frontier = dict(sorted(first_hops, reverse=True))
            visited |= frontier.keys()
            expected += [
                (start, dst, hops, first_hop) for dst, first_hop in frontier.items()
            ]
    assert_same_rows(
        graph.shortest_paths(
            spark.createDataFrame(edges, "src bigint, dst bigint")
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "name, few_strides", [*((name, 10**6) for name in GRAPHS), ("dense", 100_000)]
)
def test_page_rank(spark, monkeypatch, name, few_strides):
    monkeypatch.setattr(graph, "FEW_STRIDES", few_strides)
    edges = [(src, dst, 1.0 + (src * dst) % 7) for src, dst in set(GRAPHS[name])]
    ranks = graph.page_rank(
        spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    ).collect()
    assert {row.id: row.score for row in ranks} == pytest.approx(
        solve_page_rank(edges), rel=1e-4
    )
    for row in ranks:
        assert row.in_degree == sum(dst == row.id for _, dst, _ in edges)
        assert row.out_degree == sum(src == row.id for src, _, _ in edges)
