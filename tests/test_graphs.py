"""Tests that compare the graph algorithms with brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from houselights.graphs import numbering
from houselights.graphs.components import (
    connected_components,
    strongly_connected_components,
)
from houselights.graphs.links import sharded_links
from houselights.graphs.page_rank import page_rank
from houselights.graphs.queries import page_importance
from houselights.graphs.similarity import similar_streams
from houselights.graphs.walks import shortest_path_lengths, reach_probability
from houselights.sources.literals import literal_table
from houselights.sql_specs import get_spec_sql
from tests.support import rows, fetch_sql_rows


def make_edges_df(spark, edges):
    return literal_table(
        spark,
        [(*edge, 1)[:3] for edge in edges],
        "src string, dst string, weight bigint",
    )


def path(prefix, length):
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def make_cycle(prefix, length):
    return [*path(prefix, length - 1), (f"{prefix}{length - 1}", f"{prefix}0")]


def make_random_edges(n_nodes, n_edges):
    rng = random.Random(n_nodes)
    return [
        (f"r{rng.randrange(n_nodes)}", f"r{rng.randrange(n_nodes)}")
        for _ in range(n_edges)
    ]


def brute_force_strong_components(edges):
    """Return the strongly connected components with at least two nodes."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = defaultdict(set)
    for start in list(successors):
        frontier = {start}
        while frontier:
            reachable[start] |= frontier
            frontier = (
                set().union(*(successors[node] for node in frontier)) - reachable[start]
            )
    groups = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in list(reachable)
    }
    return {group for group in groups if len(group) > 1}


def collect_component_groups(components_df):
    groups = defaultdict(set)
    for node, component in rows(components_df):
        groups[component].add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport),
        )
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    edges = [
        *path("p", 300),
        *(("hub", f"s{n}") for n in range(200)),
        *make_random_edges(150, 90),
        ("alone", "alone"),
    ]
    expected = brute_force_strong_components(
        [*edges, *((dst, src) for src, dst in edges)]
    )
    assert (
        collect_component_groups(connected_components(make_edges_df(spark, edges)))
        == expected
    )


def test_strongly_connected_components_separates_cycles_joined_by_one_way_edges(spark):
    bridges = [("a0", "via"), ("via", "b0"), ("b1", "c0"), ("c0", "tail0")]
    edges = [
        *make_cycle("a", 60),
        *make_cycle("b", 2),
        *make_cycle("c", 5),
        *bridges,
        *path("tail", 6),
        *make_random_edges(40, 55),
    ]
    assert collect_component_groups(
        strongly_connected_components(make_edges_df(spark, edges))
    ) == brute_force_strong_components(edges)


def test_hub_edges_are_sharded_and_traversed_exactly_once(spark):
    edges = [*(("hub", f"s{n}") for n in range(100)), ("s0", "hub"), ("s1", "s2")]
    with sharded_links(make_edges_df(spark, edges), hub_degree=10) as graph:
        assert (
            graph.hubs == ["hub"]
            and graph.rows.select("shard").distinct().count() == graph.shards
        )
        outgoing_df = graph.leaving(
            literal_table(spark, [("hub",), ("s0",)], "node string")
        )
        assert rows(outgoing_df, "src", "dst") == sorted(edges[:-1])


def test_node_ids_are_rehashed_on_collision(spark, monkeypatch):
    monkeypatch.setattr(
        numbering, "_number", lambda name, seed: F.xxhash64(name) * F.lit(min(seed, 1))
    )
    graph = numbering.index_graph(
        make_edges_df(spark, [("a", "b"), ("a", "b"), ("b", "c")])
    )
    assert len({graph.find(name) for name in "abc"}) == 3
    assert rows(graph.links, "weight") == [(1,), (2,)]


def test_page_importance_matches_exact_solution_within_tolerance(spark, odd_dir):
    expected = exact_page_rank(fetch_sql_rows(odd_dir, get_spec_sql("page_moves")))
    assert dict(rows(page_importance(spark, odd_dir))) == pytest.approx(
        expected, rel=1e-3
    )


def test_page_rank_handles_spider_traps_dangling_nodes_and_periodic_cycles(spark):
    unweighted_edges = [
        *make_cycle("c", 3),
        ("in", "c0"),
        ("in", "trap"),
        ("trap", "trap"),
        *path("p", 3),
    ]
    edges = [*((src, dst, 1) for src, dst in unweighted_edges), ("p0", "in", 10**12)]
    assert dict(rows(page_rank(make_edges_df(spark, edges)))) == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )


def test_unknown_source_or_target_node_has_no_paths(spark):
    edges_df = make_edges_df(spark, [("a", "b")])
    assert rows(shortest_path_lengths(edges_df, "elsewhere")) == [
        ("a", None),
        ("b", None),
    ]
    assert rows(reach_probability(edges_df, "elsewhere", 2)) == [("a", 0.0), ("b", 0.0)]


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5])
def test_similar_streams_matches_brute_force(spark, min_jaccard):
    rng = random.Random(3)
    audiences = {
        f"s{n:03}": {
            "kiosk",
            *(f"v{n % 6}-{rng.randrange(25)}" for _ in range(rng.randrange(5, 45))),
        }
        for n in range(90)
    }
    audiences["everyone"] = set().union(*audiences.values())
    audiences |= {
        "twelve": {f"x{n}" for n in range(12)},
        "forty": {f"x{n}" for n in range(40)},
    }
    eligible_streams = sorted(
        (name, viewers) for name, viewers in audiences.items() if len(viewers) >= 10
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(eligible_streams, 2)
        if len(x & y) / len(x | y) >= min_jaccard
    ]
    views = [
        (name, viewer) for name, viewers in audiences.items() for viewer in viewers
    ] * 2
    assert len(expected) > 50
    assert (
        rows(
            similar_streams(
                literal_table(spark, views, "stream string, uuid string"), min_jaccard
            )
        )
        == expected
    )
