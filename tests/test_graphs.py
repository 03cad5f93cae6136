"""Tests for graph algorithms on long paths, cycles and high-degree nodes."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import Mock

from chainmill.operators import graphs
from tests.compare import assert_rows_equal
from tests.expected.networks import shortest_path_lengths
from tests.made_up import address

LINK_SCHEMA = "chain string, node binary, parent binary"
TEMPORAL_EDGE_SCHEMA = "chain string, source binary, target binary, at bigint"


def test_deep_forest_converges_in_logarithmic_iterations(spark, monkeypatch):
    randrange = random.Random(1).randrange
    parents = {0: None, 1000: None} | {node: node - 1 for node in range(1, 257)}
    parents |= {node: randrange(node) for node in range(257, 500)}
    paths = {}
    for node in sorted(parents):
        paths[node] = [*paths.get(parents[node], []), node]
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[:-1]
    )

    saved_spy = Mock(wraps=graphs.Saved)
    monkeypatch.setattr(graphs, "Saved", saved_spy)
    rows = [
        ("a", address(n), None if p is None else address(p)) for n, p in parents.items()
    ]
    assert_rows_equal(
        graphs.compute_forest_stats(spark.createDataFrame(rows, LINK_SCHEMA)),
        [
            ("a", address(n), address(path[0]), len(path) - 1, descendant_counts[n])
            for n, path in paths.items()
        ],
    )
    assert saved_spy.call_count <= 10


def test_connected_components_of_trees_and_cycles_with_tails(spark):
    rng = random.Random(2)
    parents = {node: node + 1 for node in range(70)}
    for start, cycle_len, tail_len in [
        (100, 2, 0),
        (200, 3, 40),
        (300, 16, 1),
        (400, 45, 20),
    ]:
        parents |= {start + i: start + (i + 1) % cycle_len for i in range(cycle_len)}
        parents |= {
            start + i: start + i - 1 for i in range(cycle_len, cycle_len + tail_len)
        }
    parents |= {node: rng.choice([*parents, 499]) for node in range(500, 700)}
    addresses = dict(enumerate(map(address, rng.sample(range(700), 700))))
    neighbours = defaultdict(set)
    for node, parent in parents.items():
        neighbours[addresses[node]].add(addresses[parent])
        neighbours[addresses[parent]].add(addresses[node])

    links = spark.createDataFrame(
        [("a", addresses[n], addresses[p]) for n, p in parents.items()], LINK_SCHEMA
    )
    components = defaultdict(list)
    for row in graphs.find_connected_components(links).collect():
        components[row.component].append(row.node)
    expected = {
        tuple(sorted(shortest_path_lengths(neighbours, node)))
        for node in list(neighbours)
    }
    assert {tuple(sorted(members)) for members in components.values()} == expected


def test_shortest_distances_are_computed_per_chain(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (4, 5), (1, 3), (5, 1), (8, 9)]
    rows = [("a", address(a), address(b)) for a, b in pairs] + [
        ("b", address(1), address(5))
    ]
    edges = spark.createDataFrame(rows, "chain string, source binary, target binary")
    sources = spark.createDataFrame([("a", address(1))], "chain string, node binary")
    hops = {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert_rows_equal(
        graphs.compute_shortest_distances(edges, sources),
        [("a", address(n), h) for n, h in hops.items()],
    )


def test_longer_path_with_earlier_arrival_reaches_more_nodes(spark):
    temporal_edges = [
        (0, 3, 50),
        (0, 1, 10),
        (1, 2, 11),
        (2, 3, 12),
        (3, 4, 20),
        (3, 5, 60),
        (3, 6, 12),
    ]
    rows = [("a", address(a), address(b), time) for a, b, time in temporal_edges]
    edges = spark.createDataFrame(
        rows, "chain string, source binary, target binary, at bigint"
    )
    arrivals = graphs.compute_earliest_arrivals(
        edges, edges.filter(edges.source == address(0))
    )
    expected = {1: (1, 10), 2: (2, 11), 3: (1, 12), 4: (4, 20), 5: (2, 60)}
    assert_rows_equal(
        arrivals.select("node", "hops", "arrival"),
        [(address(n), *v) for n, v in expected.items()],
    )


def arrivals_from_node_0(spark, temporal_edges):
    rows = [("a", address(a), address(b), time) for a, b, time in temporal_edges]
    edges = spark.createDataFrame(rows, TEMPORAL_EDGE_SCHEMA)
    arrivals = graphs.compute_earliest_arrivals(
        edges, edges.filter(edges.source == address(0))
    )
    return arrivals.select("node", "hops", "arrival")


def test_long_path_does_not_rebroadcast_visited_nodes(spark, monkeypatch, capsys):
    original_init = graphs.Saved.__init__

    def explain_and_save(self, df):
        df.collect()
        df.explain("formatted")
        original_init(self, df)

    monkeypatch.setattr(graphs.Saved, "__init__", explain_and_save)
    path, leaves = range(1, 6), range(100, 400)
    temporal_edges = [(node - 1, node, node) for node in path] + [
        (0, node, 1) for node in leaves
    ]
    assert_rows_equal(
        arrivals_from_node_0(spark, temporal_edges),
        [(address(n), n, n) for n in path] + [(address(n), 1, 1) for n in leaves],
    )
    broadcast_row_counts = re.findall(
        r"BroadcastQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, broadcast_row_counts)) <= len(temporal_edges)


def test_earlier_arrival_relaxes_edges_up_to_previous_arrival(spark):
    temporal_edges = [
        (0, 1, 10),
        (0, 2, 50),
        (1, 2, 20),
        (2, 3, 50),
        (2, 4, 51),
        (2, 5, 20),
    ]
    temporal_edges += [(0, 6, None), (0, 7, None), (1, 7, 30), (7, 8, 40)]
    expected = {1: (1, 10), 2: (1, 20), 3: (3, 50), 4: (2, 51)}
    expected |= {6: (1, None), 7: (1, 30), 8: (3, 40)}
    assert_rows_equal(
        arrivals_from_node_0(spark, temporal_edges),
        [(address(n), *v) for n, v in expected.items()],
    )


def test_splitting_high_degree_sources_preserves_pagerank(spark, monkeypatch):
    pairs = {(node % 3, (7 * node + 1) % 40) for node in range(60)} | {(5, 0), (8, 1)}
    rows = [("a", address(a), address(b)) for a, b in pairs if a != b]
    edges = spark.createDataFrame(rows, "chain string, source binary, target binary")
    expected = graphs.pagerank(edges, steps=3).collect()
    monkeypatch.setattr(graphs, "LINKS_PER_SLICE", 4)
    assert_rows_equal(graphs.pagerank(edges, steps=3), expected)
