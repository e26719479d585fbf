"""Tests comparing the graph jobs and operators with brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaystar.operators import graph
from quaystar.operators.similarity import find_similar_names
from quaystar.plans.network.routes import fastest_route_home, port_importance
from quaystar.plans.network.vessels import crew_pools, vessel_identity_clusters
from tests.compare import assert_same_rows, sorted_rows_of, sql_rows
from tests.datasets import read_columns


def components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            small, large = sorted((component_by_node[a], component_by_node[b]), key=len)
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def reference_shortest_paths(targets, edges) -> dict:
    dist = dict.fromkeys(targets, 0)
    while updates := [
        (a, dist[b] + w)
        for a, b, w in edges
        if b in dist and dist[b] + w < dist.get(a, math.inf)
    ]:
        dist.update(sorted(updates, reverse=True))
    return dist


def reference_pagerank(edges) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    num_nodes = max(len(nodes), 1)
    for a, b, weight in edges:
        weights[nodes.index(b), nodes.index(a)] = weight
    out_weights = weights.sum(axis=0)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / num_nodes),
    )
    return list(
        zip(
            nodes,
            map(int, out_weights),
            map(int, weights.sum(axis=1)),
            scores.tolist(),
            strict=True,
        )
    )


def one_edit_apart(a: str, b: str) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
        min(len(a), len(b)),
    )
    return (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def legs(data_dir, weight_col: str) -> list[tuple]:
    routes = sql_rows("route_traffic", data_dir, "id_origem", "id_destino", weight_col)
    return [(a, b, weight) for a, b, weight in routes if a != b and weight is not None]


def test_crew_pools(spark, any_data):
    keys = read_columns(
        any_data, "f_viagem", "d_barco_idbarco", "d_condutor_idcondutor"
    )
    edges = [(vessel, f"skipper {skipper}") for vessel, skipper in keys]
    voyage_counts = Counter(vessel for vessel, _ in edges)
    expected = []
    for pool in components({node for edge in edges for node in edge}, edges):
        vessels = pool & voyage_counts.keys()
        pool_stats = (
            min(vessels),
            len(vessels),
            len(pool - vessels),
            sum(voyage_counts[vessel] for vessel in vessels),
        )
        expected += [(vessel, *pool_stats) for vessel in vessels]
    assert_same_rows(sorted_rows_of(crew_pools(spark, any_data)), expected)


def test_fastest_route_home(spark, any_data):
    ports = dict(read_columns(any_data, "localizacao", "idlocalizacao", "cidade"))
    home_ports = [
        port for port, city in ports.items() if city and city.lower() == "figfoz"
    ]
    edges = legs(any_data, "mean_hours")
    hours = reference_shortest_paths(home_ports, edges)
    hops = reference_shortest_paths(home_ports, [(a, b, 1) for a, b, _ in edges])
    expected = [
        (port, hours.get(port) and float(hours[port]), hops.get(port)) for port in ports
    ]
    assert_same_rows(sorted_rows_of(fastest_route_home(spark, any_data)), expected)


def test_port_importance(spark, any_data):
    assert_same_rows(
        sorted_rows_of(port_importance(spark, any_data)),
        reference_pagerank(legs(any_data, "voyages")),
    )


def test_connected_components_with_long_chains_and_hub_across_blocks(spark, spread_out):
    edges = [(n, n + 1) for n in range(-700, 700) if n % 500] + [
        (2000, 2000 + n) for n in range(1, 700)
    ]
    nodes_df = spark.range(-800, 2800)
    labelled_df = graph.connected_components(
        nodes_df, "id", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    actual = [
        set(members)
        for _, members in labelled_df.groupBy("component")
        .agg(F.collect_list("id"))
        .collect()
    ]
    assert sorted(actual, key=min) == sorted(
        components(range(-800, 2800), edges), key=min
    )


def test_similar_names_are_exactly_those_within_edit_distance_one(spark):
    words = ["a", "b", "ab", "ba", "aa", "abc", "acb", "bc", "abcd", "a🚢c", "🚢"]
    names_df = spark.createDataFrame([(word,) for word in words], "name string")
    expected_df = names_df.withColumn("other", F.explode(F.lit(words))).where(
        "levenshtein(name, other) <= 1"
    )
    assert sorted_rows_of(
        find_similar_names(names_df, names_df.toDF("other"))
    ) == sorted_rows_of(expected_df)


@pytest.fixture
def tangle() -> list[tuple]:
    """Return weighted edges for a cycle whose nodes all link to a sink, plus a source node linking into the cycle."""
    return (
        [(n, (n + 1) % 6, 1 + n % 2) for n in range(6)]
        + [(n, 9, 40 + 3 * n) for n in range(6)]
        + [(7, 3, 2)]
    )


def test_shortest_distances_follow_paths_of_any_length(spark, tangle):
    edges_df = spark.createDataFrame(
        tangle, "source bigint, target bigint, weight bigint"
    )
    distances_df = graph.shortest_distances(
        spark.range(10).toDF("node"), F.col("node") == 9, edges_df
    )
    expected = reference_shortest_paths([9], tangle)
    assert sorted_rows_of(distances_df) == [
        (node, expected.get(node)) for node in range(10)
    ]


def test_page_rank_with_dangling_node(spark, tangle):
    edges_df = spark.createDataFrame(
        tangle, "source bigint, target bigint, weight bigint"
    )
    assert_same_rows(
        sorted_rows_of(graph.page_rank(edges_df)), reference_pagerank(tangle)
    )
