"""Tiled comparison tests. Nodes are 1-D points, and two nodes are linked if their distance is at most 1."""

import random

import numpy as np
import pytest

from quaystar.llm.tiles import compare_in_tiles, connect_in_tiles


def run(spark, find_links, points, block_load):
    """Run ``find_links`` on one group of (position, is_resident) points and return its rows and comparison count."""
    comparisons = spark.sparkContext.accumulator(0)

    def match_tile(tile, first_block_size):
        positions = np.asarray(tile["place"])
        second_block_start = first_block_size % len(tile)
        is_close = (
            np.abs(positions[:first_block_size, None] - positions[second_block_start:])
            <= 1
        )
        comparisons.add(is_close.size)
        a, b = np.nonzero(is_close if second_block_start else np.triu(is_close, 1))
        return a, b + second_block_start

    df = spark.createDataFrame(
        [(node, *point) for node, point in enumerate(points)],
        "node bigint, place double, resident boolean",
    ).coalesce(2)
    memberships = df.selectExpr("0L AS group", "node", "resident", "1 AS load")
    links = find_links(
        memberships,
        df.selectExpr("node", "place", "1L AS copies"),
        match_tile,
        block_load,
    ).collect()
    return links, comparisons.value


def component_labels(num_nodes, edges):
    labels = np.arange(num_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


@pytest.mark.parametrize("hub", [0.0, 500.0], ids=["hub_in_the_crowd", "lonely_hub"])
def test_connected_components_match_brute_force(spark, hub):
    rng = random.Random(3)
    cluster = [(rng.uniform(-0.3, 0.3), rng.random() < 0.7) for _ in range(40)]
    # In the first chain, a non-resident attaches to a resident linked to the hub. The second chain swaps those roles.
    chains = [
        (0.9, True),
        (1.8, False),
        (2.7, True),
        (-0.9, False),
        (-1.8, True),
        (-2.7, True),
    ]
    sparse_points = [(rng.uniform(10, 70), rng.random() < 0.5) for _ in range(60)]
    points = [(hub, True), *cluster, *chains, *sparse_points]
    expected = [
        (a, b)
        for a, (position_a, is_resident) in enumerate(points)
        for b, (position_b, _) in enumerate(points)
        if is_resident and abs(position_a - position_b) <= 1
    ]
    links, _ = run(spark, connect_in_tiles, points, block_load=8)
    assert component_labels(
        len(points), [(row.node, row.leader) for row in links]
    ) == component_labels(len(points), expected)


def test_dense_cluster_is_connected_in_linear_comparisons_and_has_exact_link_counts(
    spark,
):
    points = [(node / 2000, True) for node in range(2000)] + [(5.0, True), (9.0, False)]
    links, num_comparisons = run(spark, connect_in_tiles, points, block_load=200)
    assert component_labels(len(points), [(row.node, row.leader) for row in links]) == [
        0
    ] * 2000 + [2000, 2001]
    assert num_comparisons < 4 * len(points)
    links, _ = run(spark, compare_in_tiles, points, block_load=200)
    assert sum(row.links for row in links) == 2000 * 1999
