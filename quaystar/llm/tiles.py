"""Pairwise comparison within groups in tasks of bounded size, and connected components over the resulting links.

Each group is split into blocks and each pair of blocks forms a tile, so even a skewed group with a third of all rows is
compared exhaustively across many tasks. A tile does not emit its linked pairs. It emits each member's link count and
one member that it is connected to, which is enough to compute the connected components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.llm.frames import write_intermediate
from quaystar.operators.graph import connected_components
from quaystar.operators.relational import aggregate, join_lookup, project

# Takes a tile and the row count of its first block, and returns the row indices of all linked pairs, each pair once.
# A pair has one row from each block or, in a single-block tile, two different rows from that block.
TileMatcher = Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]]


def deduplicate_by_digest(df: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per non-null ``digest``, with its lowest ``id``, number of ``copies`` and any ``aggregations``."""
    return aggregate(
        df.where("digest IS NOT NULL"),
        "digest",
        id=F.min("id"),
        copies=F.count("*"),
        **aggregations,
    )


def assign_node_ids(deduplicated: DataFrame) -> DataFrame:
    """Assign each row an arbitrary ``node`` ID. The IDs are materialized so that task retries cannot change them."""
    return write_intermediate(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    ).rows


def compare_in_tiles(
    seats: DataFrame,
    members: DataFrame,
    match: TileMatcher,
    block_load: int,
    joined: str = "false",
) -> DataFrame:
    """Compare the nodes of each group pairwise, one tile at a time.

    Returns rows of ``group``, ``node``, ``links`` (its link count in one tile) and ``leader`` (a node connected to it).

    ``seats`` assigns a ``node`` and its ``load`` to a ``group``. Nodes flagged ``resident`` are compared with the whole
    group, and non-residents only with residents. ``members`` has one row per ``node``, with ``copies`` (the weight of a
    link to it) and any columns that ``match`` needs. ``block_load`` is the target load per block. A pair is skipped if
    both of its ``seats`` rows satisfy the SQL predicate ``joined``.
    """
    assignments = _assign_blocks(seats.withColumn("joined", F.expr(joined)), block_load)
    replicated = assignments.join(members, "node").withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    )
    tiles = project(
        replicated,
        "group",
        *members.columns,
        low="least(block, partner)",
        high="greatest(block, partner)",
        second="block > partner",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        first_block_size = len(tile)
        if tile["low"][0] != tile["high"][0]:
            first_block_size -= pc.sum(tile["second"]).as_py()
            if first_block_size in (0, len(tile)):
                return _summarise_links(tile, np.zeros(0, int), np.zeros(0, int))
            tile = tile.sort_by("second")
        return _summarise_links(tile, *match(tile, first_block_size))

    output_schema = "group bigint, node bigint, links bigint, leader bigint"
    return tiles.groupBy("group", "low", "high").applyInArrow(
        compare_tile, output_schema
    )


def connect_in_tiles(
    seats: DataFrame, members: DataFrame, match: TileMatcher, block_load: int
) -> DataFrame:
    """Find enough links to give the same components as :func:`compare_in_tiles`. Link counts may be incomplete.

    A multi-block group is first compared with one of its residents, the hub. Nodes that link to the hub are already
    connected and need not be compared with each other, so a large cluster of near-duplicates takes linear work.
    """
    group_stats = aggregate(
        seats.where("resident"), "group", hub="min(node)", load="sum(load)"
    )
    large_groups = write_intermediate(
        group_stats.where(F.col("load") > block_load).drop("load"), "crowds"
    )
    if not large_groups.count:
        return compare_in_tiles(seats, members, match, block_load)
    with_hubs = join_lookup(seats, large_groups.rows, ["group"], "inner").withColumn(
        "resident", F.expr("node = hub")
    )
    hub_links = write_intermediate(
        compare_in_tiles(with_hubs, members, match, block_load), "spokes"
    ).rows
    connected_nodes = project(hub_links, "group", "node", reached="true").distinct()
    flagged = write_intermediate(
        seats.join(connected_nodes, ["group", "node"], "left"), "marked-seats"
    ).rows
    return hub_links.unionByName(
        compare_in_tiles(
            flagged, members, match, block_load, joined="reached IS NOT NULL"
        )
    )


def core_links(cores: DataFrame) -> DataFrame:
    """Build the output of :func:`compare_in_tiles` without comparisons, given that each ``core`` is a clique."""
    totals = aggregate(cores, "core", everyone="sum(copies)", leader="min(node)")
    return project(
        join_lookup(cores, totals, ["core"], "inner"),
        "node",
        "leader",
        group="core",
        links="everyone - copies",
    )


def _assign_blocks(seats: DataFrame, block_load: int) -> DataFrame:
    """Assign each row a ``block`` in its group and the blocks to compare with, ``first_partner`` to ``last_partner``.

    Blocks are numbered by kind: joined residents, other residents, other non-residents, joined non-residents. This
    ordering makes every block's partners a contiguous range.
    """
    with_kind = seats.withColumn(
        "kind", F.expr("IF(resident, IF(joined, 0, 1), IF(joined, 3, 2))")
    )
    block_counts = [
        f"int(least(ceil(sum(IF(kind = {kind}, load, 0)) / {block_load}), count_if(kind = {kind})))"
        for kind in range(4)
    ]
    starts = ", ".join(" + ".join(["0", *block_counts[:kind]]) for kind in range(5))
    group_stats = aggregate(
        with_kind, "group", seats="count(*)", starts=f"array({starts})"
    )
    return project(
        join_lookup(with_kind, group_stats.where("seats > 1"), ["group"], "inner"),
        "group",
        "node",
        block="starts[kind] + pmod(hash(node), starts[kind + 1] - starts[kind])",
        first_partner="IF(joined, starts[1], 0)",
        last_partner="starts[IF(resident, IF(joined, 3, 4), 2)] - 1",
    ).where("first_partner <= last_partner")


def _summarise_links(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Count each row's links and merge linked rows with union-find, reporting each root as the ``leader``."""
    nodes = np.asarray(tile["node"])
    copies = np.asarray(tile["copies"])
    link_counts = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    parent = np.arange(len(nodes))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    columns = {
        "group": np.asarray(tile["group"]),
        "node": nodes,
        "links": link_counts,
        "leader": nodes[parent],
    }
    return pa.table({name: values[link_counts > 0] for name, values in columns.items()})


def with_components(
    df: DataFrame, deduplicated: DataFrame, links: DataFrame
) -> DataFrame:
    """Replace each row's ``digest`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    ``deduplicated`` comes from :func:`assign_node_ids` and ``links`` from :func:`compare_in_tiles`. Rows with a null
    digest have no links.
    """
    links = write_intermediate(links.drop("group"), "links").rows
    edges = project(links.where("node <> leader"), a="node", b="leader").distinct()
    nodes = deduplicated.join(
        aggregate(links, "node", links="sum(links)"), "node", "left"
    )
    linked = project(
        nodes, "node", "digest", "id", n_links="copies - 1 + coalesce(links, 0)"
    ).where("n_links > 0")
    labelled = write_intermediate(
        connected_components(linked, "node", edges), "components"
    ).rows
    min_ids = aggregate(labelled, "component", component_id="min(id)")
    components = join_lookup(labelled, min_ids, ["component"], "inner").select(
        "digest", "n_links", "component_id"
    )
    joined = df.where("digest IS NOT NULL").join(components, "digest", "left")
    all_rows = joined.unionByName(
        df.where("digest IS NULL"), allowMissingColumns=True
    ).drop("digest")
    filled = all_rows.withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
    return filled.withColumn("kept", F.expr("id <=> component_id"))
