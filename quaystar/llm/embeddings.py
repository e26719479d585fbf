"""Near-duplicate vector detection with a forest of random-projection spill trees (Liu, Moore, Gray and Yang, 2004).

Each tree splits the vectors by random hyperplanes until its leaves are small. Vectors close to a hyperplane go to both
sides, so a split rarely separates two near neighbours, and a link is missed only if every tree separates them. Exact
cosine similarity is computed within each leaf, and the resulting links are merged into connected components.

Trees are fully distributed: a tree node (cell) is just an ID on its vectors' rows, and each pass routes the vectors of
all oversized cells several levels down. Leaves are prefiltered using int8-quantized vectors, with a margin that covers
the quantization error. A full-precision vector is shuffled only to the leaves in which it has a candidate match.

Hyperplanes cannot split a dense cluster of near duplicates. Instead, the outliers in its cell are separated by distance
from the centroid and split further on their own. The cluster's core, within half the link radius of the centroid, is a
clique by the triangle inequality, so its links are counted without pairwise comparison. Neither step loses a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.arrays import RaggedArray, mix64
from quaystar.llm.frames import write_intermediate
from quaystar.llm.tiles import (
    TileMatcher,
    assign_node_ids,
    compare_in_tiles,
    core_links,
    deduplicate_by_digest,
    with_components,
)
from quaystar.operators.relational import (
    aggregate,
    join_lookup,
    empty_dataframe,
    project,
    union_all,
)

_LEVELS_PER_PASS = 8
# A split is rejected unless it leaves at most this fraction of the pairs to compare.
_SPLIT_GAIN_THRESHOLD = 0.75
# Vectors further than this multiple of the link radius from a dense cluster's centroid are outliers.
_DENSE_RADIUS_FACTOR = 2
_BATCH_ROWS = 2_048
_MAX_ABS_COMPONENT_SQL = (
    "greatest(abs(double(array_max(vector))), abs(double(array_min(vector))))"
)
_ROUTE_SCHEMA = """node bigint, tree int, parent bigint, cell bigint, allowance double, remaining double,
             direct boolean, central boolean, outlying boolean"""
# From root to leaf, a tree may lose as many links as this many splits of unit-variance vectors would.
_SPLIT_LOSS_BUDGET = 13.0


@dataclass(frozen=True)
class SpillForestConfig:
    """Forest settings. ``spill`` is the minimum overlap on each side of a split, as a fraction of the link radius.

    With the defaults, one split of isotropic vectors separates about 3% of the pairs exactly at the threshold, and far
    fewer of the closer ones. After 13 levels, one such pair in 5,000 is missed by all trees. Cells that have lower
    variance or need more levels increase their spill to maintain that miss rate.
    """

    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.25
    seed: int = 0


def find_near_duplicate_vectors(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    cosine: float = 0.98,
    forest: SpillForestConfig = SpillForestConfig(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``cosine``, with no false positives.

    Returns, for every row, ``key``, ``n_links`` (number of directly linked rows), ``component_id`` (the minimum key in
    its connected component) and ``kept`` (whether that key is its own). Other columns are ignored.

    Only vectors with the same dimension and the same value in the ``within`` column are compared. A row has no links
    if that value is null, or its vector is null, empty, zero or has a null or non-finite component. Duplicate rows
    link to each other. A row with a null key links like any other, and is kept only if all keys in its component
    are null.
    """
    if not 0 < cosine <= 1 or forest.trees < 1 or forest.leaf_size < 2:
        raise ValueError(
            "use a cosine above 0 and at most 1, at least one tree, and leaves of two or more"
        )
    inputs = project(
        df,
        id=F.col(key),
        vector=F.col(vector),
        scope=F.col(within) if within else F.lit(0),
    )
    is_valid = "scope IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
    digest = F.expr("array(xxhash64(0, scope, vector), xxhash64(1, scope, vector))")
    hashed = inputs.withColumn("digest", F.when(F.expr(is_valid), digest))
    deduplicated = deduplicate_by_digest(
        hashed,
        vector=F.first("vector"),
        cell=F.first(F.xxhash64("scope", F.size("vector"))),
    )
    nodes = assign_node_ids(
        deduplicated.withColumn("largest", F.expr(_MAX_ABS_COMPONENT_SQL))
    )
    radius = math.sqrt(2 - 2 * cosine)
    leaves = write_intermediate(
        aggregate(
            _build_forest(nodes, forest, radius), "node", leaves="collect_set(cell)"
        ),
        "leaves",
    ).rows
    cores, core_memberships = _find_cores(nodes, leaves, radius, forest.leaf_size)
    candidates = _find_candidate_memberships(
        nodes, leaves, core_memberships, cosine, forest.leaf_size
    )
    assignments = leaves.join(cores.drop("copies"), "node", "left")
    members = nodes.select("node", "copies", "vector").join(assignments, "node")
    leaf_links = _compare_within_leaves(
        candidates,
        core_memberships,
        members,
        partial(_match_tile, cosine=cosine),
        forest.leaf_size,
    )
    links = leaf_links.unionByName(core_links(cores))
    return with_components(
        hashed.select("id", "digest"), nodes, links
    ).withColumnRenamed("id", key)


def _build_forest(
    nodes: DataFrame, forest: SpillForestConfig, radius: float
) -> DataFrame:
    """Return each ``node`` with every leaf ``cell`` that contains it. ``radius`` is the maximum distance of a link."""
    frontier = project(
        nodes, "node", "cell", "vector", tree="0", allowance=F.lit(_SPLIT_LOSS_BUDGET)
    )
    vectors = nodes.select("node", "vector")
    finished = []
    for depth in count():
        splits = write_intermediate(
            _plan_splits(frontier, forest, radius), "tree-splits"
        )
        if not splits.count:
            return union_all([*finished, frontier.select("node", "cell")])
        finished.append(
            frontier.join(splits.rows, "cell", "left_anti").select("node", "cell")
        )
        route = partial(_route_vectors, forest=forest, depth=depth, radius=radius)
        routed = write_intermediate(
            frontier.join(splits.rows, "cell").mapInArrow(route, _ROUTE_SCHEMA),
            "tree-routes",
        ).rows
        assignments = write_intermediate(
            _evaluate_splits(routed, forest),
            "tree-cells",
            unfinished=F.count_if("too_large"),
        )
        finished.append(assignments.rows.where("NOT too_large").select("node", "cell"))
        if not assignments.metrics["unfinished"]:
            return union_all(finished)
        frontier = (
            assignments.rows.where("too_large").drop("too_large").join(vectors, "node")
        )


def _compute_cell_stats(df: DataFrame, size_threshold: int) -> DataFrame:
    """Compute ``size``, ``centre`` and ``variance`` of the normalized vectors in cells larger than ``size_threshold``."""
    with_scale = project(df, "cell", "vector", largest=_MAX_ABS_COMPONENT_SQL)
    with_norm = with_scale.withColumn(
        "length",
        F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x / largest, 2)))"),
    )
    exploded = with_norm.selectExpr(
        "cell", "largest", "length", "posexplode(vector) AS (axis, x)"
    )
    # Rounding masks floating-point differences caused by nondeterministic summation order.
    means = aggregate(
        exploded,
        "cell",
        "axis",
        size="count(*)",
        mean="round(avg(x / largest / length), 5)",
    )
    return aggregate(
        means.where(f"size > {size_threshold}"),
        "cell",
        "size",
        centre="sort_array(collect_list(struct(axis, mean))).mean",
        variance="1 - sum(mean * mean)",
    )


def _plan_splits(
    frontier: DataFrame, forest: SpillForestConfig, radius: float
) -> DataFrame:
    """Return the statistics of each oversized cell and the number of hyperplane ``levels`` to split it by.

    A cell whose vectors lie within about one link radius of their centroid gets 0 levels, as any split would cut links.
    """
    required_levels = F.expr(
        f"int(least(ceil(log2(size / {forest.leaf_size})) + 1, {_LEVELS_PER_PASS}))"
    )
    levels = F.when(F.col("variance") > (1.5 * radius) ** 2, required_levels).otherwise(
        0
    )
    return project(
        _compute_cell_stats(frontier, forest.leaf_size),
        "cell",
        "size",
        "centre",
        "variance",
        levels=levels,
    )


def _expected_split_loss(spill: float) -> float:
    """Return the expected amount by which a linked pair's projections differ beyond the overlap, in link radii.

    The fraction of links lost in a split is proportional to this, divided by the standard deviation of the projections.
    """
    return math.exp(-2 * spill**2) / math.sqrt(
        2 * math.pi
    ) * 2 - 2 * spill * math.erfc(math.sqrt(2) * spill)


def _choose_spill(
    size: float,
    variance: float,
    allowance: float,
    forest: SpillForestConfig,
    radius: float,
) -> tuple[float, float]:
    """Return the smallest spill that keeps a cell's subtree within the loss budget ``allowance``, and the cost per level."""
    spill = forest.spill
    stddev = math.sqrt(max(variance, 1e-12))
    while True:
        cost = (
            _expected_split_loss(spill)
            / max(_expected_split_loss(forest.spill), 1e-12)
            / stddev
        )
        # Each child gets its half of the vectors, plus half of those in the overlap.
        child_fraction = (1 + math.erf(spill * radius / stddev / math.sqrt(2))) / 2
        # A pass can go up to two levels deeper than needed.
        levels = (
            math.log(size / forest.leaf_size) / -math.log(min(child_fraction, 0.99)) + 2
        )
        if cost * levels <= allowance:
            return spill, cost
        spill += 0.01


def _route_vectors(
    batches: Iterator[pa.RecordBatch],
    forest: SpillForestConfig,
    depth: int,
    radius: float,
) -> Iterator[pa.RecordBatch]:
    """Route vectors to child cells: in every tree on the first pass, and within their own tree afterwards.

    A cell's ``central`` and ``outlying`` regions overlap by the link radius, so separating them loses no links.
    """
    cached_choose_spill = lru_cache(_BATCH_ROWS)(
        partial(_choose_spill, forest=forest, radius=radius)
    )
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch[start : start + _BATCH_ROWS]
            unit_vectors = _normalize_rows(chunk["vector"])
            centres = _to_padded_matrix(chunk["centre"])
            centred = unit_vectors - centres
            distances = _centroid_distances(unit_vectors, centres)
            is_central = distances <= (_DENSE_RADIUS_FACTOR + 1.001) * radius
            is_outlier = distances > _DENSE_RADIUS_FACTOR * radius
            nodes, cells, trees, levels = (
                np.asarray(chunk[name]) for name in ("node", "cell", "tree", "levels")
            )
            stats = np.column_stack(
                [chunk[name] for name in ("size", "variance", "allowance")]
            )
            unique_stats, inverse = np.unique(stats, axis=0, return_inverse=True)
            spills, costs = np.array(
                [
                    cached_choose_spill(*cell_stats)
                    for cell_stats in unique_stats.tolist()
                ]
            )[inverse.ravel()].T
            remaining_budget = np.maximum(stats[:, 2] - levels * costs, 1e-9)
            for tree in range(forest.trees):
                tree_rows = np.flatnonzero((trees == tree) | (depth == 0))
                rng = np.random.default_rng([forest.seed, tree, depth])
                projections = centred[tree_rows] @ rng.standard_normal(
                    (centred.shape[1], _LEVELS_PER_PASS)
                )
                indices, paths, is_direct = _descend(
                    projections, levels[tree_rows], spills[tree_rows] * radius
                )
                rows = tree_rows[indices]
                yield pa.record_batch(
                    {
                        "node": nodes[rows],
                        "tree": np.full(len(rows), tree, np.int32),
                        "parent": cells[rows],
                        "cell": mix64(
                            mix64(cells[rows].view(np.uint64) + np.uint64(tree)) + paths
                        ).view(np.int64),
                        "allowance": stats[rows, 2],
                        "remaining": remaining_budget[rows],
                        "direct": is_direct,
                        "central": is_central[rows],
                        "outlying": is_outlier[rows],
                    }
                )


def _descend(
    projections: np.ndarray, levels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every tree path of each row, given its hyperplane projections, and flag the direct (non-spill) path."""
    rows = np.arange(len(projections))
    paths = np.ones(len(projections), np.uint64)
    is_direct = np.ones(len(projections), bool)
    for level in range(levels.max(initial=0)):
        projection = projections[rows, level]
        is_active = levels[rows] > level
        paths = np.where(is_active, 2 * paths + (projection > 0), paths)
        spilled = np.flatnonzero(is_active & (np.abs(projection) < margins[rows]))
        rows = np.append(rows, rows[spilled])
        paths = np.append(paths, paths[spilled] ^ np.uint64(1))
        is_direct = np.append(is_direct, np.zeros(len(spilled), bool))
    return rows, paths, is_direct


def _evaluate_splits(routed: DataFrame, forest: SpillForestConfig) -> DataFrame:
    """Accept or reject each split, and flag the new cells that are ``too_large``.

    If a split eliminates too few pairs, its parent becomes a leaf. The parent's outliers then move to a separate cell,
    provided there are few enough of them.
    """
    parent_window = Window.partitionBy("tree", "parent")
    counts = {
        "size": "count(*)",
        "own": "count_if(direct)",
        "far": "count_if(direct AND outlying)",
    }
    pair_count, parent_size, outlier_count = (
        F.sum(column).over(parent_window) for column in (F.pow("size", 2), "own", "far")
    )
    decisions = project(
        aggregate(routed, "tree", "parent", "cell", **counts),
        "cell",
        "size",
        outliers=outlier_count,
        gains=pair_count <= _SPLIT_GAIN_THRESHOLD * F.pow(parent_size, 2),
        peels=outlier_count <= _SPLIT_GAIN_THRESHOLD * parent_size,
    )
    child = f"struct(cell, size > {forest.leaf_size} AS too_large)"
    leaf = "struct(parent AS cell, false AS too_large)"
    outlier_cell = f"struct(xxhash64(parent, tree) AS cell, outliers > {forest.leaf_size} AS too_large)"
    cells = f"""CASE WHEN gains THEN array({child}) WHEN NOT (peels AND outlying) THEN array({leaf})
                     WHEN central THEN array({leaf}, {outlier_cell}) ELSE array({outlier_cell}) END"""
    assignments = join_lookup(routed, decisions, ["cell"]).where("gains OR direct")
    return assignments.selectExpr(
        "node",
        "tree",
        "if(gains, remaining, allowance) AS allowance",
        f"inline({cells})",
    )


def _find_cores(
    nodes: DataFrame, leaves: DataFrame, radius: float, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` in a dense cluster's ``core``, and the memberships of each oversized leaf's largest core.

    A node can belong only to the core of its largest leaf, so no pair is counted twice.
    """
    spark = nodes.sparkSession
    memberships = project(leaves, "node", group="explode(leaves)")
    oversized = write_intermediate(
        aggregate(memberships, "group", size="count(*)").where(f"size > {leaf_size}"),
        "crowded-leaves",
    )
    if not oversized.count:
        return empty_dataframe(
            spark, "node bigint, copies bigint, core bigint"
        ), empty_dataframe(spark, "node bigint, group bigint")

    @F.arrow_udf("double")
    def distance(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            _centroid_distances(_normalize_rows(vectors), _to_padded_matrix(centres))
        )

    memberships = memberships.join(oversized.rows, "group")
    largest_leaves = aggregate(
        memberships, "node", cell="max_by(group, struct(size, group))"
    )
    clusters = write_intermediate(
        largest_leaves.join(nodes.select("node", "copies", "vector"), "node"), "crowds"
    ).rows
    in_core = join_lookup(
        clusters, _compute_cell_stats(clusters, 1), ["cell"], "inner"
    ).where(distance("vector", "centre") < 0.499 * radius)
    cores = write_intermediate(
        project(in_core, "node", "copies", core="cell"), "cores"
    ).rows
    core_members = memberships.join(cores, "node")
    core_sizes = aggregate(core_members, "group", "core", nodes="count(*)")
    largest = aggregate(core_sizes, "group", core="max_by(core, struct(nodes, core))")
    return (
        cores,
        write_intermediate(
            join_lookup(core_members, largest, ["group", "core"], "inner").select(
                "node", "group"
            ),
            "core-seats",
        ).rows,
    )


def _compare_within_leaves(
    seats: DataFrame,
    core_memberships: DataFrame,
    members: DataFrame,
    match: TileMatcher,
    block_size: int,
) -> DataFrame:
    """Compare all pairs of nodes that ``seats`` assigns to the same leaf, except pairs within its largest core."""
    flagged = seats.join(
        core_memberships.withColumn("in_core", F.lit(True)), ["node", "group"], "left"
    )
    memberships = project(
        flagged, "node", "group", "in_core", resident="true", load="1"
    )
    return compare_in_tiles(
        memberships, members, match, block_size, joined="in_core IS NOT NULL"
    )


def _find_candidate_memberships(
    nodes: DataFrame,
    leaves: DataFrame,
    core_memberships: DataFrame,
    cosine: float,
    block_size: int,
) -> DataFrame:
    """Return the leaf memberships for which the quantized prefilter cannot rule out an uncounted link."""
    memberships = project(leaves, "node", group="explode(leaves)")
    quantized = project(
        nodes,
        "node",
        "copies",
        vector="transform(vector, x -> tinyint(rint(x / largest * 127)))",
    )
    candidates = _compare_within_leaves(
        memberships,
        core_memberships,
        quantized,
        partial(_prefilter_tile, cosine=cosine),
        block_size,
    )
    return write_intermediate(
        candidates.select("node", "group").distinct(), "leaf-seats"
    ).rows


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix of doubles."""
    rows = RaggedArray.from_arrow(vectors)
    matrix = np.zeros((len(rows), rows.sizes.max()))
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return matrix


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_padded_matrix(vectors)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _centroid_distances(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each unit vector's distance to its normalized centroid, or to the origin if the centroid is zero."""
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return np.linalg.norm(
        unit_vectors - centres / np.where(norms > 0, norms, 1), axis=1
    )


def _prefilter_tile(
    tile: pa.Table, first_block: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one candidate match for each quantized vector that has any.

    Quantization changes each component by at most 0.5, which bounds a vector's angular error.
    """
    quantized = _to_padded_matrix(tile["vector"])
    second_block = first_block % len(tile)
    norms = np.linalg.norm(quantized, axis=1, keepdims=True)
    angle_error = math.asin(min(0.501 * math.sqrt(quantized.shape[1]) / norms.min(), 1))
    unit_vectors = quantized / norms
    is_candidate = unit_vectors[:first_block] @ unit_vectors[
        second_block:
    ].T >= math.cos(min(math.acos(cosine) + 2 * angle_error, math.pi))
    if not second_block:
        np.fill_diagonal(is_candidate, False)
    a = np.flatnonzero(is_candidate.any(1))
    b = np.flatnonzero(is_candidate.any(0))
    return (
        np.append(a, is_candidate[:, b].argmax(0)),
        np.append(is_candidate[a].argmax(1), b) + second_block,
    )


def _match_tile(
    tile: pa.Table, first_block: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the links in this tile. A pair that shares several leaves is emitted only by the leaf with the lowest ID.

    Links within a core are counted separately.
    """
    unit_vectors = _normalize_rows(tile["vector"])
    second_block = first_block % len(tile)
    linked = unit_vectors[:first_block] @ unit_vectors[second_block:].T >= cosine
    cores = np.asarray(tile["core"].fill_null(0))
    in_core = np.asarray(tile["core"].is_valid())
    both_in_cores = in_core[:first_block, None] & in_core[second_block:]
    linked &= ~both_in_cores | (cores[:first_block, None] != cores[second_block:])
    a, b = np.nonzero(linked if second_block else np.triu(linked, 1))
    if not len(a):
        return a, b
    leaves = RaggedArray.from_arrow(tile["leaves"])
    lower_leaves = leaves.where(leaves.values < tile["group"][0].as_py())
    (rows_a, inverse_a), (rows_b, inverse_b) = (
        np.unique(endpoints, return_inverse=True) for endpoints in (a, b + second_block)
    )
    leaves_a = lower_leaves.take(rows_a)
    leaves_b = lower_leaves.take(rows_b)
    common_leaves = np.intersect1d(leaves_a.values, leaves_b.values)

    def build_membership_matrix(row_leaves: RaggedArray) -> np.ndarray:
        shared = row_leaves.where(np.isin(row_leaves.values, common_leaves))
        return shared.with_values(
            np.searchsorted(common_leaves, shared.values)
        ).histograms(len(common_leaves))

    is_new = (build_membership_matrix(leaves_a) @ build_membership_matrix(leaves_b).T)[
        inverse_a, inverse_b
    ] == 0
    return a[is_new], b[is_new] + second_block
