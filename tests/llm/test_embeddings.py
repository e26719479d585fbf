import math

import numpy as np
import pytest

from quaystar.llm import embeddings
from quaystar.llm.embeddings import SpillForestConfig, find_near_duplicate_vectors
from quaystar.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from tests.compare import assert_matches_sql, sorted_rows_of
from tests.llm import corpus


def make_embeddings_df(spark, rows):
    return corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    )


def generate_embeddings(shift: float) -> np.ndarray:
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster (1/3 of rows) and exact duplicates."""
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(shift, 1, (400, 24))
    perturbed = base_vectors[:150] + rng.normal(0, 1, (150, 24)) * rng.uniform(
        0.05, 0.3, (150, 1)
    )
    return np.concatenate(
        [
            base_vectors,
            perturbed,
            base_vectors[0] + rng.normal(0, 0.12, (300, 24)),
            base_vectors[[1] * 50],
        ]
    )


@pytest.mark.parametrize("shift", [0.0, 1.0], ids=["centred", "in_one_cone"])
def test_deep_forest_matches_brute_force_without_duplicate_links(
    spark, spread_out, shift
):
    vectors = generate_embeddings(shift)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 10 == 9
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    expected = corpus.brute_force_components(
        {i: i for i in range(len(vectors))}, lambda a, b: adjacency[a, b]
    )
    df = make_embeddings_df(
        spark,
        [(i, vector.tolist(), int(labels[i])) for i, vector in enumerate(vectors)],
    )
    result = find_near_duplicate_vectors(
        df, within="label", forest=SpillForestConfig(leaf_size=48)
    )
    assert corpus.collect_components(result) == expected


def test_dense_cluster_has_exact_link_counts_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    centroid = rng.normal(size=32)
    cluster = centroid + rng.normal(0, 0.03, (1500, 32))
    borderline = centroid + rng.normal(0, 0.17, (20, 32))
    vectors = np.concatenate(
        [cluster, cluster[:5], borderline, rng.normal(size=(300, 32))]
    )
    comparisons = corpus.count_comparisons(spark, monkeypatch, embeddings)
    df = make_embeddings_df(
        spark, [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    )
    result = find_near_duplicate_vectors(
        df, forest=SpillForestConfig(trees=2, leaf_size=64)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    expected = corpus.brute_force_components(
        {i: i for i in range(len(vectors))}, lambda a, b: adjacency[a, b]
    )
    assert corpus.collect_components(result) == expected
    assert 0 < comparisons.value < 100 * len(vectors)


def test_leaf_size_is_bounded_when_trees_need_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_LEVELS_PER_PASS", 2)
    vectors = np.random.default_rng(0).normal(size=(1500, 32))
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "node bigint, vector array<double>"
    )
    assignments = embeddings._build_forest(
        df.selectExpr("*", "0L AS cell"),
        SpillForestConfig(trees=2, leaf_size=100),
        radius=0.2,
    )
    nodes, cells = np.array(assignments.collect()).T
    assert np.unique(cells, return_counts=True)[1].max() <= 100
    assert np.bincount(nodes).min() >= 2 and 2 * len(vectors) < len(nodes) < 3 * len(
        vectors
    )


def test_pairs_at_threshold_share_a_leaf_in_a_narrow_cone(spark):
    num_pairs, variance = 1500, 0.1
    planes = np.linalg.qr(np.random.default_rng(3).normal(size=(num_pairs, 48, 2))).Q
    cos_angle = 1 - (1 - 0.98) / variance
    off_axis = np.concatenate(
        [planes[:, :, 0], planes @ [cos_angle, math.sqrt(1 - cos_angle**2)]]
    ) * math.sqrt(variance)
    vectors = np.pad(
        off_axis, ((0, 0), (0, 1)), constant_values=math.sqrt(1 - variance)
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "node bigint, vector array<double>"
    )
    assignments = embeddings._build_forest(
        df.selectExpr("*", "0L AS cell"), SpillForestConfig(leaf_size=128), radius=0.2
    )
    endpoint_counts = (
        assignments.distinct()
        .selectExpr(f"node % {num_pairs} AS pair", "cell")
        .groupBy("pair", "cell")
        .count()
    )
    assert (
        num_pairs - endpoint_counts.where("count = 2").select("pair").distinct().count()
        <= 1
    )
    assert assignments.groupBy("cell").count().where("count > 128 * 8").isEmpty()


@pytest.mark.parametrize("block_size", [64, 1000], ids=["many_tiles", "one_tile"])
def test_quantized_prefilter_keeps_threshold_pairs_and_drops_unrelated_vectors(
    spark, block_size
):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.standard_t(4, (150, 48, 2))).Q
    vectors = np.concatenate(
        [
            planes[:, :, 0],
            planes @ [0.98, math.sqrt(1 - 0.98**2)],
            rng.normal(size=(200, 48)),
        ]
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "node bigint, vector array<double>"
    )
    distinct_vectors = df.selectExpr(
        "*", "1L AS copies", f"{embeddings._MAX_ABS_COMPONENT_SQL} AS largest"
    )
    leaves = df.selectExpr("node", "array(7L) AS leaves")
    empty_core = df.selectExpr("node", "7L AS group").limit(0)
    memberships = embeddings._find_candidate_memberships(
        distinct_vectors, leaves, empty_core, 0.98, block_size
    )
    assert sorted_rows_of(memberships.select("node", "group")) == [
        (node, 7) for node in range(300)
    ]


def test_invalid_vectors_never_match_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([3.0, 4.0], None)] * 2
        + [([3.0, 4.0], 2), ([3.0, 4.0, 0.0], 1)]
    )
    unmatched_rows = [(key, *row) for key, row in enumerate(rows, start=10)]
    similar_rows = [
        (1, [3e300, 4e300], 1),
        (2, [3e-300, 4e-300], 1),
        (3, [3.0, 4.0], 1),
        (3, [3.0, 4.0], 1),
        (None, [3.0, 4.1], 1),
    ]
    assert sorted_rows_of(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, unmatched_rows + similar_rows), within="label"
        )
    ) == [
        *[(key, 4, 1, key == 1) for key in (1, 2, 3, 3)],
        *[(key, 0, key, True) for key, *_ in unmatched_rows],
        (None, 4, 1, False),
    ]


def test_threshold_is_applied_in_double_precision(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, make_unit_vector(1.0), 0),
        (2, make_unit_vector(0.98 + 1e-12), 0),
        (3, make_unit_vector(1.0), 1),
        (4, make_unit_vector(0.98 - 1e-12), 1),
    ]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), within="label"
    )
    assert sorted_rows_of(result.select("vec_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    df = make_embeddings_df(
        spark,
        [
            (i, vector.tolist(), i % 7 // 6)
            for i, vector in enumerate(generate_embeddings(0.0))
        ],
    )
    float_df = df.selectExpr("vec_id", "CAST(embedding AS array<float>)", "label")
    float_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_matches_sql(
        embedding_duplicates(spark, tmp_path), EMBEDDING_DUPLICATES_SQL, tmp_path
    )
