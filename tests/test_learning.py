"""Tests for the ML models, evaluated on held-out rows or against brute-force reference implementations."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from quaystar.plans.learning.skippers import _negative_pairs, skipper_record_linkage
from quaystar.plans.learning.vessels import impute_vessel_size, vessel_segments
from quaystar.plans.learning.voyages import (
    FEE_FEATURES,
    fee_anomalies,
    impute_sea_state,
    predict_voyage_duration,
)
from quaystar.settings import Settings
from quaystar.site import Site
from tests import datasets
from tests.compare import assert_same_rows, sorted_rows_of, sql_rows


@pytest.fixture
def kept(sample, tmp_path) -> Settings:
    return Settings(data=str(sample), output=str(tmp_path))


def reported_errors(spark, settings: Settings, job) -> tuple[float, float]:
    errors = Site(spark, settings).output(job.__name__).read("errors").first()
    return errors.model_error, errors.baseline_error


def test_duration_model_beats_average_speed_baseline_and_is_deterministic(
    spark, kept, request
):
    rows = sorted_rows_of(predict_voyage_duration(spark, kept))
    _, actual, baseline, predicted = np.array(rows, dtype=float).T
    errors = np.abs(predicted - actual).mean(), np.abs(baseline - actual).mean()
    assert errors[0] <= 0.5 * errors[1]
    assert reported_errors(spark, kept, predict_voyage_duration) == pytest.approx(
        errors
    )
    store = Site(spark, kept).output("predict_voyage_duration")
    assert PipelineModel.load(f"{store.root}/{store.notes['model']}").stages
    request.getfixturevalue("spread_out")
    assert sorted_rows_of(predict_voyage_duration(spark, kept)) == rows


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_predicts_duration_for_every_valid_voyage_in_latest_year(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = sql_rows("duration_test_set", data_dir)
    rows = sorted_rows_of(predict_voyage_duration(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_sea_state_model_beats_median_baseline(spark, kept):
    test_set = np.array(
        impute_sea_state(spark, kept).where("role = 'test'").drop("role").collect()
    )
    errors = (
        np.abs(test_set[:, 2] - test_set[:, 1]).mean(),
        np.abs(3 - test_set[:, 1]).mean(),
    )
    assert errors[0] <= 0.6 * errors[1]
    assert reported_errors(spark, kept, impute_sea_state) == pytest.approx(errors)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_imputes_every_missing_sea_state(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = sql_rows("sea_state_roles", data_dir)
    rows = sorted_rows_of(impute_sea_state(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row[3] in range(1, 6) for row in rows)


@pytest.mark.parametrize("trained, hours, state", [(0, None, None), (1, 48.0, 3)])
def test_models_handle_zero_or_one_training_voyage(
    spark, tmp_path, trained, hours, state
):
    date_rows = [datasets.calendar_row(n, date(2024 - n, 1, 1)) for n in range(2)]
    facts = [datasets.fact_row(n, d_tempo_partida=n) for n in range(1 + trained)]
    data_dir = datasets.write_tables(tmp_path, d_tempo=date_rows, f_viagem=facts)
    assert predict_voyage_duration(spark, data_dir).collect() == [(0, 48, hours, hours)]
    assert impute_sea_state(spark, data_dir).collect() == [(0, "test", 3, state)]


def test_predicted_vessel_sizes_stay_in_range(spark, any_data):
    rows = sorted_rows_of(impute_vessel_size(spark, any_data))
    sizes = datasets.read_columns(any_data, "barco", "idbarco", "tamanhobarco")
    expected = [(key, size, size is None or size <= 0) for key, size in sizes]
    assert_same_rows([(key, size, imputed) for key, size, _, imputed in rows], expected)
    assert all(70 <= row[2] <= 400 for row in rows)


def test_vessel_size_model_beats_midrange_baseline(spark, kept):
    _, actual, predicted, _ = np.array(
        impute_vessel_size(spark, kept).where("NOT imputed").collect(), dtype=float
    ).T
    errors = np.abs(predicted - actual).mean(), np.abs(235 - actual).mean()
    assert errors[0] <= 0.25 * errors[1]
    assert reported_errors(spark, kept, impute_vessel_size) == pytest.approx(errors)


def test_vessel_size_prediction_has_no_target_leakage(spark, tmp_path):
    def predict_size(actual_size: int, num_vessels: int) -> float:
        fleet = [
            (n, "x", "Carga", 100 + n if n else actual_size, None, 500 + 40 * n, None)
            for n in range(num_vessels)
        ]
        data_dir = datasets.write_tables(
            tmp_path / f"{actual_size}-{num_vessels}", barco=fleet
        )
        return sorted_rows_of(impute_vessel_size(spark, data_dir))[0][2]

    assert (
        predict_size(100, num_vessels=10)
        == predict_size(390, num_vessels=10)
        == pytest.approx(100, abs=2)
    )
    assert predict_size(100, num_vessels=9) == 235


def assert_anomalies_match_least_squares(spark, data_dir) -> None:
    stored_facts = datasets.read_columns(
        data_dir, "f_viagem", "idviagem", "receita_taxas_eur", *FEE_FEATURES
    )
    facts = sorted((*fact, 1) for fact in stored_facts if None not in fact)
    rows = sorted_rows_of(fee_anomalies(spark, data_dir))
    assert [row[:2] for row in rows] == [fact[:2] for fact in facts]
    if facts:
        values = np.array(facts, dtype=float)
        features = values[:, 2:] / np.abs(values[:, 2:]).max(axis=0)
        expected = features @ np.linalg.lstsq(features, values[:, 1])[0]
        residuals = values[:, 1] - expected
        threshold = max(3 * np.sqrt(np.mean(residuals**2)), 0.01)
        assert [row[2] for row in rows] == pytest.approx(expected, rel=1e-8, abs=1e-6)
        expected_labels = np.select(
            [residuals > threshold, residuals < -threshold], ["high", "low"], "normal"
        )
        assert [row[3] for row in rows] == expected_labels.tolist()


def test_fee_anomalies(spark, any_data):
    assert_anomalies_match_least_squares(spark, any_data)


def test_fee_anomalies_with_constant_and_collinear_features(spark, tmp_path):
    fees = {n: 5 * n + {7: 900, 9: -900}.get(n, 0) for n in range(60)}
    facts = [
        datasets.fact_row(
            n,
            receita_taxas_eur=fee,
            num_contentores=n,
            peso_total_contentores_kg=f"{n * 0.1:.1f}",
        )
        for n, fee in fees.items()
    ]
    assert_anomalies_match_least_squares(
        spark, datasets.write_tables(tmp_path, f_viagem=facts)
    )


def test_every_vessel_is_assigned_a_segment(spark, any_data):
    rows = sorted_rows_of(vessel_segments(spark, any_data))
    assert_same_rows([row[:4] for row in rows], sql_rows("vessel_habits", any_data))
    assert all(row[4] in range(1, 6) for row in rows)


def test_segments_are_compact_and_independent_of_partitioning(spark, kept, request):
    rows = sorted_rows_of(vessel_segments(spark, kept))
    points, segments = np.array(rows)[:, 1:4], np.array([row[4] - 1 for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.98
    assert np.choose(segments, distances).sum() <= 0.5 * (points**2).sum()
    sizes_df = (
        Site(spark, kept)
        .output("vessel_segments")
        .read("vessel_segments")
        .select("segment", "vessels")
    )
    assert sorted_rows_of(sizes_df) == list(enumerate(np.bincount(segments), start=1))
    request.getfixturevalue("spread_out")
    assert sorted_rows_of(vessel_segments(spark, kept)) == rows


def test_extreme_outliers_do_not_produce_empty_segments(spark, tmp_path):
    container_counts = [*range(60), 10**5, 10**7, 2 * 10**9]
    facts = [
        datasets.fact_row(n, d_barco_idbarco=n, num_contentores=count)
        for n, count in enumerate(container_counts)
    ]
    segments_df = vessel_segments(
        spark, datasets.write_tables(tmp_path, f_viagem=facts)
    )
    assert sorted_rows_of(segments_df.select("segment").distinct()) == [
        (n,) for n in range(1, 6)
    ]


def test_linkage_recall_beats_exact_matching_on_held_out_skippers(spark, kept):
    skipper_record_linkage(spark, kept)
    metrics = (
        Site(spark, kept).output("skipper_record_linkage").read("accuracy").first()
    )
    assert metrics.tested >= 30 and metrics.precision >= 0.95 and metrics.recall >= 0.9
    assert metrics.exact_match_recall <= 0.6


def test_linkage_handles_age_drift_typos_and_duplicate_names(
    spark, sample, kept, tmp_path
):
    # The sample's operational ages are as of 2025, so the first Robin is a year younger in the May 2024 feed.
    people = [
        ("Robin Vale", "29", "Delta"),
        (" robin valle", "58", "Delta"),
        ("Noa Reis", "44", "Gaivota"),
    ]
    extra_rows = {
        "condutor": [
            (-1, "Robin Vale", 30, "A"),
            (-2, "Robin Vale", 58, "A"),
            (-3, "Noa Reis", 44, "A"),
        ]
        + [(-4, "Noa Reis", 44, "A")],
        "barco": [(-1, "Gaivota", "Carga", 90, None, 800, None)],
        "viagem": [(-1, None, None, "concluida", 1, 1, -1, -3)],
        "voyage_feed": [
            datasets.voyage_record(
                -10 - n, nomecondutor=name, idadecondutor=age, nomebarco=vessel
            )
            for n, (name, age, vessel) in enumerate(
                [*people, ("Nobody Known", "30", "Delta")]
            )
        ],
    }
    tables = {
        name: datasets.read_columns(sample, name) + rows
        for name, rows in extra_rows.items()
    }
    data_dir = datasets.write_tables(tmp_path / "data", **tables)
    links_df = skipper_record_linkage(spark, replace(kept, data=str(data_dir))).where(
        "certificacao = 'a'"
    )
    expected = {
        "robin vale": -1,
        "robin valle": -2,
        "noa reis": -3,
        "nobody known": None,
    }
    assert dict(links_df.select("nome", "idcondutor").collect()) == expected


@pytest.mark.parametrize("people, profiles", [(7, 300), (300, 7)])
def test_negative_pairs_cover_every_person_and_profile(spark, people, profiles):
    people_df = spark.range(people).selectExpr(
        "'kim' AS nome", "id AS idade", "'' AS certificacao", "-1 AS true_profile"
    )
    pairs = (
        _negative_pairs(people_df, spark.range(profiles).toDF("profile"))
        .select("idade", "profile")
        .collect()
    )
    assert len(pairs) == 300 and [
        len(set(side)) for side in zip(*pairs, strict=True)
    ] == [people, profiles]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_linkage_returns_one_row_per_person(spark, request, data):
    links = skipper_record_linkage(spark, request.getfixturevalue(data)).collect()
    assert len({link[:3] for link in links}) == len(links) and bool(links) == (
        data == "awkward"
    )
    assert all(0 <= link.probability <= 1 for link in links if link.candidates)
