"""Test data quality checks and reports on a small dataset, with expected values computed by hand, not by SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from quaystar.plans.quality import conflicts, constraints
from quaystar.plans.reports import fleet, olap, trends
from quaystar.plans.upkeep.enrichment import impute_distance
from tests import datasets
from tests.compare import assert_same_rows, sorted_rows_of
from tests.datasets import voyage_record

NEW_YEARS_EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
THIRD = date(2024, 1, 3)


def may_datetime(day: int) -> datetime:
    return datetime(2024, 5, day)


@pytest.fixture(scope="module")
def port(tmp_path_factory):
    return datasets.write_harbour(
        tmp_path_factory.mktemp("port"),
        d_tempo=[
            datasets.calendar_row(*row)
            for row in enumerate([NEW_YEARS_EVE, NEW_YEAR, THIRD], start=1)
        ],
        # Keys: voyage, vessel, skipper, origin, departure date, arrival date.
        # Measures: revenue, containers, weight, TEU, hours, sea state, distance.
        f_viagem=[
            (101, 10, 5, 1, 1, 3, 50, 2, 10, 500, 72, 2, 100),
            (102, 10, 5, 3, 2, 3, 30, 3, None, 500, 48, None, 300),
            (103, 11, 5, 3, 2, 2, 15, None, 5, 0, None, 2, 200),
            (104, 12, 5, 3, 2, 1, 5, 1, 1, 300, -24, 2, None),
            (1, 77, 5, 88, 9, 9, -4, 9, 9, 9, 9, 5, None),
        ],
        viagem=[
            (1, may_datetime(1), may_datetime(3), "concluida", 1, 2, 10, 5),
            (2, may_datetime(2), may_datetime(4), "concluida", 1, 3, 10, None),
            (3, may_datetime(3), may_datetime(5), "concluida", 1, None, 10, 5),
            (4, may_datetime(3), may_datetime(5), "concluida", 1, 2, 11, 5),
            (5, may_datetime(1), may_datetime(9), "aberta", None, 2, 10, 66),
            (6, None, may_datetime(3), "concluida", 1, 2, 10, 5),
        ],
        condutor=[(5, "🚢" * 512, 40, "A"), (6, "x" * 512 + " ", 40, None)],
        contentores=[
            (1, 1, 100),
            (1, 1, 100),
            (2, 1, None),
            (3, 5, "999999999.999"),
            (4, 5, "0.001"),
            (5, None, 1),
        ],
        taxas=[
            (1, "86.01"),
            (4, "9999999999.99"),
            (5, "-9999999999.99"),
            (5, "-0.01"),
            (55, 1),
            (55, 1),
        ],
        voyage_feed=[
            *[voyage_record(1), voyage_record(2, taxa="bad"), voyage_record(6)],
            *[
                voyage_record(7, idviagem=" 02 ", datapartida="2/5/2024"),
                voyage_record(8, idviagem="2.0"),
            ],
        ],
    )


def test_primary_keys(spark, port):
    assert sorted_rows_of(constraints.check_primary_keys(spark, port)) == [
        ("contentores", 1, 2, "duplicate_key"),
        ("staged_facts", 1, 3, "duplicate_key"),
        ("staged_facts", 2, 3, "duplicate_key"),
        ("staged_facts", 6, 2, "duplicate_key"),
        ("staged_facts", None, 1, "null_key"),
    ]


def test_not_null_constraints(spark, port):
    expected = [
        ("viagem", 2, "d_condutor_idcondutor"),
        ("viagem", 6, "d_tempo_partida"),
    ]
    assert sorted_rows_of(constraints.check_not_null(spark, port)) == expected


def test_foreign_keys(spark, port):
    assert sorted_rows_of(constraints.check_foreign_keys(spark, port)) == [
        ("barco", "empresabarco_idempresabarco", 99, "empresabarco", 1),
        ("f_viagem", "d_barco_idbarco", 77, "barco", 1),
        ("f_viagem", "d_localizacao_idlocalizacao", 88, "localizacao", 1),
        ("f_viagem", "d_tempo_chegada", 9, "d_tempo", 1),
        ("f_viagem", "d_tempo_partida", 9, "d_tempo", 1),
        ("taxas", "viagem_idviagem", 55, "viagem", 2),
        ("viagem", "condutor_idcondutor", 66, "condutor", 1),
    ]


def test_column_limits(spark, port):
    assert sorted_rows_of(constraints.check_column_limits(spark, port)) == [
        ("condutor", 6, "nomecondutor", 513),
        ("viagem", 5, "peso_total_contentores_kg", 10**9),
        ("viagem", 5, "receita_taxas_eur", -(10**10)),
    ]


def test_time_rollup_covers_arrival_and_departure_dates(spark, port):
    totals = sorted_rows_of(olap.time_rollup(spark, port))
    assert len(totals) == 23
    assert [row for row in totals if row[1] in (0, 1, 5)] == [
        ("arrival", 0, None, None, None, None, None, 4, 100, 6, 16, 1300, 32.0),
        ("arrival", 1, 2023, None, None, None, None, 1, 5, 1, 1, 300, -24.0),
        ("arrival", 1, 2024, None, None, None, None, 3, 95, 5, 15, 1000, 60.0),
        ("arrival", 5, 2023, 2, 4, 12, 31, 1, 5, 1, 1, 300, -24.0),
        ("arrival", 5, 2024, 1, 1, 1, 1, 1, 15, 0, 5, 0, None),
        ("arrival", 5, 2024, 1, 1, 1, 3, 2, 80, 5, 10, 1000, 60.0),
        ("departure", 0, None, None, None, None, None, 4, 100, 6, 16, 1300, 32.0),
        ("departure", 1, 2023, None, None, None, None, 1, 50, 2, 10, 500, 72.0),
        ("departure", 1, 2024, None, None, None, None, 3, 50, 4, 6, 800, 12.0),
        ("departure", 5, 2023, 2, 4, 12, 31, 1, 50, 2, 10, 500, 72.0),
        ("departure", 5, 2024, 1, 1, 1, 1, 3, 50, 4, 6, 800, 12.0),
    ]


def test_origin_rollup_includes_share_of_parent(spark, port):
    assert sorted_rows_of(olap.origin_rollup(spark, port)) == [
        (0, None, None, 4, 100, 6, 16, 3, None),
        (1, "Espanha", None, 1, 50, 2, 10, 1, 0.25),
        (1, "Portugal", None, 3, 50, 4, 6, 3, 0.75),
        (2, "Espanha", "Vigo", 1, 50, 2, 10, 1, 1.0),
        (2, "Portugal", "Porto", 3, 50, 4, 6, 3, 1.0),
    ]


def test_fleet_rollup_ranks_within_parent(spark, port):
    expected = [
        (0, None, None, 4, 100, 6, 16, 1300, 6 / 1300, 1),
        (1, "Atlântico", None, 3, 95, 5, 15, 1000, 0.005, 1),
        (1, None, None, 1, 5, 1, 1, 300, 1 / 300, 2),
        (2, "Atlântico", 10, 2, 80, 5, 10, 1000, 0.005, 1),
        (2, "Atlântico", 11, 1, 15, 0, 5, 0, None, 2),
        (2, None, 12, 1, 5, 1, 1, 300, 1 / 300, 1),
    ]
    assert_same_rows(sorted_rows_of(olap.fleet_rollup(spark, port)), expected)


def test_cube_distinguishes_null_members_from_subtotals(spark, port):
    cube = sorted_rows_of(olap.measure_cube(spark, port))
    assert [
        sum(row[5] for row in cube if row[0] == grouping_id)
        for grouping_id in range(16)
    ] == [4] * 16
    assert [row for row in cube if row[0] in (5, 14, 15)] == [
        (5, 2023, None, "Carga", None, 1, 50, 2, 10, 1),
        (5, 2024, None, "Carga", None, 2, 35, 4, 1, 2),
        (5, 2024, None, "Tanque", None, 1, 15, 0, 5, 1),
        (14, None, None, None, 2, 3, 70, 3, 16, 3),
        (14, None, None, None, None, 1, 30, 3, 0, 1),
        (15, None, None, None, None, 4, 100, 6, 16, 3),
    ]


def test_adjacent_voyages_do_not_overlap(spark, port):
    assert sorted_rows_of(conflicts.overlapping_voyages(spark, port)) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 1),
        (4, 0, 1),
    ]


def test_pareto_assigns_lower_class_to_vessel_starting_on_boundary(spark, port):
    expected = [
        (10, 2, 80, 1, 0.8, "A"),
        (11, 1, 15, 2, 0.95, "B"),
        (12, 1, 5, 3, 1.0, "C"),
    ]
    assert_same_rows(sorted_rows_of(fleet.vessel_revenue_pareto(spark, port)), expected)


def test_daily_snapshot_fills_date_gaps_and_excludes_negative_duration_voyages(
    spark, port
):
    assert sorted_rows_of(trends.daily_port_snapshot(spark, port)) == [
        (NEW_YEARS_EVE, 1, 0, 1, 2, 0, 0),
        (NEW_YEAR, 2, 1, 2, 5, 15, 15),
        (date(2024, 1, 2), 0, 0, 2, 5, 0, 15),
        (THIRD, 0, 2, 0, 0, 80, 95),
    ]


def test_imputes_missing_distances_with_origin_or_overall_lower_median(spark, port):
    assert sorted_rows_of(impute_distance(spark, port)) == [
        (1, 200, "overall"),
        *[(101, 100, "reported"), (102, 300, "reported"), (103, 200, "reported")],
        (104, 200, "origin"),
    ]


def test_source_conflicts_flags_differences_over_one_cent_and_missing_timestamps(
    spark, port
):
    may_1, may_2, may_3, may_4 = (may_datetime(day).date() for day in range(1, 5))
    assert sorted_rows_of(conflicts.source_conflicts(spark, port)) == [
        (2, may_2, may_2, may_3, may_4, 2, 0, Decimal(86), 0, 3),
        (6, may_1, None, may_3, may_3, 2, 0, Decimal(86), 0, 3),
    ]
