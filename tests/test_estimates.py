"""Test sketches, samples and fitted forecasts against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from quaystar.model.feeds import VOYAGE_FEED
from quaystar.plans.quality.profile import (
    NAME_FIELDS,
    approx_feed_profile,
    approx_frequent_members,
)
from quaystar.plans.reports.approximate import (
    approx_active_fleet,
    approx_load_quantiles,
    stratified_fact_sample,
)
from quaystar.plans.reports.growth import seasonal_growth_forecast
from tests import datasets
from tests.compare import assert_same_rows, sorted_rows_of, sql_rows


def assert_close_counts(
    actual: list[tuple], exact: list[tuple], estimates: int
) -> None:
    for row, exact_row in zip(actual, exact, strict=True):
        assert row[:-estimates] == exact_row[:-estimates]
        assert row[-estimates:] == pytest.approx(
            exact_row[-estimates:], rel=0.05, abs=2
        )


def test_active_fleet(spark, any_data):
    exact = sql_rows("exact_active_fleet", any_data)
    assert_close_counts(
        sorted_rows_of(approx_active_fleet(spark, any_data)), exact, estimates=2
    )


def test_feed_profile(spark, any_data):
    exact = sql_rows("exact_feed_profile", any_data)
    assert_close_counts(
        sorted_rows_of(approx_feed_profile(spark, any_data)), exact, estimates=1
    )


def assert_finds_frequent_names(spark, data_dir) -> None:
    records = datasets.read_table(data_dir, VOYAGE_FEED.name)
    exact = Counter(
        (field, (record[field] or "").rstrip(" ").lower())
        for record in records
        for field in NAME_FIELDS
    )
    actual = {
        (field, name): count
        for field, name, count in approx_frequent_members(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if key[1] and count >= 0.002 * len(records)
    } <= actual.keys()
    for key, count in actual.items():
        assert key[1] and exact[key] >= 0.001 * len(records) >= abs(count - exact[key])


def test_frequent_members(spark, any_data):
    assert_finds_frequent_names(spark, any_data)


def test_saturated_sketches_merge_across_tasks_within_error_bounds(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("quaystar.operators.sketches.TASKS_PER_MERGE", 2)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    names = (
        f"regular {n % 500}" if n % 500 < 40 else f"stranger {n}" for n in range(80_000)
    )
    feed = [
        datasets.voyage_record(n, nomebarco=name, nomecondutor=None)
        for n, name in enumerate(names)
    ]
    data_dir = datasets.write_tables(tmp_path, voyage_feed=feed)
    assert_finds_frequent_names(spark, data_dir)
    exact = sql_rows("exact_feed_profile", data_dir)
    assert_close_counts(
        sorted_rows_of(approx_feed_profile(spark, data_dir)), exact, estimates=1
    )


def test_load_quantiles(spark, any_data):
    actual = sorted_rows_of(approx_load_quantiles(spark, any_data))
    for row, (*group, values) in zip(
        actual, sql_rows("sorted_load_amounts", any_data), strict=True
    ):
        assert row[:3] == (*group, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_stratified_sample_has_exact_sizes_and_is_uniform_and_deterministic(
    spark, any_data, request
):
    strata = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for row in sql_rows("sampling_frame", any_data):
        strata[row[1:3]].append(row)
    sample = sorted_rows_of(stratified_fact_sample(spark, any_data))
    for row in sample:
        samples_by_stratum[row[1:3]].append(row)
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, facts in strata.items():
        sample_size = min(len(facts), max(10, math.ceil(len(facts) / 20)))
        assert (
            len(set(samples_by_stratum[stratum]))
            == len(samples_by_stratum[stratum])
            == sample_size
        )
        for rank, row in enumerate(samples_by_stratum[stratum]):
            assert row[4:] == (len(facts), len(facts) / sample_size)
            assert abs(
                facts.index(row[:4]) / len(facts) - rank / sample_size
            ) <= 3 / math.sqrt(sample_size)
    request.getfixturevalue("spread_out")
    assert sorted_rows_of(stratified_fact_sample(spark, any_data)) == sample


def assert_forecasts_by_least_squares(spark, data_dir) -> None:
    counts = dict(sql_rows("monthly_departures", data_dir))
    expected = []
    if counts:
        months = np.arange(min(counts), max(counts) + 61)
        design_matrix = np.column_stack([months - months[0], np.eye(12)[months % 12]])
        history = [counts.get(month, 0) for month in months[:-60]]
        trend = design_matrix[-60:] @ np.linalg.lstsq(design_matrix[:-60], history)[0]
        forecast = (
            np.maximum(trend, 0)
            if len(history) >= 24
            else np.full(60, np.mean(history))
        )
        forecast_rows = zip(
            months[-60:].tolist(),
            forecast.tolist(),
            forecast.cumsum().tolist(),
            strict=True,
        )
        expected = [
            (month // 12, month % 12 + 1, n, total, total * 100 / 2**20)
            for month, n, total in forecast_rows
        ]
    assert_same_rows(
        sorted_rows_of(seasonal_growth_forecast(spark, data_dir)), expected
    )


def test_seasonal_forecast(spark, any_data):
    assert_forecasts_by_least_squares(spark, any_data)


@pytest.mark.parametrize("months", [1, 23, 24])
def test_seasonal_forecast_with_short_declining_history(spark, tmp_path, months):
    date_rows = [
        datasets.calendar_row(n, date(2020 + n // 12, n % 12 + 1, 1))
        for n in range(months)
    ]
    facts = [
        datasets.fact_row(100 * n + k, d_tempo_partida=n)
        for n in range(months)
        for k in range(40 - n)
        if n != 5
    ]
    assert_forecasts_by_least_squares(
        spark, datasets.write_tables(tmp_path, d_tempo=date_rows, f_viagem=facts)
    )
