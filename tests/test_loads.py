import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from quaystar.model.feeds import UNKNOWN_COMPANY, VOYAGE_FEED
from quaystar.model.star import (
    D_DATE,
    D_LOCATION,
    D_SKIPPER,
    D_VESSEL,
    FACT,
    STAR_TABLES,
)
from quaystar.operators.integrity import IntegrityError
from quaystar.operators.validation import conform_to_schema
from quaystar.plans.loading import backfill, build, common, feed, withdraw
from quaystar.plans.reports.growth import growth_forecast
from quaystar.plans.staging.extract import voyage_extract, voyage_extract_fanout
from quaystar.plans.staging.feeds import voyage_feed_rejects
from quaystar.settings import Settings
from quaystar.site import Site
from quaystar.sources.warehouse import Warehouse
from tests import datasets
from tests.compare import sorted_rows_of


def settings_for(data_dir, warehouse_dir, **overrides) -> Settings:
    feed_paths = {
        "voyage_feed": f"{data_dir}/voyages.csv",
        "enrichment_feed": f"{data_dir}/sea.csv",
    }
    return Settings(
        source=str(data_dir), warehouse=str(warehouse_dir), **feed_paths, **overrides
    )


def star_rows(spark, warehouse_dir) -> dict[str, list]:
    warehouse = Warehouse.open(spark, str(warehouse_dir))
    return {table.name: sorted_rows_of(warehouse.table(table)) for table in STAR_TABLES}


@pytest.fixture(scope="module")
def built(spark, harbour, tmp_path_factory) -> Settings:
    settings = settings_for(harbour, tmp_path_factory.mktemp("built"))
    build.load_all_sources(spark, settings)
    return settings


@pytest.fixture
def copy_of_built(built, tmp_path) -> Settings:
    return replace(
        built, warehouse=shutil.copytree(built.warehouse, f"{tmp_path}/warehouse")
    )


def test_star_schema_matches_hand_computed_rows(spark, built):
    star = star_rows(spark, built.warehouse)
    assert star[FACT.name] == [
        (1, 10, 5, 1, 1, 2, 60, 2, 300, 500, 48, 1, Decimal("120.5")),
        (2, 11, 5, 3, 3, 4, 0, 0, 0, 0, 48, 2, 50),
        (100, 12, 5, 1, 5, 6, Decimal("1.08"), 0, 0, 800, -48, 5, 4000),
        (
            101,
            12,
            6,
            4,
            4,
            5,
            Decimal("86.43"),
            3,
            Decimal("1500.25"),
            800,
            72,
            None,
            Decimal("310.3"),
        ),
        (102, 10, 6, 3, 7, 8, Decimal("8.6"), 1, 10, 500, 24, None, None),
    ]
    days = "2023-06-30 2023-07-02 2024-02-28 2024-03-01 2024-03-04 2024-03-02 2024-12-31 2025-01-01"
    assert [row[:2] for row in star[D_DATE.name]] == list(
        enumerate(map(date.fromisoformat, days.split()), start=1)
    )
    assert [(row[1], *row[4:]) for row in star[D_VESSEL.name]] == [
        ("Aurora", "Portugal", 500, "Atlântico"),
        ("Boreal", "Noruega", None, "Atlântico"),
        ("Delta", "França", 800, UNKNOWN_COMPANY),
    ]
    assert star[D_SKIPPER.name][1:] == [(6, "Alex", "M", 41, "A")]
    assert [row[:2] for row in star[D_LOCATION.name]] == [
        (1, "Vigo"),
        (3, "Porto"),
        (4, "Brest"),
    ]
    assert growth_forecast(spark, built).collect() == [
        (5, 2023, 2024, 2, 2.5, 12.5, 1250 / 2**20)
    ]


def test_audit_accounts_for_every_input_row(spark, built):
    warehouse = Warehouse.open(spark, built.warehouse)
    assert [row[1:] for row in sorted_rows_of(warehouse.read(common.AUDIT_TABLE))] == [
        ("relational", 2, 2, 0, 0, 0, 0),
        ("feed", 6, 3, 2, 0, 0, 1),
        ("enrichment", 7, 0, 0, 5, 1, 1),
    ]
    rejected = (
        warehouse.read("rejected_voyage_feed")
        .select("position", "nomebarco", "faults")
        .collect()
    )
    assert rejected == [(6, "Gaivota", [("datapartida", "30/02/2024", "malformed")])]


def test_container_and_fee_join_fanout_inflates_both_sums(spark, harbour):
    assert sorted_rows_of(voyage_extract_fanout(spark, harbour))[0] == (
        1,
        2,
        3,
        2,
        300,
        60,
        900,
        120,
    )


def test_load_is_idempotent(spark, built, copy_of_built):
    build.load_all_sources(spark, copy_of_built)
    assert star_rows(spark, copy_of_built.warehouse) == star_rows(
        spark, built.warehouse
    )
    assert (
        Warehouse.open(spark, copy_of_built.warehouse)
        .read("rejected_enrichment_feed")
        .count()
        == 1
    )


def test_incremental_load_matches_full_load_regardless_of_partitioning(
    spark, awkward, tmp_path, request
):
    feed_df = Site(spark, awkward).feed(VOYAGE_FEED)
    feed.load_feed_records(
        Warehouse.open_or_create(spark, f"{tmp_path}/whole"), feed_df
    )
    request.getfixturevalue("spread_out")
    for batch_filter in ("record_no < 0", "record_no >= 0"):
        feed.load_feed_records(
            Warehouse.open_or_create(spark, f"{tmp_path}/pieces"),
            feed_df.where(batch_filter),
        )
    assert star_rows(spark, tmp_path / "pieces") == star_rows(spark, tmp_path / "whole")


def test_withdraw_delivery_removes_its_rows_and_is_idempotent(spark, tmp_path):
    good_delivery = date(2024, 6, 3)
    bad_delivery = date(2024, 6, 10)
    later_delivery = date(2024, 6, 17)
    records = [
        datasets.voyage_record(1, good_delivery),
        datasets.voyage_record(
            2, bad_delivery, nomebarco="Wrong", datachegada="9/9/2024"
        ),
        datasets.voyage_record(3, bad_delivery, cidade_origem="Nowhere"),
        datasets.voyage_record(4, later_delivery, idviagem="2", nomebarco="Right"),
    ]
    datasets.write_tables(
        tmp_path,
        voyage_feed=records,
        enrichment_feed=[(1, later_delivery, "2", "calmo", "70")],
    )
    settings = Settings(data=str(tmp_path), warehouse=f"{tmp_path}/star")
    build.load_all_sources(spark, settings)
    for delivery in (None, bad_delivery):
        facts_df = withdraw.withdraw_delivery(
            spark, replace(settings, delivery=delivery)
        )
        assert [row[:4] for row in sorted_rows_of(facts_df)] == [
            (1, "kept", 1, "delta"),
            (2, "replaced", 4, "right"),
            (3, "deleted", None, None),
        ]
        star = star_rows(spark, settings.warehouse)
        assert [(row[0], row[-1]) for row in star[FACT.name]] == [(1, None), (2, 70)]
        assert [row[:2] for row in star[D_VESSEL.name]] == [(1, "Delta"), (3, "Right")]
        assert (len(star[D_LOCATION.name]), len(star[D_DATE.name])) == (1, 2)


def test_home_port_and_status_collation_are_configurable(spark, tmp_path):
    voyage = (1, None, None, "Concluída", 1, 3, 10, 5)
    settings = Settings(
        data=str(datasets.write_harbour(tmp_path, viagem=[voyage])), home_port="PORTO"
    )
    assert voyage_extract(spark, settings).count() == 0
    assert (
        voyage_extract(
            spark, replace(settings, status_collation="UNICODE_CI_AI")
        ).count()
        == 1
    )


def test_resumed_backfill_matches_uninterrupted_backfill(spark, harbour, tmp_path):
    source = Site(spark, harbour).source
    expected_df = backfill.backfill(
        Warehouse.open_or_create(spark, f"{tmp_path}/whole"), source
    )
    with pytest.raises(backfill.BackfillStopped):
        stopped = Warehouse.open_or_create(spark, f"{tmp_path}/stopped")
        backfill.backfill(
            stopped, source, should_stop=lambda pending_years: pending_years == [2024]
        )
    resumed = Warehouse.open(spark, f"{tmp_path}/stopped")
    committed_paths = resumed.paths(FACT.name)
    assert (resumed.table(FACT).count(), resumed.table(D_VESSEL).count()) == (1, 1)
    assert sorted_rows_of(backfill.backfill(resumed, source)) == sorted_rows_of(
        expected_df
    )
    assert resumed.paths(FACT.name)[:1] == committed_paths
    assert star_rows(spark, tmp_path / "stopped") == star_rows(
        spark, tmp_path / "whole"
    )


def test_facts_with_unresolved_or_duplicate_keys_fail_integrity_checks(
    spark, copy_of_built
):
    warehouse = Warehouse.open(spark, copy_of_built.warehouse)
    invalid_facts = {
        "2 violations": datasets.fact_row(7),
        "null key": datasets.fact_row(7, d_tempo_chegada=None),
    }
    for expected_error, fact in invalid_facts.items():
        with pytest.raises(
            IntegrityError, match=expected_error
        ), warehouse.change() as txn:
            common.insert_facts(
                txn,
                spark.createDataFrame([fact], FACT.schema),
                common.LoadReport("test", 1),
            )
    with warehouse.change() as txn:
        txn.add_facts(warehouse.table(FACT), "test")
    with pytest.raises(IntegrityError, match="primary keys: 5 violations"):
        build.verify_star(warehouse)


@pytest.mark.parametrize(
    "column", ["repeat('x', 513) AS nome", "123456789.0 AS tamanho"]
)
def test_overflowing_values_raise_instead_of_becoming_null(spark, configure, column):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        conform_to_schema(spark.range(1).selectExpr(column), D_VESSEL).collect()
