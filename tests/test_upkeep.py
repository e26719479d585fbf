from datetime import date

from quaystar.model.feeds import ENRICHMENT_FEED
from quaystar.model.star import FACT
from quaystar.plans.loading.feed import load_feed_records
from quaystar.plans.quality.conflicts import stored_fact_drift
from quaystar.plans.upkeep.enrichment import (
    PENDING_TABLE,
    enrichment_pending,
    store_pending,
    replay_pending,
)
from quaystar.plans.upkeep.summary import monthly_summary_refresh
from quaystar.settings import Settings
from quaystar.sources.store import TableStore
from quaystar.sources.warehouse import Warehouse
from tests import datasets
from tests.compare import sorted_rows_of


def test_pending_reports_persist_across_deliveries_and_do_not_overwrite_newer_reports(
    spark, tmp_path
):
    def make_reports_df(*rows: tuple):
        records = [
            (record_no, date(2024, 6, 3), voyage_id, "calmo", km)
            for record_no, voyage_id, km in rows
        ]
        return spark.createDataFrame(records, ENRICHMENT_FEED.schema)

    warehouse = Warehouse.open_or_create(spark, f"{tmp_path}/w")
    store = TableStore(spark, f"{tmp_path}/o")
    store_pending(
        store, make_reports_df((1, "1", "10"), (2, "2", "20")), warehouse.table(FACT)
    )
    store_pending(store, make_reports_df((3, "3", "30")), warehouse.table(FACT))
    fact_rows = [datasets.fact_row(1, distancia_km=None), datasets.fact_row(2)]
    with warehouse.change() as transaction:
        transaction.add_facts(spark.createDataFrame(fact_rows, FACT.schema), "test")
    replay_pending(store, warehouse)
    assert sorted_rows_of(warehouse.table(FACT).select("idviagem", "distancia_km")) == [
        (1, 10),
        (2, 500),
    ]
    assert sorted_rows_of(store.read(PENDING_TABLE).select("idviagem")) == [(3,)]


def test_pending_reports_handle_out_of_order_and_duplicate_deliveries(spark, tmp_path):
    june, july = date(2024, 6, 3), date(2024, 7, 1)
    june_records = [
        (1, june, "1", "calmo", "10"),
        (2, june, "1", "calmo", "20"),
        (3, june, "2", "calmo", "5"),
    ]
    july_records = [(4, july, "1", "agitado", "30")]
    settings = Settings(data=str(tmp_path), output=f"{tmp_path}/o")

    def process_delivery(records: list, *fact_rows: tuple) -> list:
        datasets.write_harbour(
            tmp_path, enrichment_feed=records, f_viagem=list(fact_rows)
        )
        return sorted_rows_of(enrichment_pending(spark, settings))

    assert process_delivery(july_records) == [(1, 1, july, 4, 4, 30, True)]
    assert process_delivery(june_records) == [
        (1, 3, june, 4, 4, 30, True),
        (2, 1, june, 3, 2, 5, True),
    ]
    assert process_delivery(june_records, datasets.fact_row(2)) == [
        (1, 3, june, 4, 4, 30, True)
    ]


def test_drift_distinguishes_inflated_sums_from_late_bookings(spark, tmp_path):
    def get_drift_causes(**overrides) -> list[str]:
        defaults = {
            "receita_taxas_eur": 60,
            "num_contentores": 2,
            "peso_total_contentores_kg": 300,
        }
        data_dir = datasets.write_harbour(
            tmp_path, f_viagem=[datasets.fact_row(1, **defaults | overrides)]
        )
        return [row.cause for row in stored_fact_drift(spark, data_dir).collect()]

    assert get_drift_causes() == []
    assert get_drift_causes(receita_taxas_eur=120, peso_total_contentores_kg=900) == [
        "inflated"
    ]
    assert get_drift_causes(receita_taxas_eur=30) == ["late_bookings"]
    assert get_drift_causes(num_contentores=None) == ["unexplained"]
