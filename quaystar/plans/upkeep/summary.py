"""Incrementally maintained monthly summary of arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.spec import Table, TableReader
from quaystar.model.star import ARRIVAL_FK, FACT
from quaystar.operators.relational import aggregate, follow
from quaystar.plans.loading.feed import reported_measures
from quaystar.plans.loading.restate import RESTATED_AT
from quaystar.plans.reports.measures import TRAFFIC_MEASURES, fact_aggregates
from quaystar.plans.staging.feeds import new_voyages
from quaystar.site import Site
from quaystar.sources.keyed import KeyedTable
from quaystar.sources.store import TableStore
from quaystar.sources.warehouse import Warehouse

# ``added_voyages`` counts the voyages added since the last full rebuild.
MONTHLY_SUMMARY = KeyedTable(
    Table(
        "monthly_summary",
        {
            "ano": "int",
            "mes": "int",
            "voyages": "bigint",
            "revenue_eur": "decimal(22,2)",
            "containers": "bigint",
            "weight_kg": "decimal(22,3)",
            "added_voyages": "bigint",
        },
    ),
    key=("ano", "mes"),
)
_LAST_LOAD_KEY = "covers_load_no"


def build_summary(store: TableStore, star: TableReader, load_no: int) -> None:
    """Rebuild the summary from all facts and record ``load_no`` as the last load included."""
    monthly_totals = aggregate(
        follow(star(FACT), ARRIVAL_FK, star, "ano", "mes"),
        "ano",
        "mes",
        **fact_aggregates(*TRAFFIC_MEASURES),
    )
    with store.change() as txn:
        MONTHLY_SUMMARY.replace(
            txn, monthly_totals.withColumn("added_voyages", F.lit(0))
        )
        txn.notes[_LAST_LOAD_KEY] = load_no


def merge_load(store: TableStore, facts: DataFrame, load_no: int) -> None:
    """Merge a load's facts into the summary, skipping loads that are already included.

    ``facts`` must have the arrival date's ``ano`` and ``mes`` columns. Only the affected months are written.
    """
    if load_no <= store.notes[_LAST_LOAD_KEY]:
        return
    monthly_totals = aggregate(
        facts,
        "ano",
        "mes",
        **fact_aggregates(*TRAFFIC_MEASURES),
        added_voyages=F.count("*"),
    )
    with store.change() as txn:
        MONTHLY_SUMMARY.accumulate(txn, monthly_totals)
        txn.notes[_LAST_LOAD_KEY] = load_no


def refresh_summary(store: TableStore, warehouse: Warehouse) -> None:
    """Merge all loads since the last refresh. A restatement modifies existing facts, so it forces a full rebuild."""
    last_load_no = store.notes.get(_LAST_LOAD_KEY)
    if last_load_no is None or warehouse.notes.get(RESTATED_AT, 0) > last_load_no:
        build_summary(store, warehouse.table, warehouse.version)
    else:
        new_facts = warehouse.facts_with_lineage().where(
            F.col("load_no") > last_load_no
        )
        merge_load(
            store,
            follow(new_facts, ARRIVAL_FK, warehouse.table, "ano", "mes"),
            warehouse.version,
        )


@job
def monthly_summary_refresh(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Refresh the monthly summary, writing only the months affected by new or late-arriving voyages.

    With a warehouse, merge its loads incrementally. With an export, aggregate the stored facts and then add the
    voyages that loading the feed would insert.
    """
    ctx = Site(spark, place)
    store = ctx.output("monthly_summary_refresh")
    if ctx.settings.warehouse:
        refresh_summary(store, Warehouse.open(spark, ctx.settings.warehouse))
    else:
        build_summary(store, ctx.star, load_no=0)
        fields = (
            "datapartida",
            "datachegada",
            "taxa",
            "numerocontentores",
            "peso",
            "capacidadeteu",
        )
        voyages = new_voyages(ctx.feed(VOYAGE_FEED), ctx.star(FACT), *fields)
        month_columns = {"ano": F.year("datachegada"), "mes": F.month("datachegada")}
        merge_load(
            store,
            voyages.withColumns({**reported_measures(), **month_columns}),
            load_no=1,
        )
    return MONTHLY_SUMMARY.read(store)
