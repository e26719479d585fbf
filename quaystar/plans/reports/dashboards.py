"""Pre-aggregated tables that dashboards query instead of the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently, stage
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.spec import ForeignKey, TableReader
from quaystar.model.star import (
    ARRIVAL_FK,
    FACT,
    MEMBER_FKS,
    ORIGIN_FK,
    SKIPPER_FK,
    VESSEL_FK,
)
from quaystar.operators.relational import (
    aggregate,
    follow,
    alias_columns,
    project,
    union_all,
)
from quaystar.plans.reports.measures import (
    ALL_MEASURES,
    TRAFFIC_MEASURES,
    mean_hours,
    fact_aggregates,
    rollup_aggregates,
)
from quaystar.site import Site
from quaystar.sources.store import TableStore
from quaystar.sources.warehouse import Warehouse

# Each dataset groups by arrival year and one label. If a foreign key is given, the label comes from that dimension.
DATA_SETS = {
    "overview": ("NULL", None),
    "months": ("mes", None),
    "sea_states": ("estado_mar", None),
    "origin_countries": ("pais", ORIGIN_FK),
    "vessel_types": ("tipo", VESSEL_FK),
    "companies": ("nomeempresa", VESSEL_FK),
    "certifications": ("certificacao", SKIPPER_FK),
}
WAREHOUSE_VERSION_KEY = "warehouse_version"


def refresh_dashboards(
    store: TableStore, read_star: TableReader, version: int | None = None
) -> None:
    """Rebuild all datasets from one fact table scan and publish them together to keep them consistent.

    Facts with an unknown date or dimension member are counted under a null year or label, so every
    dataset reconciles with the full fact table.
    """
    keys = [fk.column for fk in MEMBER_FKS]
    facts = follow(read_star(FACT), ARRIVAL_FK, read_star, "ano", "mes", how="left")
    grains = [["ano", "mes", "estado_mar"], *[["ano", key] for key in keys]]
    summaries = facts.groupingSets(grains, *grains[0], *keys).agg(
        *alias_columns(fact_aggregates(*ALL_MEASURES))
    )
    totals = stage(summaries, "dashboard-totals").rows

    def build_dataset(label: str, fk: ForeignKey | None) -> DataFrame:
        if fk:
            return _compute_kpis(
                follow(
                    totals.dropna(subset=fk.column),
                    fk,
                    read_star,
                    how="left",
                    label=label,
                )
            )
        return _compute_kpis(
            project(
                totals.where(F.coalesce(*keys).isNull()), "*", label=f"string({label})"
            )
        )

    with store.change() as txn:
        txn.notes[WAREHOUSE_VERSION_KEY] = version
        run_concurrently(
            store.spark,
            *[
                partial(txn.replace, name, build_dataset(*spec))
                for name, spec in DATA_SETS.items()
            ],
        )


def _compute_kpis(totals: DataFrame) -> DataFrame:
    kpis = aggregate(
        totals,
        "ano",
        "label",
        **rollup_aggregates(*TRAFFIC_MEASURES),
        mean_hours=mean_hours(),
        containers_per_teu=safe_divide(F.sum("containers"), F.sum("teu")),
        rough_share=safe_divide(F.sum("rough_voyages"), F.sum("enriched_voyages")),
        enriched_share=safe_divide(F.sum("enriched_voyages"), F.sum("voyages")),
    )
    prior_year_revenue = F.max("revenue_eur").over(
        Window.partitionBy("label").orderBy("ano").rangeBetween(-1, -1)
    )
    return project(
        kpis,
        "*",
        year_on_year=F.when(
            F.isnotnull("ano"), safe_divide("revenue_eur", prior_year_revenue)
        ),
    )


@job
def dashboard_refresh(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Refresh the yearly dashboard KPIs, overall and by month, sea state, origin, fleet and crew.

    Return the stored rows of all datasets. The rebuild is skipped if the warehouse is unchanged since the last refresh.
    """
    ctx = Site(spark, place)
    store = ctx.output("dashboard_refresh")
    if ctx.settings.warehouse:
        warehouse = Warehouse.open(spark, ctx.settings.warehouse)
        if store.notes.get(WAREHOUSE_VERSION_KEY) != warehouse.version:
            refresh_dashboards(store, warehouse.table, warehouse.version)
    else:
        refresh_dashboards(store, ctx.star)
    return union_all(
        store.read(name).select(F.lit(name).alias("data_set"), "*")
        for name in DATA_SETS
    )
