"""Individual steps of the operational load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.functions.dates import elapsed_hours
from quaystar.jobs import DataLocation, job
from quaystar.model.operational import (
    CONTAINERS,
    FEES,
    SKIPPERS,
    DESTINATION_PORT_FK,
    VOYAGES,
)
from quaystar.model.spec import Table
from quaystar.model.star import FACT
from quaystar.operators.relational import (
    attach_totals,
    fill_zero,
    follow,
    filter_new_rows,
    project,
)
from quaystar.operators.validation import conform_to_schema
from quaystar.plans.loading import relational
from quaystar.plans.staging import extract
from quaystar.site import Site

_LOADED_MEASURES = (*extract.TOTALS, "teu_total", "duracao_viagem_horas")


@job
def filter_completed(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return operational voyages with a completed status."""
    ctx = Site(spark, place)
    return extract.completed_voyages(ctx.source, ctx.settings)


@job
def filter_destination(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return operational voyages to the home port, regardless of status, with the city as spelled in the source."""
    ctx = Site(spark, place)
    voyages = follow(
        ctx.source(VOYAGES), DESTINATION_PORT_FK, ctx.source, cidade_destino="cidade"
    )
    home_port_voyages = voyages.where(
        extract.is_home_port("cidade_destino", ctx.settings)
    )
    return home_port_voyages.select(VOYAGES.key, "status", "cidade_destino")


@job
def join_origin_destination(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Inner-join operational voyages to their origin and destination ports, adding each port's city and country."""
    source = Site(spark, place).source
    port_columns = [
        f"{attribute}_{role}"
        for role in ("origem", "destino")
        for attribute in ("id", "cidade", "pais")
    ]
    return extract.with_ports(source(VOYAGES), source).select(
        VOYAGES.key, *port_columns
    )


@job
def flatten_vessel_company(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Inner-join operational vessels to their company, adding the company name."""
    return extract.vessels_with_company(Site(spark, place).source)


@job
def join_vessel_skipper(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Inner-join operational voyages to their vessel, company and skipper, adding the attributes of each."""
    source = Site(spark, place).source
    return extract.with_vessel_and_skipper(source(VOYAGES), source).select(
        VOYAGES.key,
        "idbarco",
        *extract.VESSEL_COLUMNS,
        "idcondutor",
        *extract.SKIPPER_COLUMNS,
    )


@job
def project_rename(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Select the extract's 20 descriptive columns without reading containers or fees."""
    ctx = Site(spark, place)
    return extract.denormalized_voyages(ctx.source, ctx.settings).select(
        *extract.VOYAGE_COLUMNS
    )


def _measure_per_voyage(ctx: Site, totals: DataFrame, measure: str) -> DataFrame:
    return attach_totals(ctx.source(VOYAGES), VOYAGES.key, totals).select(
        VOYAGES.key, measure
    )


@job
def container_count(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Count distinct containers per operational voyage."""
    ctx = Site(spark, place)
    return _measure_per_voyage(
        ctx, extract.container_totals(ctx.source(CONTAINERS)), "num_contentores"
    )


@job
def container_weight(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Sum container weight per operational voyage."""
    ctx = Site(spark, place)
    return _measure_per_voyage(
        ctx,
        extract.container_totals(ctx.source(CONTAINERS)),
        "peso_total_contentores_kg",
    )


@job
def fee_revenue(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Sum fees per operational voyage."""
    ctx = Site(spark, place)
    return _measure_per_voyage(
        ctx, extract.fee_totals(ctx.source(FEES)), "receita_taxas_eur"
    )


@job
def left_join_children(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return container and fee row counts and totals for each operational voyage, defaulting to zero."""
    source = Site(spark, place).source
    voyages = extract.with_totals(source(VOYAGES), source)
    return voyages.select(VOYAGES.key, "container_rows", "fee_rows", *extract.TOTALS)


@job
def duration_hours(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each operational voyage's timestamps and duration in whole hours (null if either timestamp is missing)."""
    time_columns = ("datapartida", "datachegada")
    return project(
        Site(spark, place).source(VOYAGES),
        VOYAGES.key,
        *time_columns,
        hours=elapsed_hours(*time_columns),
    )


@job
def anti_join_loaded(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return operational voyages that are not yet in the fact table."""
    ctx = Site(spark, place)
    return filter_new_rows(ctx.source(VOYAGES), ctx.star(FACT), FACT.key)


@job
def conform_types(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Cast the measures of extracted, non-quarantined voyages to the fact table's column types."""
    ctx = Site(spark, place)
    voyages = relational.screen_voyages(ctx.source, ctx.star(FACT), ctx.settings).where(
        relational.FIT
    )
    return conform_to_schema(
        voyages,
        Table(
            FACT.name,
            {name: FACT.columns[name] for name in (FACT.key, *_LOADED_MEASURES)},
        ),
    )


@job
def fill_zero_measures(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return the stored facts' revenue, cargo, capacity and duration with nulls replaced by 0, as a load would write them."""
    return fill_zero(
        Site(spark, place).star(FACT).select(FACT.key, *_LOADED_MEASURES),
        _LOADED_MEASURES,
    )


@job
def impute_category(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return the sex that a load would impute for each operational skipper."""
    return project(
        Site(spark, place).source(SKIPPERS),
        SKIPPERS.key,
        sexo=relational.skipper_sex(SKIPPERS.key),
    )
