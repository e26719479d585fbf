"""Individual steps that initialize, load and profile the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.star import DEPARTURE_FK, FACT, STAR_TABLES
from quaystar.operators.relational import aggregate, follow, union_all
from quaystar.plans.loading.feed import load_feed_records
from quaystar.plans.loading.relational import load_operational_tables
from quaystar.plans.reports.growth import summarise_history
from quaystar.site import Site
from quaystar.sources.warehouse import Warehouse


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each star schema table at the current warehouse version."""
    return union_all(
        aggregate(
            warehouse.table(table), table_name=F.lit(table.name), row_count=F.count("*")
        )
        for table in STAR_TABLES
    )


@job
def warehouse_init(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Create the five star schema tables, from the export if one exists, and return their row counts."""
    return table_row_counts(Site(spark, place).warehouse())


@job
def warehouse_append(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load the voyage feed and return each star schema table's row count before and after the load."""
    ctx = Site(spark, place)
    records = ctx.feed(VOYAGE_FEED)
    warehouse = ctx.warehouse()
    counts_before = table_row_counts(warehouse).toDF("table_name", "rows_before")
    load_feed_records(warehouse, records, ctx.settings)
    return counts_before.join(
        table_row_counts(warehouse).toDF("table_name", "rows_after"), "table_name"
    )


@job
def fact_insert_new(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load the operational tables and return the full fact table (existing and new rows), including its date keys."""
    ctx = Site(spark, place)
    warehouse = ctx.warehouse()
    load_operational_tables(warehouse, ctx.source, ctx.settings)
    return warehouse.table(FACT)


@job
def join_fact_departure(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Join each fact to its departure date and year, which the forecasts group by."""
    star = Site(spark, place).star
    return follow(star(FACT), DEPARTURE_FK, star, "datacompleta", "ano").select(
        FACT.key, "datacompleta", "ano"
    )


@job
def fact_count(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Count the voyages in the fact table."""
    return aggregate(Site(spark, place).star(FACT), total_voyages=F.count("*"))


@job
def history_span(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return the fact table's first and last departure years, and the year count used as the forecast's denominator."""
    return summarise_history(Site(spark, place).star).drop("total_voyages")
