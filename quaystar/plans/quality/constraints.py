"""Checks for key and column type constraints that a relational warehouse enforces but Parquet does not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.operational import (
    VOYAGE_FK,
    COMPANIES,
    CONTAINERS,
    FEES,
    ORIGIN_PORT_FK,
    PORTS,
    VOYAGE_SKIPPER_FK,
    VOYAGE_VESSEL_FK,
    SKIPPERS,
    VESSELS,
    VOYAGES,
)
from quaystar.model.spec import Table
from quaystar.model.star import (
    ARRIVAL_FK,
    DEPARTURE_FK,
    FACT,
    ORIGIN_FK,
    SKIPPER_FK,
    STAR_TABLES,
    TEXT_LIMIT,
    VESSEL_FK,
)
from quaystar.operators.integrity import (
    find_key_violations,
    find_null_violations,
    find_orphan_keys,
)
from quaystar.operators.relational import aggregate, project, union_all
from quaystar.operators.validation import violates_schema, parse_field
from quaystar.plans.staging.extract import completed_voyages
from quaystar.site import Site
from quaystar.sources.export import MEMBER_SOURCES

# Maps each required foreign key of the fact table to its operational source column.
KEY_SOURCES = {
    VESSEL_FK.column: VOYAGE_VESSEL_FK.column,
    SKIPPER_FK.column: VOYAGE_SKIPPER_FK.column,
    ORIGIN_FK.column: ORIGIN_PORT_FK.column,
    DEPARTURE_FK.column: "datapartida",
    ARRIVAL_FK.column: "datachegada",
}


def _table_aliases(ctx: Site) -> dict[str, str]:
    """Map dimension names to the operational tables that back them in an export. Empty for a warehouse."""
    return (
        {}
        if ctx.settings.warehouse
        else {
            dimension.name: source.name for dimension, source in MEMBER_SOURCES.items()
        }
    )


@job
def check_primary_keys(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find null and duplicate keys in the star schema, the member and container tables, and ``staged_facts``.

    ``staged_facts`` simulates appending all completed voyages and feed records to the facts without validation.
    """
    ctx = Site(spark, place)
    aliases = _table_aliases(ctx)
    keys = {
        table.name: ctx.source(table).select(table.key)
        for table in (VESSELS, SKIPPERS, PORTS, CONTAINERS)
    }
    keys |= {
        table.name: ctx.star(table).select(table.key)
        for table in STAR_TABLES
        if table.name not in aliases
    }
    keys["staged_facts"] = union_all(
        [
            keys[FACT.name],
            completed_voyages(ctx.source, ctx.settings).select(VOYAGES.key),
            project(
                ctx.feed(VOYAGE_FEED),
                idviagem=parse_field(VOYAGE_FEED, VOYAGE_FEED.key),
            ),
        ]
    )
    return find_key_violations(keys)


@job
def check_not_null(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find stored facts and completed voyages with a null in any of the fact table's five required foreign keys."""
    ctx = Site(spark, place)
    voyages = project(
        completed_voyages(ctx.source, ctx.settings), VOYAGES.key, **KEY_SOURCES
    )
    tables = {FACT: ctx.star(FACT), VOYAGES: voyages}
    return union_all(
        find_null_violations(table.name, df, table.key, KEY_SOURCES)
        for table, df in tables.items()
    )


@job
def check_foreign_keys(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find orphan foreign keys in the star schema and operational tables, with a row count for each."""
    ctx = Site(spark, place)

    def read_table(table: Table) -> DataFrame:
        return ctx.star(table) if table in STAR_TABLES else ctx.source(table)

    orphans = find_orphan_keys(
        {
            table: read_table(table)
            for table in (FACT, VOYAGES, VESSELS, CONTAINERS, FEES)
        },
        read_table,
    )
    aliases = _table_aliases(ctx)
    return orphans.replace(aliases, subset="parent_table") if aliases else orphans


@job
def check_column_limits(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find operational strings and voyage totals that exceed warehouse column limits, with their length or sum."""
    read_source = Site(spark, place).source

    def find_length_violations(table: Table) -> DataFrame:
        lengths = project(
            read_source(table),
            row_id=table.key,
            **{column: F.length(column) for column in table.text_columns},
        )
        unpivoted = lengths.unpivot(
            "row_id", table.text_columns, "column_name", "found"
        )
        return unpivoted.where(F.col("found") > TEXT_LIMIT).withColumn(
            "table_name", F.lit(table.name)
        )

    def find_total_overflows(
        child_table: Table, amount_column: str, measure: str
    ) -> DataFrame:
        totals = aggregate(
            read_source(child_table),
            F.col(VOYAGE_FK.column).alias(VOYAGES.key),
            **{measure: F.sum(amount_column)},
        )
        overflows = totals.where(violates_schema(FACT, measure)).join(
            read_source(VOYAGES), VOYAGES.key
        )
        label_columns = {
            "table_name": F.lit(VOYAGES.name),
            "column_name": F.lit(measure),
        }
        return project(overflows, **label_columns, row_id=VOYAGES.key, found=measure)

    violations = [
        *map(find_length_violations, (VESSELS, COMPANIES, SKIPPERS, PORTS)),
        find_total_overflows(FEES, "valor", "receita_taxas_eur"),
        find_total_overflows(CONTAINERS, "pesocontentor", "peso_total_contentores_kg"),
    ]
    return union_all(violations).select(
        "table_name", "row_id", "column_name", F.col("found").cast("decimal(24,3)")
    )
