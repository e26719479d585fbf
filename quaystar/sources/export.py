"""Read external warehouses for reporting or to seed a new warehouse.

An *export* is a folder with the fact and date tables; its other dimensions are derived from the operational tables.
A *published* warehouse consists of the five star schema tables in a relational database.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently
from quaystar.model.operational import (
    COMPANIES,
    VESSEL_COMPANY_FK,
    PORTS,
    SKIPPERS,
    VESSELS,
)
from quaystar.model.spec import Table, TableReader
from quaystar.model.star import D_LOCATION, D_SKIPPER, D_VESSEL, FACT, MEMBER_FKS
from quaystar.operators.dimensions import get_referenced_ids
from quaystar.operators.relational import project
from quaystar.operators.validation import conform_to_schema
from quaystar.sources.files import require_path
from quaystar.sources.jdbc import Database
from quaystar.sources.parquet import folder_tables, table_path
from quaystar.sources.warehouse import STORED_FACT, StarTransaction

# Maps each dimension to the operational table that holds its members in an export.
MEMBER_SOURCES = {D_VESSEL: VESSELS, D_SKIPPER: SKIPPERS, D_LOCATION: PORTS}

_LINK_BY_DIMENSION = {fk.parent: fk for fk in MEMBER_FKS}


def source_members(source: TableReader, dimension: Table) -> DataFrame:
    """Map all operational vessels, skippers or ports to their dimension schema. The source lacks skippers' ``sexo``."""
    if dimension is D_VESSEL:
        # Deduplicating on the join key lets the optimiser eliminate the join when no company column is selected.
        # Rebalancing afterwards lets adaptive execution handle skew from companies with very many vessels.
        companies = source(COMPANIES).dropDuplicates([COMPANIES.key]).hint("rebalance")
        return project(
            source(VESSELS).join(
                companies,
                F.col(VESSEL_COMPANY_FK.column) == F.col(COMPANIES.key),
                "left",
            ),
            "idbarco",
            nome="nomebarco",
            tipo="tipobarco",
            tamanho="tamanhobarco",
            pais="paisbarco",
            capacidadeteu="capacidadeteu",
            nomeempresa="nomeempresabarco",
        )
    if dimension is D_SKIPPER:
        return project(
            source(SKIPPERS),
            "idcondutor",
            nome="nomecondutor",
            sexo=F.lit(None).cast("string"),
            idade="idadecondutor",
            certificacao="certificacao",
        )
    if dimension is D_LOCATION:
        return source(PORTS)
    raise ValueError(f"the operational tables hold no members of {dimension.name}")


def exported_star(export: TableReader, only_used: bool) -> TableReader:
    """Return a reader for the five star schema tables of an export.

    ``only_used`` limits dimension members to those referenced by facts. Callers that join to the facts anyway can
    disable it to save a scan of the fact table.
    """

    def read_table(table: Table) -> DataFrame:
        if table not in _LINK_BY_DIMENSION:
            return export(table)
        members = source_members(export, table)
        if only_used:
            return members.join(
                get_referenced_ids(export(FACT), _LINK_BY_DIMENSION[table]),
                table.key,
                "left_semi",
            )
        return members

    return read_table


def read_published(spark: SparkSession, database: Database, table: Table) -> DataFrame:
    """Read a star schema table from a relational warehouse, trimming any fixed-width padding from ``sexo``."""
    df = database.read_table(spark, table)
    return df.withColumn("sexo", F.rtrim("sexo")) if table is D_SKIPPER else df


def copy_star(txn: StarTransaction, star: TableReader, tables: Iterable[Table]) -> None:
    """Copy tables from another warehouse into a new one as is, even if strings exceed their length limits."""

    def copy_table(table: Table) -> None:
        txn.replace(
            table.name,
            (
                conform_to_schema(star(table), STORED_FACT)
                if table is FACT
                else star(table)
            ),
        )

    run_concurrently(txn.spark, *[partial(copy_table, table) for table in tables])


def shallow_clone_export(
    txn: StarTransaction, folder: str, tables: Collection[Table]
) -> None:
    """Seed a temporary warehouse from an export, referencing its fact and date files without modifying them."""
    for table in set(tables) - MEMBER_SOURCES.keys():
        txn.create(table, adopt=require_path(txn.spark, table_path(folder, table)))
    star = exported_star(folder_tables(txn.spark, folder), only_used=True)
    copy_star(txn, star, MEMBER_SOURCES.keys() & tables)
