"""Alternating incremental loads from the feed and the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.spec import Table
from quaystar.model.star import FACT, MEMBER_FKS
from quaystar.operators.dimensions import remap_ids
from quaystar.operators.relational import empty_dataframe, union_all
from quaystar.plans.loading.common import denormalize_facts
from quaystar.plans.loading.feed import load_feed_records, reported_measures
from quaystar.plans.loading.minted import remapped_ids_table, reassign_colliding_ids
from quaystar.plans.loading.relational import DAYS, load_operational_tables
from quaystar.site import Site
from quaystar.sources.warehouse import Warehouse


def _read_id_mappings(warehouse: Warehouse, dimension: Table) -> DataFrame:
    name = remapped_ids_table(dimension)
    return (
        warehouse.read(name)
        if name in warehouse
        else empty_dataframe(warehouse.spark, "old_id bigint, new_id bigint")
    )


@job
def renumber_feed_members(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Reassign feed member ids that collide with operational ids and update their facts. Return all mappings to date.

    Without a configured warehouse there are no feed members yet, so the feed is loaded first.
    """
    ctx = Site(spark, place)
    warehouse = ctx.warehouse()
    if not ctx.settings.warehouse:
        load_feed_records(warehouse, ctx.feed(VOYAGE_FEED), ctx.settings)
    reassign_colliding_ids(warehouse, ctx.source)
    return union_all(
        _read_id_mappings(warehouse, fk.parent).select(
            F.lit(fk.parent.name).alias("dimension"), "*"
        )
        for fk in MEMBER_FKS
    )


@job
def load_alternating_sources(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load the feed, resolve id collisions, then load the operational tables. Return all loaded facts.

    The feed takes precedence for voyages in both sources. Dimension members are never merged across sources, even if
    identical. ``keys_moved`` counts how many of a fact's three members were assigned a new id.
    """
    ctx = Site(spark, place)
    warehouse = ctx.warehouse()
    load_feed_records(warehouse, ctx.feed(VOYAGE_FEED), ctx.settings)
    reassign_colliding_ids(warehouse, ctx.source)
    load_operational_tables(warehouse, ctx.source, ctx.settings)
    facts = warehouse.facts_with_lineage(only_loaded=True).withColumn(
        "keys_moved", F.lit(0)
    )
    for fk in MEMBER_FKS:
        facts = remap_ids(
            facts,
            fk.column,
            _read_id_mappings(warehouse, fk.parent).select("new_id", "new_id"),
            "keys_moved",
        )
    name_columns = ("barco_nome", "barco_nomeempresa", "condutor_nome", "origem_cidade")
    fk_columns = [fk.column for fk in MEMBER_FKS]
    columns = [
        FACT.key,
        "source",
        *fk_columns,
        "keys_moved",
        *name_columns,
        *DAYS,
        *reported_measures(),
    ]
    return denormalize_facts(facts, warehouse.table).select(*columns)
