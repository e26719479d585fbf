"""Cluster related vessels using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import checkpoint, stage
from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.star import FACT, SKIPPER_FK, VESSEL_FK
from quaystar.operators.graph import connected_components, build_group_edges
from quaystar.operators.relational import (
    aggregate,
    attach_totals,
    join_lookup,
    union_all,
)
from quaystar.operators.similarity import link_similar_names
from quaystar.operators.validation import get_valid_records
from quaystar.site import Site


@job
def vessel_identity_clusters(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Cluster the feed's vessel natural keys to find duplicates caused by a misspelling, refit or type change.

    Two keys share an edge if they differ only in type, only in capacity, or only in name with an edit distance of
    one. The cluster ID is the lowest record number in the cluster.
    """
    key_columns = ("nome", "tipo", "capacidadeteu")
    key_stats = aggregate(
        get_valid_records(Site(spark, place).feed(VOYAGE_FEED), VOYAGE_FEED),
        fold("nomebarco").alias("nome"),
        fold("tipobarco").alias("tipo"),
        "capacidadeteu",
        records=F.count("*"),
        first_record=F.min("record_no"),
    )
    vessel_keys = stage(key_stats.where("nome <> ''"), "vessel-keys").rows
    edges = union_all(
        [
            build_group_edges(
                vessel_keys.select("first_record", "nome", "tipo"), "first_record"
            ),
            build_group_edges(
                vessel_keys.select("first_record", "nome", "capacidadeteu"),
                "first_record",
            ),
            link_similar_names(
                vessel_keys, "first_record", "nome", within=["tipo", "capacidadeteu"]
            ),
        ]
    )
    components = checkpoint(connected_components(vessel_keys, "first_record", edges))
    clusters = aggregate(
        components,
        "component",
        cluster_id=F.min("first_record"),
        cluster_keys=F.count("*"),
    )
    return join_lookup(components, clusters, ["component"]).select(
        *key_columns, "records", "cluster_id", "cluster_keys"
    )


@job
def crew_pools(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Group vessels that share skippers, directly or transitively, and return each vessel's pool and its size."""
    facts = Site(spark, place).star(FACT)
    assignments = aggregate(
        facts,
        F.col(VESSEL_FK.column).alias("idbarco"),
        SKIPPER_FK.column,
        voyages=F.count("*"),
    )
    assignments = stage(assignments, "postings").rows
    # All of a skipper's vessels are in the same pool, so attribute the skipper to one to avoid double counting.
    vessel_per_skipper = aggregate(
        assignments, SKIPPER_FK.column, idbarco=F.min("idbarco")
    )
    vessels = attach_totals(
        aggregate(assignments, "idbarco", voyages=F.sum("voyages")),
        "idbarco",
        aggregate(vessel_per_skipper, "idbarco", skippers=F.count("*")),
    )
    components = checkpoint(
        connected_components(
            vessels,
            "idbarco",
            build_group_edges(assignments.drop("voyages"), "idbarco"),
        )
    )
    pools = aggregate(
        components,
        "component",
        pool_id=F.min("idbarco"),
        pool_vessels=F.count("*"),
        pool_skippers=F.sum("skippers"),
        pool_voyages=F.sum("voyages"),
    )
    return join_lookup(
        components.select("component", "idbarco"), pools, ["component"]
    ).drop("component")
