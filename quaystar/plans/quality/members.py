"""Checks for surrogate key collisions and ambiguous natural keys in the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.operational import VOYAGES
from quaystar.model.spec import ForeignKey
from quaystar.model.star import FACT, MEMBER_FKS
from quaystar.operators.dimensions import find_duplicate_natural_keys
from quaystar.operators.relational import aggregate, attach_totals, project, union_all
from quaystar.plans.loading.feed import preview_new_members
from quaystar.plans.quality.constraints import KEY_SOURCES
from quaystar.site import Site
from quaystar.sources.export import source_members


def _with_reference_counts(
    members: DataFrame,
    fk: ForeignKey,
    child_df: DataFrame,
    fk_column: str,
    count_column: str,
) -> DataFrame:
    """Add each member's dimension name and the number of ``child_df`` rows that reference it via ``fk_column``."""
    reference_counts = aggregate(
        child_df, F.col(fk_column).alias("member_id"), **{count_column: F.count("*")}
    )
    return attach_totals(members, "member_id", reference_counts).select(
        F.lit(fk.parent.name).alias("dimension"), "*"
    )


@job
def minted_id_collisions(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find surrogate keys a feed load would generate that collide with operational IDs, and count voyages at risk.

    Run this before a feed load. If there are collisions, set ``key_floor`` above the operational IDs.
    """
    ctx = Site(spark, place)

    def find_collisions(fk: ForeignKey, new_members: DataFrame) -> DataFrame:
        dimension = fk.parent
        name_column = dimension.natural_key[0]
        existing_members = project(
            source_members(ctx.source, dimension),
            member_id=dimension.key,
            source_name=name_column,
        )
        collisions = project(
            new_members, member_id=dimension.key, feed_name=name_column
        ).join(existing_members, "member_id")
        return _with_reference_counts(
            collisions,
            fk,
            ctx.source(VOYAGES),
            KEY_SOURCES[fk.column],
            "voyages_at_risk",
        )

    new_members_by_fk = preview_new_members(
        ctx.feed(VOYAGE_FEED), ctx.stored, ctx.settings
    )
    return union_all(
        find_collisions(fk, new_members)
        for fk, new_members in new_members_by_fk.items()
    )


@job
def ambiguous_natural_keys(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find stored members that share a natural key, with their fact counts and the one a name lookup resolves to."""
    read_star = Site(spark, place).stored
    return union_all(
        _with_reference_counts(
            find_duplicate_natural_keys(read_star(fk.parent), fk.parent),
            fk,
            read_star(FACT),
            fk.column,
            "facts",
        )
        for fk in MEMBER_FKS
    )
