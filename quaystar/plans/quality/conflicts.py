"""Checks for input conflicts that the loads resolve silently or do not detect."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.operational import VOYAGE_SKIPPER_FK, VOYAGE_VESSEL_FK, VOYAGES
from quaystar.model.star import FACT
from quaystar.operators.intervals import count_overlaps
from quaystar.operators.relational import aggregate, project
from quaystar.operators.validation import parse_records
from quaystar.plans.staging.extract import (
    TOTALS,
    completed_voyages,
    extract_voyages,
    fan_out_totals,
    with_totals,
)
from quaystar.plans.staging.feeds import deduplicate_voyages
from quaystar.site import Site

# Converting a fee to euros can introduce a one-cent rounding difference.
REVENUE_TOLERANCE = Decimal("0.01")

_DELTA_COLUMNS = ("containers_gained", "weight_gained_kg", "revenue_gained_eur")


@job
def source_conflicts(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find voyages whose dates, container count or revenue differ between the feed and the operational tables."""
    ctx = Site(spark, place)
    feed_voyages = deduplicate_voyages(
        ctx.feed(VOYAGE_FEED), "datapartida", "datachegada", "numerocontentores", "taxa"
    )
    source_voyages = project(
        ctx.source(VOYAGES),
        VOYAGES.key,
        departed=F.to_date("datapartida"),
        arrived=F.to_date("datachegada"),
    )
    comparison = project(
        with_totals(feed_voyages.join(source_voyages, VOYAGES.key), ctx.source),
        VOYAGES.key,
        feed_departure="datapartida",
        source_departure="departed",
        feed_arrival="datachegada",
        source_arrival="arrived",
        feed_containers=F.col("numerocontentores").cast("bigint"),
        source_containers="num_contentores",
        feed_revenue_eur="taxa",
        source_revenue_eur="receita_taxas_eur",
    )
    mismatches = [
        F.expr("feed_departure IS DISTINCT FROM source_departure"),
        F.expr("feed_arrival IS DISTINCT FROM source_arrival"),
        F.expr("feed_containers <> source_containers"),
        F.expr("abs(feed_revenue_eur - source_revenue_eur)") > REVENUE_TOLERANCE,
    ]
    return comparison.withColumn(
        "conflicts", sum(mismatch.cast("int") for mismatch in mismatches)
    ).where("conflicts > 0")


def detect_fact_drift(facts: DataFrame, voyage_totals: DataFrame) -> DataFrame:
    """Return facts whose totals differ from their operational voyage, with the deltas and likely cause.

    The cause is ``inflated`` if the stored totals exactly match a container-by-fee join fan-out,
    ``late_bookings`` if the source totals have only increased since the load, and ``unexplained`` otherwise.
    """
    stored_totals = project(facts, FACT.key, stored=F.struct(*TOTALS))
    fan_out_matches = [
        F.col(f"stored.{total}") == inflated_total
        for total, inflated_total in fan_out_totals().items()
    ]
    deltas = {
        name: F.col(total) - F.col(f"stored.{total}")
        for name, total in zip(_DELTA_COLUMNS, TOTALS, strict=True)
    }
    cause = (
        F.when(
            reduce(and_, fan_out_matches) & (deltas["containers_gained"] == 0),
            "inflated",
        )
        .when(reduce(and_, [delta >= 0 for delta in deltas.values()]), "late_bookings")
        .otherwise("unexplained")
    )
    is_unchanged = reduce(and_, [delta.eqNullSafe(0) for delta in deltas.values()])
    return project(
        voyage_totals.join(stored_totals, FACT.key).where(~is_unchanged),
        FACT.key,
        **deltas,
        cause=cause,
    )


@job
def stored_fact_drift(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report drift between stored facts and operational totals, showing what a restatement would change and why."""
    ctx = Site(spark, place)
    return detect_fact_drift(ctx.star(FACT), extract_voyages(ctx.source, ctx.settings))


@job
def legacy_fact_drift(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report drift between legacy warehouse facts and operational voyages of any status, with the likely cause."""
    ctx = Site(spark, place)
    return detect_fact_drift(
        ctx.legacy_facts(), with_totals(ctx.source(VOYAGES), ctx.source)
    )


@job
def feed_resend_conflicts(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find duplicate voyages in the feed and count the resends that differ from the retained record.

    Records are first grouped into distinct versions to avoid pairwise comparisons.
    """
    payload_exprs = [
        f"coalesce(raw.{field}, '')"
        for field in VOYAGE_FEED.columns
        if field != VOYAGE_FEED.key
    ]
    record_versions = aggregate(
        parse_records(Site(spark, place).feed(VOYAGE_FEED), VOYAGE_FEED).where("sound"),
        "idviagem",
        "taxa",
        *map(F.expr, payload_exprs),
        copies=F.count("*"),
        first_no=F.min("record_no"),
        last_no=F.max("record_no"),
    )
    return aggregate(
        record_versions,
        "idviagem",
        records=F.sum("copies"),
        first_record_no=F.min("first_no"),
        last_record_no=F.max("last_no"),
        differing_records=F.sum("copies") - F.min_by("copies", "first_no"),
        first_revenue_eur=F.min_by("taxa", "first_no"),
        last_revenue_eur=F.max_by("taxa", "last_no"),
    ).where("records > 1")


@job
def overlapping_voyages(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find completed voyages that overlap in time for the same vessel or skipper, with overlap counts."""
    ctx = Site(spark, place)
    voyages = completed_voyages(ctx.source, ctx.settings).where(
        "datachegada > datapartida"
    )
    counts = count_overlaps(
        voyages,
        VOYAGES.key,
        "datapartida",
        "datachegada",
        [VOYAGE_VESSEL_FK.column, VOYAGE_SKIPPER_FK.column],
    )
    overlaps = counts.toDF(VOYAGES.key, "vessel_overlaps", "skipper_overlaps")
    return overlaps.where("vessel_overlaps + skipper_overlaps > 0")
