"""Dry-run audit of the relational, voyage feed and enrichment loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import checkpoint
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, VOYAGE_FEED
from quaystar.model.star import FACT
from quaystar.operators.relational import aggregate, join_lookup, project, union_all
from quaystar.operators.validation import parse_records
from quaystar.plans.loading import relational
from quaystar.site import Site

OUTCOMES = ("inserted", "skipped", "updated", "unmatched", "rejected")


def _count_outcomes(source_name: str, df: DataFrame, outcome: Column) -> DataFrame:
    counts = {name: F.count_if(F.col("outcome") == name) for name in OUTCOMES}
    return aggregate(
        df.select(outcome.alias("outcome")),
        source=F.lit(source_name),
        rows_read=F.count("*"),
        **counts,
    )


def audit_voyage_feed(records: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Return one row of outcome counts for the voyage feed.

    A record, valid or not, is skipped if its voyage is in ``loaded_keys`` or has an earlier valid record.
    """
    parsed = checkpoint(
        parse_records(records, VOYAGE_FEED).select("record_no", FACT.key, "sound")
    )
    voyages = aggregate(
        parsed, FACT.key, first_sound=F.min(F.when(F.col("sound"), F.col("record_no")))
    )
    outcome = F.expr(
        "CASE WHEN loaded OR first_sound < record_no THEN 'skipped' WHEN sound THEN 'inserted' ELSE 'rejected' END"
    )
    return _count_outcomes(
        VOYAGE_FEED.name,
        join_lookup(parsed, voyages.join(loaded_keys, FACT.key, "left"), [FACT.key]),
        outcome,
    )


def audit_enrichment_feed(records: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Return one row of outcome counts for the enrichment feed.

    Every valid record whose voyage is in ``loaded_keys`` counts as an update, including duplicates.
    """
    parsed = project(
        parse_records(records, ENRICHMENT_FEED), "sound", idviagem=ENRICHMENT_FEED.key
    )
    outcome = F.expr(
        "CASE WHEN NOT sound THEN 'rejected' WHEN loaded THEN 'updated' ELSE 'unmatched' END"
    )
    return _count_outcomes(
        ENRICHMENT_FEED.name, parsed.join(loaded_keys, FACT.key, "left"), outcome
    )


def audit_extract(screened_voyages: DataFrame) -> DataFrame:
    """Return one row of outcome counts for the screened voyage extract."""
    outcome = F.expr(
        f"CASE WHEN loaded THEN 'skipped' WHEN {relational.FIT} THEN 'inserted' ELSE 'rejected' END"
    )
    return _count_outcomes(relational.SOURCE, screened_voyages, outcome)


@job
def load_audit(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Count the row outcomes each load would produce if run alone against the stored facts, and save the result."""
    ctx = Site(spark, place)
    facts = ctx.star(FACT)
    loaded_keys = project(facts, FACT.key, loaded=F.lit(True))
    counts = [
        audit_extract(
            relational.screen_voyages(ctx.source, facts, ctx.settings, only_new=True)
        ),
        audit_voyage_feed(ctx.feed(VOYAGE_FEED), loaded_keys),
        audit_enrichment_feed(ctx.feed(ENRICHMENT_FEED), loaded_keys),
    ]
    return ctx.save("load_audit", union_all(counts))
