"""Enrichment maintenance jobs: pending report storage and replay, change logging and distance imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import checkpoint, checkpoint_with_metrics, stage
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED
from quaystar.model.operational import VOYAGES
from quaystar.model.star import FACT, MEASURES, ORIGIN_FK
from quaystar.operators.ordered import (
    compute_median_bounds,
    with_ordered_windows,
    lag_row,
)
from quaystar.operators.relational import aggregate, keep_last, filter_new_rows, project
from quaystar.operators.validation import get_valid_records
from quaystar.plans.loading.enrichment import (
    ENRICHED,
    STAMPS,
    stamps,
    with_stored_state,
    write_reports,
)
from quaystar.plans.loading.relational import load_operational_tables
from quaystar.plans.staging.feeds import as_sea_reports, parse_sea_reports
from quaystar.site import Site
from quaystar.sources.store import TableStore
from quaystar.sources.warehouse import Warehouse

PENDING_TABLE = "enrichment_pending"
PENDING_RECORDS_TABLE = "waiting_records"


def store_pending(store: TableStore, records: DataFrame, facts: DataFrame) -> DataFrame:
    """Persist valid records that have no matching fact yet and return the latest pending report per voyage.

    Records from earlier deliveries are retained until replayed, and redelivered records are deduplicated, so the
    result does not depend on how the feed is batched.
    """
    valid_records = get_valid_records(records, ENRICHMENT_FEED)
    with store.change() as txn:
        if "file" in records.columns:
            lineage = {
                "file": "file",
                "position": "position",
                "kept_in": f"{txn.version}L",
            }
        else:
            lineage = {"file": "string(NULL)", "position": "record_no", "kept_in": "0L"}
        reports = as_sea_reports(
            valid_records, "record_no", "received_on", **lineage, **stamps(records)
        )
        pending = filter_new_rows(reports, facts, FACT.key)
        if PENDING_RECORDS_TABLE in txn:
            dedup_key = F.struct("file", "position", FACT.key, *ENRICHED)
            existing_keys = txn.read(PENDING_RECORDS_TABLE).select(
                dedup_key.alias("kept")
            )
            pending = pending.join(
                existing_keys, dedup_key == F.col("kept"), "left_anti"
            )
        txn.append(PENDING_RECORDS_TABLE, pending)
        return txn.replace(
            PENDING_TABLE,
            _latest_pending_reports(
                filter_new_rows(txn.read(PENDING_RECORDS_TABLE), facts, FACT.key)
            ),
        ).rows


def _latest_pending_reports(pending: DataFrame) -> DataFrame:
    order_by = ["applied_file_no", "kept_in", "record_no"]
    latest = keep_last(
        pending,
        [FACT.key],
        order_by,
        records=F.count("*"),
        waiting_since=F.min("received_on"),
    )
    return latest.select(
        FACT.key, "records", "waiting_since", "record_no", *ENRICHED, *STAMPS
    )


def replay_pending(store: TableStore, warehouse: Warehouse) -> DataFrame:
    """Apply and return the pending reports whose voyages have since been loaded.

    A fact that already has a distance is updated only if that distance came from a report known to be older. This also
    makes it safe to retry after a failure between updating the facts and clearing the pending reports.
    """
    facts = warehouse.facts_with_lineage()
    reports_with_state = with_stored_state(
        _latest_pending_reports(store.read(PENDING_RECORDS_TABLE)), facts
    )
    updates = stage(
        reports_with_state.where("newer OR stored.distancia_km IS NULL"), "due-reports"
    )
    if updates.count:
        with warehouse.change() as txn:
            write_reports(txn, updates.rows)
    with store.change() as txn:
        for table in (PENDING_RECORDS_TABLE, PENDING_TABLE):
            txn.replace(table, filter_new_rows(txn.read(table), facts, FACT.key))
    return updates.rows


@job
def enrichment_pending(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Persist the latest sea report for each voyage that is not loaded yet, for replay after a load.

    ``in_source`` indicates whether the voyage exists in the operational tables.
    """
    ctx = Site(spark, place)
    pending = store_pending(
        ctx.output(PENDING_TABLE), ctx.feed(ENRICHMENT_FEED), ctx.star(FACT)
    )
    source_voyages = project(ctx.source(VOYAGES), VOYAGES.key, known=F.lit(True))
    return project(
        pending.join(source_voyages, FACT.key, "left"),
        FACT.key,
        "records",
        "waiting_since",
        "record_no",
        *ENRICHED,
        in_source=F.isnotnull("known"),
    )


@job
def enrichment_replay(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load the operational tables, replay sea reports that arrived before their voyages and return the updated facts."""
    ctx = Site(spark, place)
    records = ctx.feed(ENRICHMENT_FEED)
    store = ctx.output(PENDING_TABLE)
    warehouse = ctx.warehouse()
    store_pending(store, records, warehouse.table(FACT))
    load_operational_tables(warehouse, ctx.source, ctx.settings)
    replayed = replay_pending(store, warehouse).select(
        FACT.key, "record_no", "waiting_since"
    )
    return warehouse.table(FACT).select(FACT.key, *ENRICHED).join(replayed, FACT.key)


@job
def enrichment_change_log(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Write a change log of the sea reports that modify a stored fact, with the old and new values."""
    ctx = Site(spark, place)
    stored = project(ctx.star(FACT), FACT.key, stored=F.struct(*ENRICHED))
    reports = checkpoint(
        parse_sea_reports(ctx.feed(ENRICHMENT_FEED))
        .drop("received_on")
        .join(stored, FACT.key)
    )
    with_previous = with_ordered_windows(
        reports, [FACT.key], ["record_no"], earlier=lag_row(*ENRICHED)
    )
    changes = with_previous.withColumn("old", F.coalesce("earlier", "stored")).where(
        F.col("old") != F.struct(*ENRICHED)
    )
    value_exprs = [
        expr
        for column in ENRICHED
        for expr in (f"old.{column} AS old_{column}", f"{column} AS new_{column}")
    ]
    return ctx.save(
        "enrichment_change_log", changes.selectExpr("record_no", FACT.key, *value_exprs)
    )


@job
def impute_distance(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each fact's distance, imputing nulls with the exact median for its origin, or else the overall median."""
    facts = project(
        Site(spark, place).star(FACT), FACT.key, "distancia_km", origin=ORIGIN_FK.column
    )
    # A fact's origin is never null, so null can serve as the grouping key for the overall median.
    rollup_rows = facts.where("distancia_km > 0").withColumn(
        "origin", F.expr("explode(array(origin, NULL))")
    )
    frequencies = aggregate(rollup_rows, "origin", "distancia_km", voyages=F.count("*"))
    medians, metrics = checkpoint_with_metrics(
        compute_median_bounds(frequencies, ["origin"], "distancia_km", "voyages").drop(
            "upper_middle"
        ),
        overall=F.max(F.when(F.isnull("origin"), F.col("lower_middle"))),
    )
    distance_by_basis = {
        "reported": F.col("distancia_km"),
        "origin": F.col("lower_middle"),
        "overall": F.lit(metrics["overall"]).cast(MEASURES["distancia_km"]),
    }
    return project(
        facts.join(medians, "origin", "left"),
        FACT.key,
        distancia_km=F.coalesce(*distance_by_basis.values()),
        basis=F.coalesce(
            *[
                F.when(value.isNotNull(), basis)
                for basis, value in distance_by_basis.items()
            ],
            F.lit("none"),
        ),
    )
