"""Streaming interval join of voyage records and sea reports.

Spark's stream-stream join processes all records for a key in one task, which adaptive query execution
cannot split. Instead, records that may still match are buffered in a state table, and each micro-batch
is joined to it in a batch query, where a skewed voyage key can be spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently, stage
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, VOYAGE_FEED
from quaystar.model.spec import Table, TableReader
from quaystar.operators.relational import empty_dataframe, project
from quaystar.operators.validation import get_valid_records
from quaystar.plans.staging.feeds import parse_sea_reports
from quaystar.site import Site
from quaystar.sources.store import Transaction
from quaystar.streaming.runner import Stream

MAX_LAG_DAYS = 28

PENDING_RECORDS_TABLE = "waiting_records"
PAIRS = Table(
    "voyage_sea_pairs",
    {
        "voyage_record_no": "bigint",
        "enrichment_record_no": "bigint",
        "idviagem": "bigint",
        "lag_days": "int",
        "estado_mar": "int",
        "distancia_km": "decimal(10,1)",
    },
)


def _union_feeds(read: TableReader) -> DataFrame:
    voyages = get_valid_records(read(VOYAGE_FEED), VOYAGE_FEED).select(
        "record_no", "received_on", "idviagem"
    )
    reports = project(parse_sea_reports(read(ENRICHMENT_FEED)), "*", is_report="true")
    records = project(voyages, "*", is_report="false").unionByName(
        reports, allowMissingColumns=True
    )
    return records.withColumn("day", F.unix_date("received_on")).drop("received_on")


def _pairs(voyages: DataFrame, reports: DataFrame) -> DataFrame:
    """Join the voyage records in ``voyages`` to their sea reports in ``reports`` within ``MAX_LAG_DAYS``.

    The join key includes a time bucket as wide as the join window, which avoids comparing records far apart in time.
    """

    def time_bucket(offset_days: int) -> Column:
        return F.floor((F.col("day") + offset_days) / (2 * MAX_LAG_DAYS + 1))

    buckets = F.explode(
        F.sequence(time_bucket(-MAX_LAG_DAYS), time_bucket(MAX_LAG_DAYS))
    )
    left = project(
        voyages.where("NOT is_report"),
        "idviagem",
        voyage_record_no="record_no",
        sent="day",
        period=buckets,
    )
    right = project(
        reports.where("is_report"),
        "*",
        enrichment_record_no="record_no",
        period=time_bucket(0),
    )
    joined_df = left.join(right, ["idviagem", "period"]).withColumn(
        "lag_days", F.expr("day - sent")
    )
    return joined_df.where(F.abs("lag_days") <= MAX_LAG_DAYS).select(*PAIRS.columns)


def _pair_batch(change: Transaction, records: DataFrame) -> None:
    """Append a micro-batch's new pairs, and evict records too far behind the other feed's watermark to match."""
    watermark_exprs = {
        "voyages_until": "max(if(is_report, NULL, day))",
        "reports_until": "max(if(is_report, day, NULL))",
    }
    batch = stage(
        records,
        "arrivals",
        **{name: F.expr(expr) for name, expr in watermark_exprs.items()},
    )
    change.notes.update(
        {name: day for name, day in batch.metrics.items() if day is not None}
    )
    new_df = batch.rows
    pending_df = (
        change.read(PENDING_RECORDS_TABLE)
        if PENDING_RECORDS_TABLE in change
        else new_df.where("false")
    )
    voyage_watermark, report_watermark = (
        F.lit(change.notes.get(name)).cast("int") for name in watermark_exprs
    )
    days_behind = F.when(F.col("is_report"), voyage_watermark).otherwise(
        report_watermark
    ) - F.col("day")
    run_concurrently(
        change.spark,
        lambda: change.append(
            PAIRS.name,
            _pairs(new_df, pending_df.union(new_df)).union(_pairs(pending_df, new_df)),
        ),
        lambda: change.replace(
            PENDING_RECORDS_TABLE,
            pending_df.union(new_df).where(
                days_behind.isNull() | (days_behind <= MAX_LAG_DAYS)
            ),
        ),
    )


def sea_report_pairing() -> Stream:
    """Build the stream that joins voyage records to sea reports.

    Each feed must arrive in delivery date order, but either may be arbitrarily far ahead of the other.
    """
    return Stream(
        PAIRS.name,
        [VOYAGE_FEED, ENRICHMENT_FEED],
        _union_feeds,
        _pair_batch,
        order="received_on",
    )


@job
def stream_feed_enrichment_join(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Join each voyage record to every sea report for that voyage delivered within 28 days of it."""
    context = Site(spark, place)
    store = context.output(PAIRS.name)
    sea_report_pairing().run(context, store)
    return (
        store.read(PAIRS.name)
        if PAIRS.name in store
        else empty_dataframe(spark, PAIRS.schema)
    )
