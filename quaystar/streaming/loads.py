"""Streaming warehouse loads. Each micro-batch is a separate load that follows the batch load's rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, FILE_KINDS, VOYAGE_FEED
from quaystar.model.spec import Feed
from quaystar.model.star import FACT
from quaystar.plans.loading.enrichment import apply_sea_reports, validate_sea_reports
from quaystar.plans.loading.feed import insert_feed_records
from quaystar.settings import DEFAULT_RULES, Rules
from quaystar.site import Site
from quaystar.sources.csv_files import describe_files, with_arrival_order, read_csv_feed
from quaystar.sources.files import require_path
from quaystar.sources.warehouse import StarTransaction
from quaystar.streaming.replay import replay_archive
from quaystar.streaming.runner import Stream, file_stream_reader, files_in_bulk

# New files are loaded in batches of this size, in arrival order. The result is the same as loading them all at once.
FILES_PER_BATCH = 10_000


def voyage_loader(rules: Rules = DEFAULT_RULES) -> Stream:
    """Build a stream that loads voyage records into a warehouse.

    Deliveries must arrive in order, because deduplication keeps the first record.
    """
    load_batch = partial(insert_feed_records, rules=rules)
    return Stream(
        "voyage_loader",
        [VOYAGE_FEED],
        lambda read: read(VOYAGE_FEED),
        load_batch,
        order="record_no",
    )


def voyage_file_loader(rules: Rules = DEFAULT_RULES) -> Stream:
    """Build a stream like :func:`voyage_loader` for CSV files, which must be fully written before they land.

    The stream carries only a listing of new files, so a large file can still be read by many tasks. All new files
    are loaded in one commit, because Spark would batch them by modification time rather than by name. If many files
    land at once, run the stream within :func:`files_in_bulk`.
    """

    def watch_new_files(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
        reader = file_stream_reader(
            spark,
            "path string, modificationTime timestamp, length bigint, content binary",
        )
        feed_dir = require_path(spark, f"{landing_dir}/{FILE_KINDS[feed]}")
        return describe_files(reader.load(feed_dir, "binaryFile"), "path")

    def load_batch(txn: StarTransaction, files_df: DataFrame) -> None:
        staged_files = stage(with_arrival_order(files_df), "new-files")
        for offset in range(0, staged_files.count, FILES_PER_BATCH):
            batch_df = staged_files.rows.where(
                F.col("arrival").between(offset + 1, offset + FILES_PER_BATCH)
            )
            paths = [path for (path,) in batch_df.select("path").collect()]
            records = read_csv_feed(
                txn.spark, paths, VOYAGE_FEED, listing=batch_df.drop("path", "arrival")
            )
            insert_feed_records(txn, records, rules)

    return Stream(
        "voyage_file_loader",
        [VOYAGE_FEED],
        lambda read: read(VOYAGE_FEED),
        load_batch,
        watch=watch_new_files,
    )


def sea_report_loader(rules: Rules = DEFAULT_RULES) -> Stream:
    """Build a stream that applies sea reports to a warehouse. Deliveries may arrive in any order."""

    def apply_batch(txn: StarTransaction, records: DataFrame) -> None:
        apply_sea_reports(txn, validate_sea_reports(records, rules))

    return Stream(
        "sea_report_loader",
        [ENRICHMENT_FEED],
        lambda read: read(ENRICHMENT_FEED),
        apply_batch,
    )


@job
def stream_voyage_feed_load(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load voyage deliveries into a new warehouse as they arrive, exactly once, and return all facts."""
    context = Site(spark, place)
    warehouse = context.blank_warehouse()
    voyage_loader(context.settings).run(context, warehouse)
    return warehouse.table(FACT)


@job
def stream_csv_voyage_load(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load raw voyage files into a new warehouse as they land, exactly once, and return all facts."""
    context = Site(spark, place)
    warehouse = context.blank_warehouse()
    loader = voyage_file_loader(context.settings)
    with files_in_bulk(spark):
        if context.settings.landing:
            loader.start(
                context.settings.landing, warehouse, context.settings.follow
            ).awaitTermination()
        else:
            replay_dir = f"{warehouse.root}/_replay/{loader.name}"
            for landing_dir in replay_archive(
                context.archive(), FILE_KINDS[VOYAGE_FEED], replay_dir
            ):
                loader.start(landing_dir, warehouse).awaitTermination()
    return warehouse.table(FACT)


@job
def stream_enrichment_upsert(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Apply sea reports as they arrive, in any order, never letting an older record overwrite a newer one.

    Returns every fact's sea state and distance, with the number of the record that supplied them.
    """
    context = Site(spark, place)
    warehouse = context.warehouse(FACT)
    sea_report_loader(context.settings).run(context, warehouse)
    return warehouse.facts_with_lineage().select(
        FACT.key, "estado_mar", "distancia_km", "applied_record_no"
    )
