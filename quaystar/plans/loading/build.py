"""Build the full warehouse from multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.execution import run_concurrently, in_background
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, VOYAGE_FEED
from quaystar.model.spec import TableReader
from quaystar.model.star import FACT, STAR_TABLES
from quaystar.operators.integrity import (
    find_key_violations,
    find_null_violations,
    find_orphan_keys,
    require_no_violations,
)
from quaystar.plans.loading.common import LoadReport, resolve_fact_dates
from quaystar.plans.loading.enrichment import (
    load_sea_reports,
    validate_sea_reports,
    with_reports,
)
from quaystar.plans.loading.feed import insert_parsed_feed, load_feed_records
from quaystar.plans.loading.relational import load_operational_tables
from quaystar.plans.staging.feeds import parse_feed
from quaystar.settings import DEFAULT_RULES, Rules
from quaystar.site import Site
from quaystar.sources.csv_files import read_csv_feed
from quaystar.sources.warehouse import Warehouse


def verify_star(warehouse: Warehouse) -> None:
    """Raise ``IntegrityError`` if the star schema violates a primary key, not-null or foreign key constraint."""
    read_table = warehouse.table
    fk_columns = [fk.column for fk in FACT.links]
    primary_keys = {
        table.name: read_table(table).select(table.key) for table in STAR_TABLES
    }
    run_concurrently(
        warehouse.spark,
        lambda: require_no_violations(
            find_key_violations(primary_keys), "primary keys"
        ),
        lambda: require_no_violations(
            find_null_violations(FACT.name, read_table(FACT), FACT.key, fk_columns),
            "mandatory keys",
        ),
        lambda: require_no_violations(
            find_orphan_keys({FACT: read_table(FACT)}, read_table), "foreign keys"
        ),
    )


def build_star(
    warehouse: Warehouse,
    source: TableReader,
    voyages: DataFrame,
    sea_reports: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> list[LoadReport]:
    """Run the operational, feed and enrichment loads, then verify the star schema.

    Rerunning after an interruption produces the same result. The operational tables load first so that feed members
    get surrogate keys above the source IDs. New facts are enriched with their sea reports on write, so the
    enrichment load only has to rewrite pre-existing facts.
    """
    spark = warehouse.spark
    with in_background(
        spark, lambda: validate_sea_reports(sea_reports, rules).staged()
    ) as get_validated_reports:

        def enrich_facts(facts: DataFrame) -> DataFrame:
            return with_reports(facts, get_validated_reports().latest)

        operational_result, parsed_feed = run_concurrently(
            spark,
            lambda: load_operational_tables(warehouse, source, rules, enrich_facts),
            lambda: parse_feed(voyages, VOYAGE_FEED),
        )
    with warehouse.change() as txn:
        feed_result = insert_parsed_feed(txn, parsed_feed, rules, enrich_facts)
    verified_paths = warehouse.paths(FACT.name)
    enrichment_report, _ = run_concurrently(
        spark,
        lambda: load_sea_reports(warehouse, get_validated_reports()),
        lambda: verify_star(warehouse),
    )
    if warehouse.paths(FACT.name) != verified_paths:
        verify_star(warehouse)
    return [operational_result.report, feed_result.report, enrichment_report]


@job
def load_all_sources(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Build the star schema from scratch using the operational tables and both feeds, and return all facts.

    The first source to insert a voyage takes precedence and is recorded in the ``source`` column.
    """
    ctx = Site(spark, place)
    feeds = ctx.feed(VOYAGE_FEED), ctx.feed(ENRICHMENT_FEED)
    warehouse = ctx.blank_warehouse()
    build_star(warehouse, ctx.source, *feeds, ctx.settings)
    return resolve_fact_dates(warehouse.facts_with_lineage(), warehouse.table, "source")


@job
def load_csv_folder(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load a landing folder's voyage files, then its enrichment files, into a new warehouse and return all facts."""
    ctx = Site(spark, place)
    voyage_files, enrichment_files = ctx.landing(VOYAGE_FEED, ENRICHMENT_FEED)
    warehouse = ctx.blank_warehouse()
    _, validated_reports = run_concurrently(
        spark,
        lambda: load_feed_records(
            warehouse, read_csv_feed(spark, voyage_files, VOYAGE_FEED), ctx.settings
        ),
        lambda: validate_sea_reports(
            read_csv_feed(spark, enrichment_files, ENRICHMENT_FEED), ctx.settings
        ),
    )
    load_sea_reports(warehouse, validated_reports)
    return warehouse.table(FACT)
