"""Load the voyage feed, which identifies vessels, skippers and origins by natural key rather than by ID."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import WriteResult, run_concurrently, stage
from quaystar.functions.draws import hash_uniform_between
from quaystar.functions.text import clean_code
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import UNKNOWN_COMPANY, VESSEL_SIZE_RANGE, VOYAGE_FEED
from quaystar.model.spec import ForeignKey, TableReader
from quaystar.model.star import (
    D_DATE,
    D_VESSEL,
    FACT,
    MEMBER_FKS,
    ORIGIN_FK,
    SKIPPER_FK,
    VESSEL_FK,
)
from quaystar.operators.dimensions import (
    normalize_natural_key,
    resolve_keys,
    find_new_members_by_natural_key,
)
from quaystar.operators.relational import (
    keep_first,
    prefilter_by_keys,
    filter_new_rows,
    project,
)
from quaystar.operators.validation import require_no_rejects, get_rejected_records
from quaystar.plans.loading.common import (
    PostProcessor,
    LoadResult,
    LoadReport,
    add_dates,
    insert_facts,
    quarantine_records,
    unchanged,
    with_date_keys,
)
from quaystar.plans.loading.minted import get_id_high_water_mark, record_allocated_ids
from quaystar.plans.staging.feeds import (
    ParsedFeed,
    new_voyages,
    parse_feed,
    reported_hours,
)
from quaystar.settings import DEFAULT_RULES, Rules
from quaystar.site import Site
from quaystar.sources.store import Snapshot
from quaystar.sources.warehouse import StarTransaction, Warehouse

SOURCE = "feed"
DATE_COLUMNS = ("datapartida", "datachegada")
# Metadata key listing the dates of withdrawn deliveries, which all loads must skip.
WITHDRAWN_DELIVERIES_TABLE = "withdrawn_deliveries"

# Maps dimension attributes to feed fields. The feed has no vessel country, so the origin country is used instead.
MEMBER_FIELDS = {
    VESSEL_FK: {
        "nome": "nomebarco",
        "tipo": "tipobarco",
        "capacidadeteu": "capacidadeteu",
        "pais": "pais_origem",
    },
    SKIPPER_FK: {
        "nome": "nomecondutor",
        "idade": "idadecondutor",
        "certificacao": "certificacao",
        "sexo": "sexo",
    },
    ORIGIN_FK: {"cidade": "cidade_origem", "pais": "pais_origem"},
}


def synthetic_vessel_size() -> Column:
    """Derive a synthetic vessel size from a hash of the natural key, since the feed does not report one."""
    return hash_uniform_between(
        *VESSEL_SIZE_RANGE, 1, "tamanho", *normalize_natural_key(D_VESSEL).values()
    )


def derive_member_attributes(members: DataFrame, link: ForeignKey) -> DataFrame:
    """Derive or clean the dimension attributes that cannot be copied directly from the feed."""
    if link is VESSEL_FK:
        return members.withColumns(
            {"tamanho": synthetic_vessel_size(), "nomeempresa": F.lit(UNKNOWN_COMPANY)}
        )
    if link is SKIPPER_FK:
        return members.withColumn("sexo", clean_code("sexo"))
    return members


def unseen_members(
    voyages: DataFrame, link: ForeignKey, star: TableReader, rules: Rules
) -> DataFrame:
    """Return feed members missing from the dimension, with IDs assigned in order of first occurrence."""
    candidates = project(voyages, "record_no", **MEMBER_FIELDS[link])
    new_members = find_new_members_by_natural_key(
        candidates, star(link.parent), link.parent, ["record_no"], rules.key_floor
    )
    return derive_member_attributes(new_members, link)


def preview_new_members(
    records: DataFrame, star: TableReader, rules: Rules = DEFAULT_RULES
) -> dict[ForeignKey, DataFrame]:
    """Return the vessels, skippers and origins that loading these records would add, without inserting them."""
    voyages = stage(new_voyages(records, star(FACT)), "feed-voyages").rows
    tasks = [partial(unseen_members, voyages, fk, star, rules) for fk in MEMBER_FKS]
    return dict(
        zip(MEMBER_FKS, run_concurrently(records.sparkSession, *tasks), strict=True)
    )


def add_members(
    change: StarTransaction, voyages: DataFrame, link: ForeignKey, rules: Rules
) -> WriteResult:
    """Append :func:`unseen_members` to one dimension and record the allocated ID range."""
    dimension = link.parent
    key_floor = get_id_high_water_mark(change, dimension, rules.key_floor)
    members = unseen_members(
        voyages, link, change.table, replace(rules, key_floor=key_floor)
    )
    write_result = change.add_members(
        dimension, members, first=F.min(dimension.key), last=F.max(dimension.key)
    )
    if write_result.count:
        record_allocated_ids(change, dimension, **write_result.metrics)
    return write_result


def with_member_keys(voyages: DataFrame, star: TableReader) -> DataFrame:
    """Add vessel, skipper and origin IDs by natural key lookup. Unmatched keys are null."""
    for fk in MEMBER_FKS:
        natural_key_fields = [
            MEMBER_FIELDS[fk][attribute] for attribute in fk.parent.natural_key
        ]
        voyages = resolve_keys(voyages, fk, star(fk.parent), natural_key_fields)
    return voyages


def reported_measures() -> dict[str, Column]:
    """Return the expressions that derive fact measures from a parsed feed record."""
    return {
        "receita_taxas_eur": F.col("taxa"),
        "num_contentores": F.col("numerocontentores"),
        "peso_total_contentores_kg": F.col("peso"),
        "teu_total": F.col("capacidadeteu"),
        "duracao_viagem_horas": reported_hours(),
    }


def exclude_withdrawn(records: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Filter out records from deliveries that were withdrawn from the warehouse."""
    withdrawn_dates = [
        date.fromisoformat(iso_date)
        for iso_date in warehouse.notes.get(WITHDRAWN_DELIVERIES_TABLE, [])
    ]
    return (
        records.where(~F.col("received_on").isin(withdrawn_dates))
        if withdrawn_dates
        else records
    )


def first_active_records(valid_records: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Return the first valid record for each voyage, excluding withdrawn deliveries."""
    active_records = exclude_withdrawn(valid_records, warehouse).select(
        "record_no", "received_on", *VOYAGE_FEED.columns
    )
    return keep_first(active_records, [FACT.key], ["record_no"])


def add_dimensions(change: StarTransaction, voyages: DataFrame, rules: Rules) -> None:
    """Insert any missing dimension members and dates referenced by these feed voyages."""
    member_tasks = [
        partial(add_members, change, voyages, fk, rules) for fk in MEMBER_FKS
    ]
    *_, dates_result = run_concurrently(
        change.spark,
        *member_tasks,
        partial(add_dates, change, voyages, DATE_COLUMNS, "record_no"),
    )
    if dates_result.count:
        record_allocated_ids(change, D_DATE, **dates_result.metrics)


def as_facts(voyages: DataFrame, star: TableReader) -> DataFrame:
    """Add foreign keys, measures and lineage columns to feed voyages. Dimension members must already be written."""
    voyages_with_keys = with_date_keys(
        with_member_keys(voyages, star), DATE_COLUMNS, star(D_DATE)
    )
    lineage_columns = {
        "from_record_no": F.col("record_no"),
        "delivered_on": F.col("received_on"),
    }
    return voyages_with_keys.withColumns(reported_measures() | lineage_columns)


def _rejected_records(
    invalid_records: DataFrame, facts: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Return the invalid records to reject. Those that arrive after their voyage is loaded are skipped instead."""
    # Anti-joins and left joins can only broadcast their right side, so prefilter it to the relevant voyages.
    invalid_ids = invalid_records.select(FACT.key).distinct()
    existing_facts = facts.join(invalid_ids, FACT.key, "left_semi")
    inserted_voyages = project(voyages, FACT.key, inserted_at="record_no").join(
        invalid_ids, FACT.key, "left_semi"
    )
    candidates = filter_new_rows(invalid_records, existing_facts, FACT.key).join(
        inserted_voyages, FACT.key, "left"
    )
    return get_rejected_records(
        candidates.where("inserted_at IS NULL OR record_no < inserted_at"), VOYAGE_FEED
    )


def insert_parsed_feed(
    change: StarTransaction,
    feed: ParsedFeed,
    rules: Rules = DEFAULT_RULES,
    post_process: PostProcessor = unchanged,
) -> LoadResult:
    """Insert each new voyage's first valid record, and any missing dimension members and dates, in a transaction."""
    voyage_ids = feed.sound.select(FACT.key).union(feed.unsound.select(FACT.key))
    existing_ids = prefilter_by_keys(change.table(FACT).select(FACT.key), voyage_ids)
    voyages = stage(
        filter_new_rows(
            first_active_records(feed.sound, change), existing_ids, FACT.key
        ),
        "feed-voyages",
    )
    rejects = _rejected_records(
        exclude_withdrawn(feed.unsound, change), existing_ids, voyages.rows
    )
    if rules.strict:
        require_no_rejects(rejects, VOYAGE_FEED.name)
    _, rejected_count = run_concurrently(
        change.spark,
        partial(add_dimensions, change, voyages.rows, rules),
        partial(quarantine_records, change, VOYAGE_FEED, rejects),
    )
    skipped_count = feed.records - voyages.count - rejected_count
    report = LoadReport(
        SOURCE,
        feed.records,
        inserted=voyages.count,
        skipped=skipped_count,
        rejected=rejected_count,
    )
    return insert_facts(
        change, post_process(as_facts(voyages.rows, change.table)), report, given=()
    )


def insert_feed_records(
    change: StarTransaction, records: DataFrame, rules: Rules = DEFAULT_RULES
) -> LoadResult:
    """Parse raw records and insert them."""
    return insert_parsed_feed(change, parse_feed(records, VOYAGE_FEED), rules)


def load_feed_records(
    warehouse: Warehouse, records: DataFrame, rules: Rules = DEFAULT_RULES
) -> LoadResult:
    """Load feed records. Loading consecutive batches produces the same result as loading the full feed at once."""
    with warehouse.change() as txn:
        return insert_feed_records(txn, records, rules)


@job
def load_voyage_feed(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Load the voyage feed and return the new facts.

    Dimension members are matched by natural key, and new ones are assigned surrogate keys. Only the first valid
    record for each voyage is loaded. Skipped and rejected records create no dimension members.
    """
    ctx = Site(spark, place)
    records = ctx.feed(VOYAGE_FEED)
    parsed_feed, warehouse = run_concurrently(
        spark, lambda: parse_feed(records, VOYAGE_FEED), ctx.warehouse
    )
    with warehouse.change() as txn:
        return insert_parsed_feed(txn, parsed_feed, ctx.settings).facts


def _load_dimension(ctx: Site, link: ForeignKey) -> DataFrame:
    records = ctx.feed(VOYAGE_FEED)
    with ctx.warehouse(FACT, link.parent).change() as txn:
        voyages = new_voyages(
            exclude_withdrawn(records, txn),
            txn.table(FACT),
            *MEMBER_FIELDS[link].values(),
        )
        return add_members(txn, voyages, link, ctx.settings).rows


@job
def dim_vessel_by_key(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Insert and return the feed's new vessels, keyed by name, type and capacity, with a synthetic size."""
    return _load_dimension(Site(spark, place), VESSEL_FK)


@job
def dim_skipper_by_key(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Insert and return the feed's new skippers, keyed by name, age and certification."""
    return _load_dimension(Site(spark, place), SKIPPER_FK)


@job
def dim_location_by_key(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Insert and return the feed's new origin ports, keyed by city and country."""
    return _load_dimension(Site(spark, place), ORIGIN_FK)


@job
def dim_date(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Insert and return the feed's new departure and arrival dates. IDs follow first occurrence, not date order."""
    ctx = Site(spark, place)
    records = ctx.feed(VOYAGE_FEED)
    with ctx.warehouse(FACT, D_DATE).change() as txn:
        voyages = new_voyages(
            exclude_withdrawn(records, txn), txn.table(FACT), *DATE_COLUMNS
        )
        return add_dates(txn, voyages, DATE_COLUMNS, "record_no").rows
