"""Read, parse and validate the voyage and enrichment CSV feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.functions.dates import calendar_day_hours
from quaystar.functions.text import clean_code, encode_labels
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, SEA_STATE_LABELS, VOYAGE_FEED
from quaystar.model.spec import Feed
from quaystar.model.star import MEASURES
from quaystar.operators.relational import (
    aggregate,
    keep_first,
    filter_new_rows,
    project,
)
from quaystar.operators.validation import (
    parse_records,
    require_no_rejects,
    get_rejected_records,
    get_valid_records,
)
from quaystar.site import Site
from quaystar.sources.csv_files import file_number, read_csv_files


@dataclass(frozen=True)
class ParsedFeed:
    """The result of parsing a feed once: typed valid rows (``sound``), invalid rows (``unsound``), and total and invalid counts."""

    sound: DataFrame
    unsound: DataFrame
    records: int
    faulty: int


def parse_feed(records: DataFrame, feed: Feed) -> ParsedFeed:
    """Parse, count and stage all records in shared storage. This needs no warehouse, so it can run concurrently with other loads."""
    parsed = parse_records(records, feed).withColumn(
        "raw", F.expr("IF(sound, NULL, raw)")
    )
    staged = stage(
        parsed, f"parsed-{feed.name}", "sound", faulty=F.expr("count_if(NOT sound)")
    )
    valid_df = staged.rows.where("sound").drop("sound", "raw")
    invalid_df = staged.rows.where("NOT sound")
    return ParsedFeed(valid_df, invalid_df, staged.count, staged.metrics["faulty"])


def deduplicate_voyages(records: DataFrame, *fields: str) -> DataFrame:
    """Return the first valid parsed record per voyage, with ``idviagem``, ``record_no`` and ``fields`` (all by default)."""
    fields = fields or tuple(
        field for field in VOYAGE_FEED.columns if field != "idviagem"
    )
    valid_df = get_valid_records(records, VOYAGE_FEED).select(
        "idviagem", "record_no", *fields
    )
    return keep_first(valid_df, ["idviagem"], ["record_no"])


def new_voyages(records: DataFrame, facts: DataFrame, *fields: str) -> DataFrame:
    """Return the records that a feed load inserts: rows from :func:`deduplicate_voyages` not yet in the fact table."""
    return filter_new_rows(deduplicate_voyages(records, *fields), facts, "idviagem")


def reported_hours() -> Column:
    """Return a feed voyage's duration in hours. The feed has dates only, so each day counts as 24 hours."""
    return calendar_day_hours("datapartida", "datachegada").cast(
        MEASURES["duracao_viagem_horas"]
    )


def sea_state_code(label: Column | str) -> Column:
    """Map a free-text sea-state label to a code from 1 to 5, or null if the label is unrecognized."""
    return encode_labels(label, SEA_STATE_LABELS)


def parse_sea_reports(records: DataFrame) -> DataFrame:
    """Return valid enrichment records with the fact table's column names and the sea state encoded."""
    return as_sea_reports(
        get_valid_records(records, ENRICHMENT_FEED), "record_no", "received_on"
    )


def as_sea_reports(
    valid_df: DataFrame, *passthrough_columns: str, **extra_columns: Column | str
) -> DataFrame:
    """Like :func:`parse_sea_reports`, but for records that are already parsed."""
    code = sea_state_code("estado_mar")
    return project(
        valid_df,
        *passthrough_columns,
        **extra_columns,
        idviagem="id_viagem",
        estado_mar=code,
        distancia_km="distancia_km",
    )


def _scan_feed(ctx: Site, feed: Feed) -> DataFrame:
    (landing_dir,) = ctx.landing(feed)
    records = read_csv_files(ctx.spark, landing_dir, feed)
    return records.select(
        file_number("file").alias("file_no"), "position", *feed.columns
    )


@job
def csv_voyage_scan(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Read the raw voyage files, matching columns by header name and adding each record's file number and position."""
    return _scan_feed(Site(spark, place), VOYAGE_FEED)


@job
def csv_enrichment_scan(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Read the raw enrichment files, matching columns by header name and adding each record's file number and position."""
    return _scan_feed(Site(spark, place), ENRICHMENT_FEED)


@job
def voyage_feed_typed(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return valid voyage records with typed dates and numbers, the fee in euros, the duration and a normalized sex code."""
    return get_valid_records(Site(spark, place).feed(VOYAGE_FEED), VOYAGE_FEED).select(
        "record_no",
        "idviagem",
        "datapartida",
        "datachegada",
        F.col("taxa").alias("receita_taxas_eur"),
        "numerocontentores",
        "peso",
        "capacidadeteu",
        reported_hours().alias("duracao_viagem_horas"),
        "nomebarco",
        "tipobarco",
        "nomecondutor",
        "idadecondutor",
        "certificacao",
        clean_code("sexo").alias("sexo"),
        "cidade_origem",
        "pais_origem",
    )


def _collect_field_errors(ctx: Site, feed: Feed, table_name: str) -> DataFrame:
    """Save the feed's rejected records in full and return one row per field error. In strict mode, raise if there are any."""
    rejected = ctx.save(
        table_name, get_rejected_records(parse_records(ctx.feed(feed), feed), feed)
    )
    if ctx.settings.strict:
        require_no_rejects(rejected, feed.name)
    return rejected.select("record_no", F.inline("faults"))


@job
def voyage_feed_rejects(spark: SparkSession, place: DataLocation) -> DataFrame:
    """List each missing, malformed or oversized field in the voyage feed, with its raw value."""
    return _collect_field_errors(Site(spark, place), VOYAGE_FEED, "voyage_feed_rejects")


@job
def enrichment_rejects(spark: SparkSession, place: DataLocation) -> DataFrame:
    """List each missing, malformed or oversized field in the enrichment feed, with its raw value."""
    return _collect_field_errors(
        Site(spark, place), ENRICHMENT_FEED, "enrichment_rejects"
    )


@job
def sea_state_labels(spark: SparkSession, place: DataLocation) -> DataFrame:
    """List each distinct sea-state label with its code and frequency, to help detect unmapped labels."""
    label_counts = aggregate(
        Site(spark, place).feed(ENRICHMENT_FEED),
        F.coalesce("estado_mar", F.lit("")).alias("label"),
        records=F.count("*"),
        first_record_no=F.min("record_no"),
    )
    return label_counts.select(
        "label", sea_state_code("label").alias("code"), "records", "first_record_no"
    )
