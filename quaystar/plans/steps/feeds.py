"""Individual steps of the two feed loads. A null in a parsed field means that the value would be rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.dates import calendar_columns
from quaystar.functions.text import clean_code
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, VOYAGE_FEED
from quaystar.model.spec import Table
from quaystar.model.star import (
    D_DATE,
    D_VESSEL,
    DATE_FKS,
    FACT,
    MEASURES,
    MEMBER_FKS,
    VESSEL_FK,
)
from quaystar.operators import relational
from quaystar.operators.dimensions import find_first_occurrences
from quaystar.operators.relational import project, union_all, update_by_key
from quaystar.operators.validation import (
    conform_to_schema,
    faults,
    parse_field,
    parse_records,
    get_valid_records,
)
from quaystar.plans.loading import feed
from quaystar.plans.loading.common import with_date_keys
from quaystar.plans.loading.enrichment import latest_reports
from quaystar.plans.staging.feeds import (
    deduplicate_voyages,
    reported_hours,
    sea_state_code,
)
from quaystar.site import Site


def _parse_voyage_fields(ctx: Site, *fields: str) -> DataFrame:
    return project(
        ctx.feed(VOYAGE_FEED),
        "record_no",
        **{field: parse_field(VOYAGE_FEED, field) for field in fields},
    )


def _records_with_vessel_attributes(ctx: Site) -> DataFrame:
    """Return each valid record with the measures and vessel attributes that a load would derive from it."""
    records = get_valid_records(ctx.feed(VOYAGE_FEED), VOYAGE_FEED)
    vessel_records = project(
        records,
        "record_no",
        FACT.key,
        **feed.reported_measures(),
        **feed.MEMBER_FIELDS[VESSEL_FK],
    )
    return feed.derive_member_attributes(vessel_records, VESSEL_FK)


@job
def validate_feed(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each voyage record's validity flag and the names of its invalid fields."""
    parsed = parse_records(Site(spark, place).feed(VOYAGE_FEED), VOYAGE_FEED)
    invalid_fields = F.when(F.col("sound"), "").otherwise(
        F.array_join(F.sort_array(faults(VOYAGE_FEED)["column_name"]), ",")
    )
    return project(parsed, "record_no", "sound", faulty_fields=invalid_fields)


@job
def parse_dates(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Parse each voyage record's departure and arrival dates in day-first format."""
    return _parse_voyage_fields(Site(spark, place), *feed.DATE_COLUMNS)


@job
def parse_integers(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Parse each voyage record's ID, container count, capacity and skipper age as integers."""
    return _parse_voyage_fields(
        Site(spark, place),
        "idviagem",
        "numerocontentores",
        "capacidadeteu",
        "idadecondutor",
    )


@job
def parse_decimal_comma(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each voyage record's raw weight and its parsed numeric value."""
    records = Site(spark, place).feed(VOYAGE_FEED)
    return project(
        records, "record_no", "peso", weight_kg=parse_field(VOYAGE_FEED, "peso")
    )


@job
def convert_currency(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each voyage record's raw fee and its value in euros."""
    records = Site(spark, place).feed(VOYAGE_FEED)
    return project(
        records, "record_no", "taxa", revenue_eur=parse_field(VOYAGE_FEED, "taxa")
    )


@job
def duration_day_hours(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each voyage record's dates and duration, counting 24 hours per day."""
    return _parse_voyage_fields(Site(spark, place), *feed.DATE_COLUMNS).withColumn(
        "hours", reported_hours()
    )


@job
def normalize_code(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each voyage record's raw and normalized sex code."""
    return project(
        Site(spark, place).feed(VOYAGE_FEED),
        "record_no",
        "sexo",
        code=clean_code("sexo"),
    )


@job
def encode_sea_state(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each enrichment record's sea-state label and its code."""
    records = Site(spark, place).feed(ENRICHMENT_FEED)
    return project(
        records, "record_no", "estado_mar", code=sea_state_code("estado_mar")
    )


@job
def borrowed_attributes(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each valid record's proxy values: vessel capacity for TEU and origin country for vessel country."""
    return _records_with_vessel_attributes(Site(spark, place)).select(
        "record_no", "teu_total", "pais"
    )


@job
def default_columns(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each valid record's default values: null sea state and distance, and a placeholder company."""
    column_types = {
        "record_no": "bigint",
        **MEASURES,
        "nomeempresa": D_VESSEL.columns["nomeempresa"],
    }
    with_defaults = conform_to_schema(
        _records_with_vessel_attributes(Site(spark, place)),
        Table(FACT.name, column_types),
    )
    return with_defaults.select(
        "record_no", "estado_mar", "distancia_km", "nomeempresa"
    )


@job
def impute_uniform(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return the vessel size that a load would impute for each valid record."""
    return _records_with_vessel_attributes(Site(spark, place)).select(
        "record_no", "nome", "tamanho"
    )


@job
def keep_first(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Deduplicate voyages as a load does, returning the first valid record of each with its vessel and fee."""
    voyages = deduplicate_voyages(
        Site(spark, place).feed(VOYAGE_FEED), "nomebarco", "taxa"
    )
    return voyages.withColumnRenamed("taxa", "receita_taxas_eur")


@job
def keep_last(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return the latest valid sea report per voyage, which is the one that enrichment applies."""
    reports = latest_reports(Site(spark, place).feed(ENRICHMENT_FEED))
    return reports.select(FACT.key, "record_no", "estado_mar", "distancia_km")


@job
def distinct_dates(spark: SparkSession, place: DataLocation) -> DataFrame:
    """List each distinct date in the valid voyage records, with its first occurrence and whether that is an arrival."""
    records = get_valid_records(Site(spark, place).feed(VOYAGE_FEED), VOYAGE_FEED)
    dates = relational.keep_first(
        find_first_occurrences(records, feed.DATE_COLUMNS, "record_no", "datacompleta"),
        ["datacompleta"],
        ["record_no", "role"],
    )
    return project(dates, "datacompleta", "record_no", as_arrival=F.col("role") == 1)


@job
def calendar_attributes(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Derive the day, month, year, quarter and half-year of each distinct date in the valid voyage records."""
    return project(
        distinct_dates(spark, place), "datacompleta", **calendar_columns("datacompleta")
    )


@job
def lookup_natural_keys(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Look up each valid record's vessel, skipper and origin IDs by natural key; null indicates a new dimension member."""
    ctx = Site(spark, place)
    records = feed.with_member_keys(
        get_valid_records(ctx.feed(VOYAGE_FEED), VOYAGE_FEED), ctx.stored
    )
    return records.select("record_no", *[fk.column for fk in MEMBER_FKS])


@job
def lookup_date_roles(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Look up each valid record's departure and arrival date keys; null indicates a date not yet in the dimension."""
    ctx = Site(spark, place)
    records = with_date_keys(
        get_valid_records(ctx.feed(VOYAGE_FEED), VOYAGE_FEED),
        feed.DATE_COLUMNS,
        ctx.stored(D_DATE),
    )
    return records.select("record_no", *[fk.column for fk in DATE_FKS])


@job
def assign_surrogate_keys(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Preview the vessel, skipper and origin surrogate keys that a feed load would assign, with the source record of each."""
    ctx = Site(spark, place)
    new_members = feed.preview_new_members(
        ctx.feed(VOYAGE_FEED), ctx.stored, ctx.settings
    )
    return union_all(
        project(
            members,
            dimension=F.lit(fk.parent.name),
            member_id=fk.parent.key,
            record_no="record_no",
        )
        for fk, members in new_members.items()
    )


@job
def fact_update_by_key(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Preview only the fact rows that the enrichment feed would update, with the updates applied."""
    ctx = Site(spark, place)
    updated = update_by_key(
        ctx.star(FACT), latest_reports(ctx.feed(ENRICHMENT_FEED)), FACT.key
    )
    return updated.where("incoming IS NOT NULL").drop("incoming")
