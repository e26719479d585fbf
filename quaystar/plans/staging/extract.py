"""Extract completed voyages to the home port, with their dimension attributes and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.functions.dates import elapsed_hours
from quaystar.functions.text import any_longer_than
from quaystar.jobs import DataLocation, job
from quaystar.model.operational import (
    VOYAGE_FK,
    COMPLETED,
    CONTAINERS,
    FEES,
    ORIGIN_PORT_FK,
    VESSEL_COMPANY_FK,
    PORTS,
    VOYAGE_SKIPPER_FK,
    VOYAGE_VESSEL_FK,
    SKIPPERS,
    DESTINATION_PORT_FK,
    VESSELS,
    VOYAGES,
)
from quaystar.model.spec import TableReader
from quaystar.model.star import TEXT_LIMIT
from quaystar.operators.relational import (
    aggregate,
    aggregate_with_distinct_ids,
    attach_totals,
    follow,
    is_large,
    project,
)
from quaystar.settings import DEFAULT_RULES, Rules
from quaystar.site import Site
from quaystar.sources.jdbc import StagedTables

VESSEL_COLUMNS = (
    "nomebarco",
    "tamanhobarco",
    "paisbarco",
    "tipobarco",
    "capacidadeteu",
    "nomeempresabarco",
)
SKIPPER_COLUMNS = ("nomecondutor", "idadecondutor", "certificacao")
VOYAGE_COLUMNS = (
    "idviagem",
    "datapartida",
    "datachegada",
    "id_origem",
    "cidade_origem",
    "pais_origem",
    "id_destino",
    "cidade_destino",
    "pais_destino",
    "idbarco",
    *VESSEL_COLUMNS,
    "idcondutor",
    *SKIPPER_COLUMNS,
)
TOTALS = ("num_contentores", "peso_total_contentores_kg", "receita_taxas_eur")

# This many voyage IDs take up a few tens of megabytes.
MAX_BROADCAST_VOYAGES = 2_000_000


def is_completed(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for completed voyages. The default exact comparison is pushed down to Parquet scans."""
    status = (
        F.collate("status", rules.status_collation)
        if rules.status_collation
        else F.col("status")
    )
    return status == COMPLETED


def is_home_port(city_column: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching the home port. The match ignores case, but not whitespace or accents."""
    return F.lower(city_column) == rules.home_port.lower()


def completed_voyages(
    source: TableReader, rules: Rules = DEFAULT_RULES, homeward: bool = False
) -> DataFrame:
    """Return completed voyages. ``homeward`` allows best-effort pruning of those not bound for the home port.

    For JDBC sources, predicates are pushed down to fetch only candidate rows, and Spark rechecks their status.
    """
    if not isinstance(source, StagedTables):
        return source(VOYAGES).where(is_completed(rules))
    predicates = (
        []
        if rules.status_collation
        else [source.database.same_text("status", COMPLETED)]
    )
    if homeward:
        home_ports = source(PORTS).where(is_home_port("cidade", rules))
        min_id, max_id = home_ports.agg(F.min(PORTS.key), F.max(PORTS.key)).first()
        predicates.append(
            "1 = 0"
            if min_id is None
            else f"{DESTINATION_PORT_FK.column} BETWEEN {min_id} AND {max_id}"
        )
    return source(VOYAGES, *predicates).where(is_completed(rules))


def with_ports(voyages: DataFrame, source: TableReader) -> DataFrame:
    """Join voyages to their destination and origin ports, dropping voyages that lack either."""
    voyages = follow(
        voyages,
        DESTINATION_PORT_FK,
        source,
        cidade_destino="cidade",
        pais_destino="pais",
    )
    origin_text_too_long = any_longer_than(TEXT_LIMIT, *PORTS.text_columns)
    voyages = follow(
        voyages,
        ORIGIN_PORT_FK,
        source,
        cidade_origem="cidade",
        pais_origem="pais",
        long_origin=origin_text_too_long,
    )
    return voyages.withColumnsRenamed(
        {ORIGIN_PORT_FK.column: "id_origem", DESTINATION_PORT_FK.column: "id_destino"}
    )


def vessels_with_company(source: TableReader) -> DataFrame:
    """Return vessels with their company name, dropping those without a matching company."""
    return follow(
        source(VESSELS), VESSEL_COMPANY_FK, source, "nomeempresabarco"
    ).select("idbarco", *VESSEL_COLUMNS)


def with_vessel_and_skipper(voyages: DataFrame, source: TableReader) -> DataFrame:
    """Join voyages to their vessel, company and skipper, dropping voyages that lack any of them."""
    vessel_text_too_long = any_longer_than(
        TEXT_LIMIT, *VESSELS.text_columns, "nomeempresabarco"
    )
    skipper_text_too_long = any_longer_than(TEXT_LIMIT, *SKIPPERS.text_columns)
    return (
        voyages.withColumnsRenamed(
            {VOYAGE_VESSEL_FK.column: "idbarco", VOYAGE_SKIPPER_FK.column: "idcondutor"}
        )
        .join(
            vessels_with_company(source).withColumn(
                "long_vessel", vessel_text_too_long
            ),
            "idbarco",
        )
        .join(
            source(SKIPPERS).withColumn("long_skipper", skipper_text_too_long),
            "idcondutor",
        )
    )


def denormalized_voyages(
    source: TableReader, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return completed voyages to the home port, inner-joined to their ports, vessel, company and skipper.

    The ``long_*`` flags mark dimension members with strings that exceed the warehouse's length limit. They are
    computed before the joins, so a load that needs only the flags never shuffles the strings.
    """
    completed = with_ports(completed_voyages(source, rules, homeward=True), source)
    return with_vessel_and_skipper(
        completed.where(is_home_port("cidade_destino", rules)), source
    )


def container_totals(containers: DataFrame) -> DataFrame:
    """Return the container row count, distinct container count and total weight per voyage."""
    aggregations = {"container_rows": "count(*)", "weight": "sum(pesocontentor)"}
    return project(
        aggregate_with_distinct_ids(
            containers,
            VOYAGE_FK.column,
            CONTAINERS.key,
            "num_contentores",
            **aggregations,
        ),
        "container_rows",
        "num_contentores",
        peso_total_contentores_kg="CAST(weight AS decimal(22,3))",
        idviagem=VOYAGE_FK.column,
    )


def fee_totals(fees: DataFrame) -> DataFrame:
    """Return the fee row count and total revenue per voyage."""
    voyage_id = F.col(VOYAGE_FK.column).alias("idviagem")
    return aggregate(
        fees, voyage_id, fee_rows=F.count("*"), receita_taxas_eur=F.sum("valor")
    )


def with_totals(
    voyages: DataFrame, source: TableReader, predicate: str = "true"
) -> DataFrame:
    """Add container and fee totals to each voyage, defaulting to zero where no rows match.

    Totals are valid only for voyages that satisfy ``predicate``. If the containers table is large, those voyages are counted
    first. If they are few enough to broadcast, as in a daily load, a semi join drops all other containers and fees at the scan.
    """
    containers, fees = source(CONTAINERS), source(FEES)
    if is_large(containers):
        staged = stage(
            voyages, "totalled-voyages", needed=F.count_if(F.expr(predicate))
        )
        voyages = staged.rows
        if staged.metrics["needed"] <= MAX_BROADCAST_VOYAGES:
            voyage_ids = F.broadcast(
                project(voyages.where(predicate), **{VOYAGE_FK.column: VOYAGES.key})
            )
            containers, fees = (
                df.join(voyage_ids, VOYAGE_FK.column, "left_semi")
                for df in (containers, fees)
            )
    return attach_totals(
        voyages, "idviagem", container_totals(containers), fee_totals(fees)
    )


def voyage_hours() -> Column:
    """Return an operational voyage's duration in whole hours, or 0 if either timestamp is null."""
    return F.coalesce(elapsed_hours("datapartida", "datachegada"), F.lit(0))


def extract_voyages(source: TableReader, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return :func:`denormalized_voyages` with totals and duration added."""
    return with_totals(denormalized_voyages(source, rules), source).withColumn(
        "duracao_viagem_horas", voyage_hours()
    )


def fan_out_totals() -> dict[str, Column]:
    """Return expressions for the inflated voyage totals that a fan-out join of containers and fees would produce.

    The join is never executed: each sum is multiplied by the other table's row count.
    """

    def scale_by_row_count(amount_column: str, count_column: str) -> Column:
        return F.col(amount_column) * F.greatest(count_column, F.lit(1)).cast(
            "decimal(15,0)"
        )

    return {
        "peso_total_contentores_kg": scale_by_row_count(
            "peso_total_contentores_kg", "fee_rows"
        ),
        "receita_taxas_eur": scale_by_row_count("receita_taxas_eur", "container_rows"),
    }


@job
def voyage_extract(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Extract completed voyages to the home port with their attributes, container count, weight, fees and duration."""
    ctx = Site(spark, place)
    return extract_voyages(ctx.source, ctx.settings).select(
        *VOYAGE_COLUMNS, *TOTALS, "duracao_viagem_horas"
    )


@job
def voyage_extract_fanout(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Compare the correct totals with those inflated by a fan-out join of containers and fees.

    Use this to reconcile against a warehouse that was loaded with such a join.
    """
    ctx = Site(spark, place)
    return project(
        extract_voyages(ctx.source, ctx.settings),
        "idviagem",
        "container_rows",
        "fee_rows",
        "num_contentores",
        true_weight_kg="peso_total_contentores_kg",
        true_revenue_eur="receita_taxas_eur",
        **fan_out_totals(),
    )


@job
def extract_exclusions(spark: SparkSession, place: DataLocation) -> DataFrame:
    """List the operational voyages excluded from the extract, with the first check that each one fails."""
    ctx = Site(spark, place)
    source, match_flag = ctx.source, F.lit(True)
    vessels = follow(
        source(VESSELS), VESSEL_COMPANY_FK, source, how="left", has_company=match_flag
    )
    voyages = follow(
        source(VOYAGES),
        DESTINATION_PORT_FK,
        source,
        "cidade",
        how="left",
        has_destination=match_flag,
    )
    voyages = follow(voyages, ORIGIN_PORT_FK, source, how="left", has_origin=match_flag)
    voyages = follow(
        voyages,
        VOYAGE_VESSEL_FK,
        {VESSELS: vessels}.get,
        "has_company",
        how="left",
        has_vessel=match_flag,
    )
    voyages = follow(
        voyages, VOYAGE_SKIPPER_FK, source, how="left", has_skipper=match_flag
    )
    checks = {
        "not_completed": is_completed(ctx.settings),
        "no_destination": F.col("has_destination"),
        "other_destination": is_home_port("cidade", ctx.settings),
        "no_origin": F.col("has_origin"),
        "no_vessel": F.col("has_vessel"),
        "no_company": F.col("has_company"),
        "no_skipper": F.col("has_skipper"),
    }
    reason = F.coalesce(
        *[F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items()]
    )
    return project(voyages, "idviagem", reason=reason, status="status").where(
        "reason IS NOT NULL"
    )
