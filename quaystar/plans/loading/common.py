"""Shared load steps: date dimension loading, quarantine, foreign key validation and audit logging."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.execution import WriteResult, run_concurrently, stage
from quaystar.functions.dates import calendar_columns
from quaystar.model.spec import Feed, ForeignKey, TableReader
from quaystar.model.star import (
    ARRIVAL_FK,
    D_DATE,
    DATE_FKS,
    DEPARTURE_FK,
    FACT,
    MEASURES,
    MEMBER_FKS,
    ORIGIN_FK,
    SKIPPER_FK,
    VESSEL_FK,
)
from quaystar.operators.dimensions import (
    find_first_occurrences,
    resolve_keys,
    find_new_members_by_natural_key,
)
from quaystar.operators.integrity import (
    IntegrityError,
    find_orphan_keys,
    require_no_violations,
)
from quaystar.operators.relational import follow, single_row
from quaystar.plans.loading.minted import get_id_high_water_mark
from quaystar.sources.store import Transaction
from quaystar.sources.warehouse import StarTransaction

log = logging.getLogger(__name__)

AUDIT_TABLE = "load_audit"

# A final transformation applied to new facts before they are written.
PostProcessor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadReport:
    """A load's input row counts by outcome. The five outcomes sum to ``rows_read``."""

    source: str
    rows_read: int
    inserted: int = 0
    skipped: int = 0
    updated: int = 0
    unmatched: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class LoadResult:
    """A completed load's row counts and the facts it wrote, read back from the warehouse."""

    report: LoadReport
    facts: DataFrame


def new_date_members(
    rows: DataFrame,
    columns: Sequence[str],
    order: str,
    existing_dates: DataFrame,
    key_floor: int | None = None,
) -> DataFrame:
    """Return date dimension rows for new dates in ``columns``, with IDs assigned in order of first occurrence."""
    first_occurrences = find_first_occurrences(rows, columns, order, "datacompleta")
    return find_new_members_by_natural_key(
        first_occurrences, existing_dates, D_DATE, [order, "role"], key_floor
    ).withColumns(calendar_columns("datacompleta"))


def add_dates(
    change: StarTransaction, rows: DataFrame, columns: Sequence[str], order: str
) -> WriteResult:
    """Append :func:`new_date_members` to the date dimension and report the ``first`` and ``last`` IDs as metrics."""
    new_dates = new_date_members(
        rows,
        columns,
        order,
        change.table(D_DATE),
        get_id_high_water_mark(change, D_DATE),
    )
    return change.add_members(
        D_DATE, new_dates, first=F.min(D_DATE.key), last=F.max(D_DATE.key)
    )


def with_date_keys(
    rows: DataFrame, columns: Sequence[str], date_dim: DataFrame
) -> DataFrame:
    """Add the departure and arrival foreign keys by looking up the two date ``columns``."""
    for fk, column in zip(DATE_FKS, columns, strict=True):
        rows = resolve_keys(rows, fk, date_dim, [column])
    return rows


def resolve_fact_dates(
    facts: DataFrame, star: TableReader, *extra_columns: str
) -> DataFrame:
    """Return facts with their date keys replaced by calendar dates."""
    facts = follow(facts, DEPARTURE_FK, star, data_partida="datacompleta")
    facts = follow(facts, ARRIVAL_FK, star, data_chegada="datacompleta")
    fk_columns = [fk.column for fk in MEMBER_FKS]
    return facts.select(
        FACT.key, *fk_columns, "data_partida", "data_chegada", *MEASURES, *extra_columns
    )


def denormalize_facts(facts: DataFrame, star: TableReader) -> DataFrame:
    """Join facts to their dimensions on all five foreign keys to add names and dates."""
    facts = follow(
        facts, VESSEL_FK, star, barco_nome="nome", barco_nomeempresa="nomeempresa"
    )
    facts = follow(facts, SKIPPER_FK, star, condutor_nome="nome")
    facts = follow(facts, ORIGIN_FK, star, origem_cidade="cidade")
    facts = follow(facts, DEPARTURE_FK, star, data_partida="datacompleta")
    return follow(facts, ARRIVAL_FK, star, data_chegada="datacompleta")


def rejects_table(source: str) -> str:
    return f"rejected_{source}"


def quarantine_records(change: Transaction, feed: Feed, rejected: DataFrame) -> int:
    """Store rejected records with their errors, skipping any already quarantined, and return the total rejected."""
    table_name = rejects_table(feed.name)
    if table_name not in change:
        return change.append(table_name, rejected).count
    staged_rejects = stage(rejected, table_name)
    record_key = F.struct("file", "position", *feed.columns)
    existing_keys = change.read(table_name).select(record_key.alias("kept"))
    change.append(
        table_name,
        staged_rejects.rows.join(existing_keys, record_key == F.col("kept"), "anti"),
    )
    return staged_rejects.count


def append_audit_record(change: Transaction, report: LoadReport) -> None:
    """Append a load's row counts to the audit table, keyed by the version the load commits."""
    change.append(
        AUDIT_TABLE, single_row(change.spark, load_no=change.version, **asdict(report))
    )


def append_validated_facts(
    change: StarTransaction,
    facts: DataFrame,
    source: str,
    given: Sequence[ForeignKey],
    **metrics: Column,
) -> WriteResult:
    """Append facts in a transaction, failing before commit unless all five foreign keys resolve.

    The ``given`` keys come from the input and are validated against their dimensions. The others come from
    dimension lookups, so they only need a null check.
    """
    any_null = " OR ".join(f"{fk.column} IS NULL" for fk in FACT.links)
    write_result = change.add_facts(
        facts, source, **metrics, unresolved=F.expr(f"count_if({any_null})")
    )
    if unresolved_count := write_result.metrics["unresolved"]:
        raise IntegrityError(f"{unresolved_count} new facts have a null key")
    if given:
        validate_foreign_keys(change, write_result.rows, given)
    return write_result


def validate_foreign_keys(
    change: StarTransaction, facts: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> None:
    """Fail the transaction if the new facts have orphan values in any of ``foreign_keys``."""
    require_no_violations(
        find_orphan_keys(
            {replace(FACT, links=tuple(foreign_keys)): facts}, change.table
        ),
        "keys of new facts",
    )


def unchanged(facts: DataFrame) -> DataFrame:
    return facts


def insert_facts(
    change: StarTransaction,
    facts: DataFrame,
    report: LoadReport,
    given: Sequence[ForeignKey] = FACT.links,
) -> LoadResult:
    """Append and validate the facts and write the audit record. Dimension members must already be written."""
    write_result, _ = run_concurrently(
        change.spark,
        lambda: append_validated_facts(change, facts, report.source, given),
        lambda: append_audit_record(change, report),
    )
    log.info("%s", report)
    return LoadResult(report, write_result.rows.select(*FACT.columns))
