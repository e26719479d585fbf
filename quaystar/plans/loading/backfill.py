"""Backfill operational history in yearly batches, so an interruption loses at most one batch."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently
from quaystar.jobs import DataLocation, job
from quaystar.model.spec import Table, TableReader
from quaystar.model.star import D_DATE, D_LOCATION, D_SKIPPER, D_VESSEL, MEMBER_FKS
from quaystar.operators.relational import single_row
from quaystar.operators.validation import conform_to_schema
from quaystar.plans.loading import relational
from quaystar.plans.loading.common import append_validated_facts
from quaystar.settings import DEFAULT_RULES, Rules
from quaystar.site import Site
from quaystar.sources.warehouse import StarTransaction, Warehouse

LEDGER = Table(
    "backfill_ledger",
    {
        "ano": "int",
        "voyages": "bigint",
        "new_vessels": "bigint",
        "new_skippers": "bigint",
        "new_locations": "bigint",
        "new_dates": "bigint",
        "revenue_eur": "decimal(22,2)",
    },
)


class BackfillStopped(Exception):
    """Raised when a stop request aborts the current backfill batch."""


def backfill(
    warehouse: Warehouse,
    source: TableReader,
    rules: Rules = DEFAULT_RULES,
    should_stop: Callable[[list[int]], bool] | None = None,
) -> DataFrame:
    """Load new voyages with one commit per departure year, in ascending order, and return the ledger.

    Each batch commits its dimension members, facts and ledger row atomically. A restart skips voyages that are
    already loaded and resumes with the remaining years. ``should_stop`` is called with the uncommitted years
    after a batch's dimension members are written and before its facts are.
    """
    staged_voyages = relational.stage_voyages(
        warehouse, source, rules, by_year=True
    ).rows
    voyages = staged_voyages.where(relational.INSERTED)
    with warehouse.change() as txn:
        if LEDGER.name not in txn:
            txn.declare(LEDGER.name, LEDGER.schema)
        years, _ = run_concurrently(
            txn.spark,
            lambda: sorted(
                year for (year,) in voyages.select("ano").distinct().collect()
            ),
            lambda: relational.quarantine_voyages(
                txn, staged_voyages.where(relational.QUARANTINED)
            ),
        )
    for batch_index, year in enumerate(years):
        batch = voyages.where(F.col("ano") == year)
        with warehouse.change() as txn:
            new_member_counts = relational.add_dimensions(txn, source, batch)
            if should_stop and should_stop(years[batch_index:]):
                raise BackfillStopped(f"stopped before the facts of {year}")
            _append_ledger_entry(txn, batch, year, new_member_counts)
    return warehouse.read(LEDGER.name)


def _append_ledger_entry(
    txn: StarTransaction,
    voyages: DataFrame,
    year: int,
    new_member_counts: dict[Table, int],
) -> None:
    facts = relational.as_facts(voyages, txn.table)
    write_result = append_validated_facts(
        txn, facts, relational.SOURCE, MEMBER_FKS, revenue=F.sum("receita_taxas_eur")
    )
    entry = single_row(
        txn.spark,
        ano=year,
        voyages=write_result.count,
        new_vessels=new_member_counts[D_VESSEL],
        new_skippers=new_member_counts[D_SKIPPER],
        new_locations=new_member_counts[D_LOCATION],
        new_dates=new_member_counts[D_DATE],
        revenue_eur=write_result.metrics["revenue"],
    )
    txn.append(LEDGER.name, conform_to_schema(entry, LEDGER))


@job
def backfill_with_restart(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Backfill a new warehouse year by year and return the ledger of what each batch added.

    If no warehouse is configured, the job also exercises recovery: it aborts once partway through the last batch
    and resumes from the committed state.
    """
    ctx = Site(spark, place)
    if not ctx.settings.warehouse:
        with suppress(BackfillStopped):
            backfill(
                ctx.blank_warehouse(),
                ctx.source,
                ctx.settings,
                lambda pending_years: len(pending_years) == 1,
            )
    return backfill(ctx.blank_warehouse(), ctx.source, ctx.settings)
