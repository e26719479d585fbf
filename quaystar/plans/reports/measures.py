"""Additive measures shared by the reports.

Reports pre-aggregate facts by the required keys with :func:`summarise` before joining dimensions. This
reduces the join input and avoids skew by collapsing the busiest vessel or port into a single row. Unused
measures are pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from quaystar.functions.numbers import safe_divide
from quaystar.model.spec import ForeignKey, TableReader
from quaystar.model.star import FACT, ROUGH_SEA_STATES
from quaystar.operators.relational import aggregate, follow

# Maps each measure to its SQL type and its aggregate expression over the fact table.
_MEASURES = {
    "voyages": ("bigint", "count(*)"),
    "revenue_eur": ("decimal(22,2)", "sum(receita_taxas_eur)"),
    "containers": ("bigint", "sum(num_contentores)"),
    "weight_kg": ("decimal(22,3)", "sum(peso_total_contentores_kg)"),
    "teu": ("bigint", "sum(teu_total)"),
    "hours": ("decimal(22,2)", "sum(duracao_viagem_horas)"),
    "timed_voyages": ("bigint", "count(duracao_viagem_horas)"),
    "rough_voyages": ("bigint", f"count_if(estado_mar IN {ROUGH_SEA_STATES})"),
    "enriched_voyages": ("bigint", "count(estado_mar)"),
}

ALL_MEASURES = tuple(_MEASURES)
TRAFFIC_MEASURES = ("voyages", "revenue_eur", "containers", "weight_kg")


def _cast_measure(name: str, agg_sql: str) -> str:
    return f"CAST(coalesce({agg_sql}, 0) AS {_MEASURES[name][0]})"


def fact_aggregates(*names: str) -> dict[str, str]:
    """Return aggregate expressions that compute the named measures from facts, coalescing nulls to 0."""
    return {name: _cast_measure(name, _MEASURES[name][1]) for name in names}


def rollup_aggregates(*names: str) -> dict[str, str]:
    """Return aggregate expressions that sum the named measures over pre-aggregated rows."""
    return {name: _cast_measure(name, f"sum({name})") for name in names}


def mean_hours() -> Column:
    """Compute the mean voyage duration over pre-aggregated rows, excluding voyages with a null duration."""
    return safe_divide("sum(hours)", "sum(timed_voyages)")


def summarise(facts: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate all measures by ``group_keys``."""
    return aggregate(facts, *group_keys, **fact_aggregates(*ALL_MEASURES))


def summarise_by_dimension(
    read_star: TableReader,
    fk: ForeignKey,
    *attributes: str,
    also_by: tuple[str, ...] = (),
) -> DataFrame:
    """Aggregate all measures per dimension member and join the given attributes. Unmatched keys are dropped."""
    return follow(
        summarise(read_star(FACT), fk.column, *also_by), fk, read_star, *attributes
    )
