"""OLAP operations on a star schema: denormalisation, rollup, cube, slice and dice, pivot and top-N."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.model.spec import ForeignKey, Table, TableReader
from quaystar.operators.relational import aggregate, follow, alias_columns, project


def denormalize_facts(
    fact: Table, reader: TableReader, first: Sequence[ForeignKey] = ()
) -> DataFrame:
    """Join the facts to every dimension, adding each dimension attribute as ``<role>_<attribute>``.

    Facts with an unmatched foreign key are dropped. The foreign keys in ``first`` are joined before the others.
    """
    df = reader(fact)
    for fk in dict.fromkeys([*first, *fact.links]):
        attributes = {
            f"{fk.role}_{name}": name
            for name in fk.parent.columns
            if name != fk.parent.key
        }
        df = follow(df, fk, reader, **attributes)
    return df


def rollup(
    df: DataFrame, levels: Sequence[str], within: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Aggregate measures at every level of a hierarchy, separately for each ``within`` group.

    ``depth`` ranges from 0 for the total to the number of levels. Levels below a row's depth are null, so use
    ``depth`` to distinguish subtotals from null dimension values.
    """
    grouping_sets = [[*within, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    totals_df = df.groupingSets(grouping_sets, *within, *levels).agg(
        depth, *alias_columns(measures)
    )
    return totals_df.select(*within, "depth", *levels, *measures)


def distinct_rollup(df: DataFrame, levels: Sequence[str], member_col: str) -> DataFrame:
    """Compute a :func:`rollup` with the exact distinct count of non-null ``member_col`` values as ``members``.

    If ``df`` is partitioned by ``member_col``, the rows exploded for the higher levels are never shuffled.
    """
    exploded_df = df.withColumn("depth", F.explode(F.lit(list(range(len(levels) + 1)))))
    masked_cols = {
        level: f"if(depth > {i}, {level}, NULL)" for i, level in enumerate(levels)
    }
    memberships_df = project(exploded_df, member_col, "depth", **masked_cols).distinct()
    return aggregate(memberships_df, "depth", *levels, members=F.count(member_col))


def cube(df: DataFrame, dimensions: Sequence[str], **measures: Column) -> DataFrame:
    """Aggregate measures for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the last dimension as the least significant bit.
    """
    totals_df = df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *alias_columns(measures)
    )
    return totals_df.select("rolled_up", *dimensions, *measures)


def distinct_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    member_col: str,
    fixed: Collection[str] = (),
) -> DataFrame:
    """Compute a :func:`cube` with the exact distinct count of ``member_col`` as ``members``.

    ``df`` must already be deduplicated to one row per member and cell, which bounds the rows per member. It is
    repartitioned by member once, so expanding to every subtotal and deduplicating needs no further shuffle.
    Each member has a single value in the ``fixed`` dimensions, so counts are additive across them.
    """
    bits = {name: 1 << i for i, name in enumerate(reversed(dimensions))}

    def expand_subtotals(
        input_df: DataFrame, rollup_cols: Collection[str]
    ) -> DataFrame:
        bitmasks = [
            sum(subset_bits)
            for subset_bits in product(*[(0, bits[name]) for name in rollup_cols])
        ]
        masked_cols = {
            name: F.expr(f"if(_subset & {bits[name]} = 0, {name}, NULL)")
            for name in rollup_cols
        }
        exploded_df = input_df.withColumn("_subset", F.explode(F.lit(bitmasks)))
        return exploded_df.withColumns(
            {**masked_cols, "rolled_up": F.expr("rolled_up + _subset")}
        ).drop("_subset")

    partitioned_df = project(df, member_col, *dimensions, rolled_up="0").repartition(
        member_col
    )
    memberships_df = expand_subtotals(
        partitioned_df, [name for name in dimensions if name not in fixed]
    ).distinct()
    counts_df = aggregate(
        memberships_df, "rolled_up", *dimensions, members=F.count(member_col)
    )
    return aggregate(
        expand_subtotals(counts_df, fixed),
        "rolled_up",
        *dimensions,
        members="sum(members)",
    )


def dice(
    df: DataFrame,
    members: Mapping[str, Collection],
    by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Filter each column to its values in ``members``, then aggregate measures at the ``by`` grain."""
    for column, allowed_values in members.items():
        df = df.where(F.col(column).isin(*allowed_values))
    return aggregate(df, *by, **measures)


def crosstab(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    labels: Mapping[Any, str],
    other_label: str,
    measure: Column,
) -> DataFrame:
    """Pivot a measure into one column per label, plus ``other_label`` for all other values and nulls.

    Passing the pivot values explicitly keeps the schema fixed and avoids an extra pass over the data.
    """
    label = F.coalesce(
        *[F.when(F.col(column) == value, name) for value, name in labels.items()],
        F.lit(other_label),
    )
    return (
        df.withColumn("_heading", label)
        .groupBy(*by)
        .pivot("_heading", [*labels.values(), other_label])
        .agg(measure)
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, with their row number as ``position``.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles only a few rows.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)


def fill_periods(totals_df: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for each missing year, month number or day between the first and last period.

    ``totals_df`` has one row per period, so its size is bounded by the calendar range.
    """
    periods_df = totals_df.agg(
        F.sequence(F.min(period_col), F.max(period_col)).alias("periods")
    )
    return (
        periods_df.select(F.explode("periods").alias(period_col))
        .join(totals_df, period_col, "left")
        .fillna(0)
    )
