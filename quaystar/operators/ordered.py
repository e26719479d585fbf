"""Skew-resistant window functions: row numbers, running totals and lag/lead over groups of any size.

A standard window processes a whole group in one task. Here the rows are first range-partitioned
into balanced slices along the sort order, so a large group spans many slices. The window is evaluated
within each slice, and only a one-row partial aggregate is shared with the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaystar.execution import checkpoint, checkpoint_with_metrics
from quaystar.operators.relational import aggregate, join_lookup, alias_columns, project


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated across slices (range partitions) in three phases.

    ``summarise`` takes the sort key and aggregates a group's rows within one slice. ``carry`` combines the partial
    aggregates of the group's other slices. ``finish`` merges that result with the window over the current slice.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sliced_sum(
    amount: Column, frame: Callable[[WindowSpec], WindowSpec]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda sort_key: F.sum(amount),
        lambda summary, cross_slice_window: F.sum(summary).over(
            frame(cross_slice_window)
        )
        - summary,
        lambda carry, local_window: F.sum(amount).over(frame(local_window))
        + F.coalesce(carry, F.lit(0)),
    )


def _adjacent_row(
    columns: Sequence[str], boundary_fn, offset_fn
) -> SlicedWindowFunction:
    row = F.struct(*columns)
    return SlicedWindowFunction(
        lambda sort_key: boundary_fn(row, sort_key),
        lambda summary, cross_slice_window: offset_fn(summary).over(cross_slice_window),
        lambda carry, local_window: F.coalesce(
            offset_fn(row).over(local_window), carry
        ),
    )


def running_sum(amount: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null ``amount``, up to and including the current row."""
    return _sliced_sum(amount, _cumulative_frame)


def total(amount: Column) -> SlicedWindowFunction:
    """Return the sum of a non-null ``amount`` over the row's entire group."""
    return _sliced_sum(amount, _unbounded_frame)


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for the first row of a group."""
    return _adjacent_row(columns, F.max_by, F.lag)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the last row of a group."""
    return _adjacent_row(columns, F.min_by, F.lead)


def with_ordered_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: SlicedWindowFunction,
) -> DataFrame:
    """Add the ``outputs`` columns, computed per ``keys`` group in ascending ``order``, which must have no ties.

    If ``keys`` is empty, all rows form one group. Null keys are grouped like any other value.
    """
    sliced_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    sort_key = F.struct(*order)
    join_key = F.struct("_slice", *keys)
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = {name: fn.summarise(sort_key) for name, fn in outputs.items()}
    carry_df = project(
        aggregate(_boundary_groups(sliced_df, keys), "_slice", *keys, **summaries),
        _piece=join_key,
        _carried=F.struct(
            *alias_columns(
                {
                    name: fn.carry(F.col(name), cross_slice_window)
                    for name, fn in outputs.items()
                }
            )
        ),
    )
    # Safe to broadcast: at most two rows per slice.
    joined_df = sliced_df.join(
        F.broadcast(carry_df), join_key == F.col("_piece"), "left"
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    results = {
        name: fn.finish(F.col(f"_carried.{name}"), local_window)
        for name, fn in outputs.items()
    }
    return joined_df.select(*df.columns, *alias_columns(results))


def _boundary_groups(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each slice's first and last group, the only groups that can span slices."""
    if not keys:
        return sliced_df
    group_key = F.struct(*keys)
    # Safe to broadcast: one row per slice.
    bounds_df = F.broadcast(
        aggregate(sliced_df, "_slice", _first=F.min(group_key), _last=F.max(group_key))
    )
    return sliced_df.join(bounds_df, "_slice").where(
        (group_key == F.col("_first")) | (group_key == F.col("_last"))
    )


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in ascending ``order`` using a single distributed sort."""
    sorted_df, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        ),
        last_slice=F.max("_slice"),
    )
    if not metrics["last_slice"]:
        return sorted_df.selectExpr(
            *[f"`{column}`" for column in df.columns], f"_place + 1 AS {output_col}"
        )
    offsets_df = aggregate(
        sorted_df, "_slice", size=F.count("*"), start=F.min("_place")
    ).selectExpr(
        "_slice", "sum(size) OVER (ORDER BY _slice) - size - start + 1 AS _shift"
    )
    # Safe to broadcast: one row per slice.
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``value_col``. As in SQL ``RANK``, ties share a rank and leave gaps."""
    df = checkpoint(df)
    counts_df = aggregate(df, *keys, value_col, _ties=F.count("*")).withColumn(
        "_descending", -F.col(value_col)
    )
    cumulative_df = with_ordered_windows(
        counts_df, keys, ["_descending"], _through=running_sum(F.col("_ties"))
    )
    ranks_df = cumulative_df.selectExpr(
        *keys, value_col, f"_through - _ties + 1 AS {output_col}"
    )
    return join_lookup(df, ranks_df, [*keys, value_col], nulls_match=True)


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return each group's exact ``lower_middle`` and ``upper_middle`` values, which are equal for odd-sized groups.

    ``df`` is a frequency table with one row per group and distinct value, and its frequency in ``count_col``.
    """
    cumulative_df = with_ordered_windows(
        df,
        keys,
        [value_col],
        _through=running_sum(F.col(count_col)),
        _size=total(F.col(count_col)),
    )
    return aggregate(
        cumulative_df.where("2 * _through >= _size"),
        *keys,
        lower_middle=F.min(value_col),
        upper_middle=F.min(F.when(F.expr("2 * _through > _size"), F.col(value_col))),
    )
