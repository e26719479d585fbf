"""Multi-column clustering of rows into shards along a Hilbert curve.

Neighbours on the curve are neighbours in every dimension, so each shard, and each file and row group in it, covers a
narrow range of every column. Readers that filter on any of them can then skip most files using min/max statistics.

Rows are processed with built-in Spark functions only. They are sorted in balanced slices to handle skew: a value
shared by a third of the rows is spread over as many tasks as any other third.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quaystar.execution import stage
from quaystar.llm.frames import search_sorted, pack_input_columns, unpack_with_results
from quaystar.operators.ordered import with_ordered_windows, running_sum, total
from quaystar.operators.relational import aggregate, alias_columns, project

# The curve index and state are packed into one 64-bit integer.
MAX_DIMENSIONS = 5
MAX_BITS = 11
_STATE_BITS = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0 to ``num_shards`` - 1) and ``slot`` (0-based curve position within the shard).

    Each of the ``dimensions`` (numeric, string or temporal) is bucketed into up to 2 ** ``bits`` cells of similar row
    count. Nulls sort first. Rows in one cell are ordered by ``key``, and duplicate rows each get their own slot.

    Without ``weight``, shard row counts differ by at most one. With it, each shard's total is within the largest weight
    of the mean; a weight that is null or below 1 counts as 1. Empty input gives empty output. The three result columns
    replace input columns of the same names. All columns are shuffled, so drop wide ones that are not needed.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS
        and 1 <= bits <= MAX_BITS
        and num_shards >= 1
    ):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits and at least one shard"
        )
    value_cols = {f"value_{axis}": F.col(name) for axis, name in enumerate(dimensions)}
    row_weight = (
        F.greatest(F.col(weight).cast("bigint"), F.lit(1))
        if weight
        else F.lit(1).cast("bigint")
    )
    inputs = df.select(
        pack_input_columns(),
        *alias_columns({"key": F.col(key), "load": row_weight, **value_cols}),
    )
    source = stage(inputs, "shard-rows", load=F.sum("load"))
    cells = _rank_to_cells(source.rows, list(value_cols), bits)
    bucketed = project(source.rows, "row", "key", "load", cells=F.array(*cells))
    indexed = project(
        bucketed,
        "row",
        "key",
        "load",
        index=hilbert_index(F.col("cells"), len(dimensions), bits),
    )
    running_totals = {
        "place": running_sum(F.lit(1)),
        "through": running_sum(F.col("load")),
    }
    ordered = with_ordered_windows(
        indexed, [], ["index", "key", "load"], **running_totals
    )
    # Assign each row to the shard containing the midpoint of its cumulative weight range.
    shard = f"int((2 * CAST(through AS decimal(20)) - load) * {num_shards} DIV {2 * (source.metrics['load'] or 1)})"
    sharded = stage(
        project(ordered, "row", "index", "place", shard=shard), "shard-runs"
    ).rows
    # The broadcast side has only one row per shard.
    with_offsets = sharded.join(
        F.broadcast(aggregate(sharded, "shard", first=F.min("place"))), "shard"
    )
    return unpack_with_results(
        with_offsets,
        curve_index=F.col("index"),
        shard=F.col("shard"),
        slot=F.col("place") - F.col("first"),
    )


def write_shards(
    sharded: DataFrame, path: str, num_partitions: int | None = None
) -> None:
    """Write :func:`assign_shards` output as Parquet partitioned by shard, with a contiguous curve range per file."""
    partitioned = sharded.repartitionByRange(
        *([num_partitions] if num_partitions else []), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(coordinates: Column, dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of an array of coordinates, each from 0 to 2 ** ``bits`` - 1."""
    transitions = F.expr(
        f"array({', '.join(map(str, _build_transition_table(dimensions)))})"
    )

    def apply_transition(acc: Column, bit: Column) -> Column:
        """Look up the next digit and state. ``acc`` packs the index into its high bits and the state into its low bits."""
        corner = sum(
            F.getbit(coordinates[axis], bit) * (1 << axis) for axis in range(dimensions)
        )
        transition = transitions[
            ((acc % (1 << _STATE_BITS)) * (1 << dimensions) + corner).cast("int")
        ]
        return (
            F.shiftleft(F.shiftright(acc, _STATE_BITS), _STATE_BITS + dimensions)
            + transition
        )

    bit_positions = F.sequence(F.lit(bits - 1), F.lit(0))
    return F.shiftright(
        F.aggregate(bit_positions, F.lit(0).cast("bigint"), apply_transition),
        _STATE_BITS,
    )


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a lookup table from each (state, cube corner) pair to its packed index digit and next state.

    A state is the axis along which the curve crosses the cube and the corner where it enters (Hamilton, "Compact
    Hilbert indices", 2006). After the corresponding rotation and reflection, corners are visited in Gray-code order.
    """
    num_corners = 1 << dimensions

    def to_gray_code(number: int) -> int:
        return number ^ (number >> 1)

    def rotate_left(corner: int, axis: int) -> int:
        return (
            (corner << (axis + 1)) | (corner >> (dimensions - axis - 1))
        ) % num_corners

    transitions = [0] * (dimensions * num_corners * num_corners)
    for state in range(dimensions * num_corners):
        axis, entry = divmod(state, num_corners)
        for digit in range(num_corners):
            subcube_entry = to_gray_code((digit - 1) & ~1) if digit else 0
            odd_digit = (digit - 1) | 1
            subcube_axis = (
                (to_gray_code(odd_digit) ^ to_gray_code(odd_digit + 1)).bit_length() - 1
                if digit
                else 0
            )
            next_state = (axis + subcube_axis + 1) % dimensions * num_corners + (
                entry ^ rotate_left(subcube_entry, axis)
            )
            transitions[
                state * num_corners + (entry ^ rotate_left(to_gray_code(digit), axis))
            ] = (digit << _STATE_BITS) + next_state
    return transitions


def _rank_to_cells(df: DataFrame, columns: Sequence[str], bits: int) -> list[Column]:
    """Return a quantile bucket (cell) expression for each column, based on the exact rank of its values."""
    grouped = df.groupingSets([[column] for column in columns], *columns)
    counts = grouped.agg(F.grouping_id().alias("axis"), F.count("*").alias("n"))
    ranked = with_ordered_windows(
        counts,
        ["axis"],
        columns,
        through=running_sum(F.col("n")),
        everything=total(F.col("n")),
    )
    midpoint_cell = F.expr(
        f"int((2 * through - n) * {1 << bits} DIV (2 * everything)) AS cell"
    )
    # At most 2 ** bits rows per dimension are collected to the driver and inlined into the plan as literals.
    boundaries = sorted(
        aggregate(
            ranked,
            midpoint_cell,
            "axis",
            **{column: F.min(column) for column in columns},
        ).collect()
    )

    def bucketize(column: str) -> Column:
        column_boundaries = [row for row in boundaries if row[column] is not None]
        lower_bounds = F.lit([row[column] for row in column_boundaries]).cast(
            ArrayType(df.schema[column].dataType)
        )
        return F.lit([0, *(row.cell for row in column_boundaries)])[
            search_sorted(lower_bounds, len(column_boundaries), F.col(column))
        ]

    return [bucketize(column) for column in columns]
