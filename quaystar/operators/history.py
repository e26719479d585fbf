"""Build slowly changing dimension (SCD) history from timestamped observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.operators.ordered import (
    lead_row,
    with_ordered_windows,
    lag_row,
    running_sum,
    total,
)


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a key's observations with unchanged ``tracked_cols``.

    Each row has a 1-based ``version``, ``valid_from``, ``valid_to`` (the next version's start, null for the current
    version) and its observation count in ``sightings``. Reverting to earlier values starts a new version.
    """
    one = F.lit(1)
    numbered_df = with_ordered_windows(
        df,
        keys,
        [time_col, tiebreak_col],
        _place=running_sum(one),
        _all=total(one),
        _before=lag_row(*tracked_cols),
    )
    changes_df = numbered_df.where(
        ~F.col("_before").eqNullSafe(F.struct(*tracked_cols))
    ).drop("_before", tiebreak_col)
    versions_df = with_ordered_windows(
        changes_df,
        keys,
        ["_place"],
        _version=running_sum(one),
        _next=lead_row(time_col, "_place"),
    )
    return versions_df.select(
        *keys,
        F.col("_version").cast("int").alias("version"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.col(f"_next.{time_col}").alias("valid_to"),
        F.expr("coalesce(_next._place, _all + 1) - _place AS sightings"),
    )
