"""Time interval operators that avoid self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.operators.ordered import with_ordered_windows, running_sum
from quaystar.operators.relational import aggregate


def count_overlaps(
    df: DataFrame,
    id_col: str,
    start_col: str,
    end_col: str,
    resource_cols: Sequence[str],
) -> DataFrame:
    """For each interval and resource column, count the other intervals that overlap it on the same resource.

    Intervals must end after they start. Adjacent intervals do not overlap, and a null resource never matches.
    Uses a sweep line: an interval overlaps those that start before it ends, minus those that have ended by its
    start. Both are running counts over the sorted endpoints, so n intervals cost a sort rather than n^2 comparisons.
    The result has ``id_col`` and one count column named after each resource column.
    """
    endpoints_df = (
        df.select(
            id_col,
            start_col,
            end_col,
            F.posexplode(F.array(*resource_cols)).alias("kind", "resource"),
        )
        .where("resource IS NOT NULL")
        .selectExpr(
            id_col,
            "kind",
            "resource",
            f"stack(2, {end_col}, 0, {start_col}, 1) AS (moment, opens)",
        )
    )
    running_counts_df = with_ordered_windows(
        endpoints_df,
        ["kind", "resource"],
        ["moment", "opens", id_col],
        started=running_sum(F.col("opens")),
        ended=running_sum(1 - F.col("opens")),
    )
    delta = F.expr("if(opens = 1, -ended, started - 1)")
    counts = {
        name: F.sum(F.when(F.col("kind") == i, delta).otherwise(0))
        for i, name in enumerate(resource_cols)
    }
    return aggregate(running_counts_df, id_col, **counts)
