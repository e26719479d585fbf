"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.operators.relational import aggregate, join_lookup

# Number of leading hash bits used to bucket each stratum into hash ranges.
_RANGE_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id: str,
    sample_size: Callable[[Column], Column],
) -> DataFrame:
    """Sample exactly ``sample_size(n)`` rows from each stratum of size n, adding ``stratum_size`` and ``sample_size``.

    Selects the rows with the lowest hashes of the unique ``row_id``, so the sample does not depend on row order.
    Each stratum is first counted by hash range, so only the ranges containing sampled rows need sorting.
    """
    hashed = df.withColumn("_hash", F.xxhash64(row_id)).withColumn(
        "_range", F.shiftright("_hash", 64 - _RANGE_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    ranges = (
        aggregate(hashed, *strata, "_range", _rows=F.count("*"))
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_earlier",
            F.sum("_rows").over(stratum_window.orderBy("_range")) - F.col("_rows"),
        )
        .withColumn("sample_size", sample_size(F.col("stratum_size")))
        .where("_earlier < sample_size")
    )
    range_window = Window.partitionBy(*strata, "_range").orderBy("_hash", row_id)
    return (
        join_lookup(hashed, ranges, [*strata, "_range"], "inner", nulls_match=True)
        .withColumn("_rank", F.col("_earlier") + F.row_number().over(range_window))
        .where("_rank <= sample_size")
        .select(*df.columns, "stratum_size", "sample_size")
    )
