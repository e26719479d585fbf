"""DataFrame helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.execution import WriteResult, stage
from quaystar.operators.relational import aggregate, alias_columns

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_intermediate(df: DataFrame, label: str, **metrics: Column) -> WriteResult:
    """Write an intermediate table to shared storage, and have Spark delete its upstream shuffle files immediately.

    A job then needs disk space only for its largest step, rather than for all steps until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df, label, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before work that costs more than the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def pack_input_columns() -> Column:
    """Pack all input columns into one struct, so that their names cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the :func:`pack_input_columns` struct and append ``results``, replacing input columns of the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        *alias_columns(results),
    )


def search_sorted(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements <= ``value`` by binary search in an array of up to ``max_size``. Returns 0 for a null value."""
    steps = F.array(
        *[F.lit(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


def sample_per_class(df: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct values of ``key`` per ``label``, taking those with the lowest hashes.

    The sample does not depend on partitioning. Each class is downsampled to about twice the limit before the shuffle,
    so no task receives all rows of a large class.
    """
    hashed = df.select(label, key, (F.xxhash64(key) / 2.0**64 + 0.5).alias("_draw"))
    rates = aggregate(
        hashed, label, _rate=(2 * limit + 50) / F.approx_count_distinct("_draw")
    )
    # The scalar subquery sends one sampling rate per class to every task.
    rate_by_label = rates.agg(
        F.map_from_entries(F.collect_list(F.struct(label, "_rate")))
    ).scalar()
    downsampled = hashed.where(F.col("_draw") <= rate_by_label[F.col(label)]).distinct()
    row_number = F.row_number().over(Window.partitionBy(label).orderBy("_draw", key))
    return (
        downsampled.withColumn("_place", row_number)
        .where(F.col("_place") <= limit)
        .select(label, key)
    )
