"""Partial aggregation of sketches for jobs with many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from quaystar.operators.relational import aggregate, project

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

TASKS_PER_MERGE = 512


def partial_sketches(
    df: DataFrame, /, *by: str, **aggregates: Column | str
) -> DataFrame:
    """Compute partial aggregates per ``by`` group and batch of tasks. The caller performs the final merge.

    Every task builds its own sketch. With hundreds of thousands of tasks, sending all of a group's sketches to
    a single reducer would make that reducer the bottleneck.
    """
    batched = project(df, "*", _tasks=f"spark_partition_id() DIV {TASKS_PER_MERGE}")
    return aggregate(batched, *by, "_tasks", **aggregates).drop("_tasks")
