"""Export warehouse tables in alternative column layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.jobs import DataLocation, job
from quaystar.model.star import FACT, MYSQL_FACT_LAYOUT
from quaystar.operators.relational import project
from quaystar.site import Site


@job
def fact_layout_mysql(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Export the fact table with the column names and order of the model's MySQL layout."""
    ctx = Site(spark, place)
    return ctx.save("fact_layout_mysql", project(ctx.star(FACT), **MYSQL_FACT_LAYOUT))
