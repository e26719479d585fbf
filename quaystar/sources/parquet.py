"""Readers for folders containing one Parquet dataset per table."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quaystar.model.spec import Table, TableReader
from quaystar.sources.files import require_path


def table_path(folder: str, table: Table) -> str:
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet with the declared schema, which skips schema inference and fails on type drift."""
    return spark.read.schema(table.schema).parquet(require_path(spark, path))


def folder_tables(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader for ``<folder>/<name>.parquet`` tables that lists each table's files once, on first access."""
    return cache(lambda table: read_parquet(spark, table_path(folder, table), table))
