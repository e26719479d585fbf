"""Resolve settings into a job's input tables and output stores."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quaystar.execution import scratch_path
from quaystar.jobs import DataLocation
from quaystar.model.feeds import FILE_ARCHIVE, FILE_KINDS
from quaystar.model.spec import Feed, Table, TableReader
from quaystar.model.star import FACT, LEGACY_FACTS, STAR_TABLES
from quaystar.settings import MissingSetting, Settings
from quaystar.sources.archive import unpack
from quaystar.sources.csv_files import read_csv_feed
from quaystar.sources.export import (
    shallow_clone_export,
    copy_star,
    exported_star,
    read_published,
)
from quaystar.sources.files import FileSystem, require_path
from quaystar.sources.jdbc import StagedTables
from quaystar.sources.parquet import folder_tables, read_parquet, table_path
from quaystar.sources.store import TableStore
from quaystar.sources.warehouse import StarTransaction, Warehouse


class Site:
    """Provides a job with the inputs and outputs configured for a deployment.

    If only an input folder is given, the job is a dry run: it executes in full but writes to
    scratch storage, leaving the input folder unchanged.
    """

    def __init__(self, spark: SparkSession, place: DataLocation) -> None:
        self.spark = spark
        self.settings = (
            place if isinstance(place, Settings) else Settings(data=os.fspath(place))
        )

    @cached_property
    def source(self) -> TableReader:
        """Reader for the operational tables."""
        if self.settings.source_db and not self.settings.source:
            return StagedTables(self.spark, self.settings.source_db)
        return folder_tables(self.spark, self._folder("source"))

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records, raising an error if the feed is missing."""
        path = getattr(self.settings, feed.name) or table_path(
            self._folder(feed.name), feed
        )
        if path.rstrip("/").endswith(".parquet"):
            return read_parquet(self.spark, path, feed)
        return read_csv_feed(self.spark, path, feed)

    def archive(self) -> DataFrame:
        """Read the archive table in the data folder, which stores both feeds' CSV files, one file per row."""
        return folder_tables(self.spark, self._folder("landing"))(FILE_ARCHIVE)

    def legacy_facts(self) -> DataFrame:
        """Read the legacy warehouse totals stored alongside the export."""
        return folder_tables(self.spark, self._folder("export"))(LEGACY_FACTS)

    def landing(self, *feeds: Feed) -> list[str]:
        """Return each feed's raw CSV folder, unpacking the archive if no landing folder is configured."""
        kinds = [FILE_KINDS[feed] for feed in feeds]
        folder = self.settings.landing
        if not folder:
            folder = scratch_path(self.spark, "landing")
            unpack(self.archive(), folder, kinds)
        return [require_path(self.spark, f"{folder}/{kind}") for kind in kinds]

    @cached_property
    def stored(self) -> TableReader:
        """Reader for the star schema tables exactly as stored."""
        return self._star(only_used=True)

    @cached_property
    def star(self) -> TableReader:
        """Reader for the star schema tables, for use in fact joins. Dimensions may include unreferenced members."""
        return self._star(only_used=False)

    def warehouse(self, *required_tables: Table) -> Warehouse:
        """Open the target warehouse, or create it and seed it from the export or relational warehouse, if any.

        A dry run seeds only ``required_tables``, if specified.
        """
        tables = (
            STAR_TABLES
            if self.settings.warehouse or not required_tables
            else required_tables
        )
        return Warehouse.open_or_create(
            self.spark, self._warehouse_root, partial(self._take_over, tables)
        )

    def blank_warehouse(self) -> Warehouse:
        """Open the target warehouse, or create an empty one."""
        return Warehouse.open_or_create(self.spark, self._warehouse_root)

    def output(self, name: str) -> TableStore:
        """Return the output table store for the named job."""
        folder = self.settings.output
        return TableStore(
            self.spark, f"{folder}/{name}" if folder else scratch_path(self.spark, name)
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a job's single result table and return it as written."""
        return self.output(name).save(name, df)

    @cached_property
    def _warehouse_root(self) -> str:
        return self.settings.warehouse or scratch_path(self.spark, "warehouse")

    def _take_over(self, tables: Sequence[Table], txn: StarTransaction) -> None:
        folder = self.settings.export or self.settings.data
        database = self.settings.target_db
        if self.settings.export or (
            folder and FileSystem(self.spark, folder).exists(table_path(folder, FACT))
        ):
            if self.settings.warehouse:
                copy_star(
                    txn,
                    exported_star(folder_tables(self.spark, folder), only_used=True),
                    tables,
                )
            else:
                shallow_clone_export(txn, folder, tables)
        elif database and database.has_table(self.spark, FACT.name):
            copy_star(txn, partial(read_published, self.spark, database), tables)

    def _star(self, only_used: bool) -> TableReader:
        if self.settings.warehouse:
            return Warehouse.open(self.spark, self.settings.warehouse).table
        if self.settings.target_db and not (self.settings.export or self.settings.data):
            return cache(partial(read_published, self.spark, self.settings.target_db))
        return exported_star(
            folder_tables(self.spark, self._folder("export")), only_used
        )

    def _folder(self, setting: str) -> str:
        folder = getattr(self.settings, setting) or self.settings.data
        if not folder:
            raise MissingSetting(f"this job needs the setting {setting!r} or 'data'")
        return folder
