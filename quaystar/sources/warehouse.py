"""The voyage star schema on Parquet: five typed tables, plus the audit and quarantine tables written by loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import WriteResult
from quaystar.model.spec import Table
from quaystar.model.star import FACT, STAR_TABLES
from quaystar.operators.validation import conform_to_schema
from quaystar.sources.store import FILE_PATH_COLUMN, Transaction, Snapshot, TableStore

# Lineage stored with each fact: the load that inserted it and the resulting warehouse version; its source feed record
# and delivery date; and the record or file number of the last sea report applied to it. All are null for facts
# imported from an export.
LINEAGE_COLUMNS = {
    "source": "string",
    "load_no": "bigint",
    "from_record_no": "bigint",
    "delivered_on": "date",
    "applied_record_no": "bigint",
    "applied_file_no": "bigint",
}
STORED_FACT = Table(FACT.name, {**FACT.columns, **LINEAGE_COLUMNS}, key=FACT.key)


class _Star(Snapshot):
    def table(self, table: Table) -> DataFrame:
        """Read one of the five star schema tables, selecting only the columns defined in the model."""
        return self.read(table.name).select(*table.columns)

    def facts_with_lineage(self, only_loaded: bool = False) -> DataFrame:
        """Return facts with their lineage columns.

        With ``only_loaded``, return only facts inserted by a load. External files never contain these and are skipped.
        """
        facts = (
            self.read_own(FACT.name).where("source IS NOT NULL")
            if only_loaded
            else self.read(FACT.name)
        )
        return conform_to_schema(facts, STORED_FACT)


class StarTransaction(Transaction, _Star):
    """A warehouse load transaction that enforces the model's schema on fact and dimension writes."""

    def create(self, table: Table, adopt: str | None = None) -> None:
        self.declare(
            table.name, (STORED_FACT if table is FACT else table).schema, adopt
        )

    def add_members(
        self, dimension: Table, members: DataFrame, **metrics: Column
    ) -> WriteResult:
        return self.append(
            dimension.name, conform_to_schema(members, dimension), **metrics
        )

    def add_facts(
        self, facts: DataFrame, source: str, **metrics: Column
    ) -> WriteResult:
        lineage = {"source": F.lit(source), "load_no": F.lit(self.version)}
        return self.append(
            FACT.name,
            conform_to_schema(facts.withColumns(lineage), STORED_FACT),
            **metrics,
        )

    def update_facts(
        self, voyages: DataFrame, update: Callable[[DataFrame], DataFrame]
    ) -> WriteResult:
        """Apply ``update`` to the fact files containing any of ``voyages``, which must have one row per voyage.

        If ``voyages`` includes ``file_path``, no fact table scan is needed to find the files.
        """

        def transform(facts: DataFrame) -> DataFrame:
            return conform_to_schema(
                update(conform_to_schema(facts, STORED_FACT)), STORED_FACT
            )

        return self.rewrite(
            FACT.name,
            voyages.select(
                FILE_PATH_COLUMN if FILE_PATH_COLUMN in voyages.columns else FACT.key
            ),
            transform,
        )

    def _arranged(self, name: str, df: DataFrame) -> DataFrame:
        """Range-partition and sort facts by voyage key, so that updates to nearby keys rewrite few files."""
        return (
            df.repartitionByRange(FACT.key).sortWithinPartitions(FACT.key)
            if name == FACT.name
            else df
        )


class Warehouse(TableStore, _Star):
    """The star schema warehouse at ``root``. Use :meth:`open` for reading and :meth:`open_or_create` for loading."""

    change_type = StarTransaction

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        warehouse = cls(spark, root)
        if FACT.name not in warehouse:
            raise FileNotFoundError(f"no warehouse at {root}")
        return warehouse

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        root: str,
        populate: Callable[[StarTransaction], object] | None = None,
    ) -> Warehouse:
        """Open a warehouse, or create one with five empty, typed tables and optionally seed it with ``populate``."""
        warehouse = cls(spark, root)
        if FACT.name not in warehouse:
            with warehouse.change() as txn:
                for table in STAR_TABLES:
                    txn.create(table)
                if populate:
                    populate(txn)
        return warehouse
