"""Merge-on-read tables for frequent, small upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.model.spec import Table
from quaystar.operators.relational import keep_last, prefilter_by_keys, empty_dataframe
from quaystar.operators.validation import conform_to_schema
from quaystar.sources.store import Transaction, Snapshot

# After this many upserts, the next one compacts the table, dropping superseded rows.
MAX_REVISIONS = 32


@dataclass(frozen=True)
class KeyedTable:
    """A table where upserts append changed rows and reads return the latest row per key. Keys must not be null."""

    table: Table
    key: tuple[str, ...]

    def read(self, store: Snapshot, needed_for: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. If ``needed_for`` is given, keys absent from it may be filtered out."""
        if self.table.name not in store:
            return empty_dataframe(store.spark, self.table.schema)
        df = store.read(self.table.name)
        if needed_for is not None:
            df = prefilter_by_keys(df, needed_for.select(*self.key))
        if len(store.paths(self.table.name)) > 1:
            df = keep_last(df, self.key, ["revision"])
        return df.select(*self.table.columns)

    def replace(self, txn: Transaction, df: DataFrame) -> None:
        txn.replace(self.table.name, self._stamped(txn, df))

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Insert or overwrite rows by key. ``df`` must have one row per key."""
        txn.append(self.table.name, self._stamped(txn, df))
        if len(txn.paths(self.table.name)) > MAX_REVISIONS:
            self.replace(txn, self.read(txn))

    def accumulate(self, txn: Transaction, df: DataFrame) -> None:
        """Add every non-key column of ``df`` to the stored totals. ``df`` must have one row per key."""
        measure_cols = [column for column in df.columns if column not in self.key]
        self.upsert(txn, self.carry_over(self.read(txn), df, summed=measure_cols))

    def carry_over(
        self,
        stored: DataFrame,
        df: DataFrame,
        summed: Sequence[str],
        highest: Sequence[str] = (),
    ) -> DataFrame:
        """Merge ``stored`` values into ``df`` by key, adding ``summed`` columns and taking the max of ``highest``."""
        merge_exprs = {
            column: F.expr(f"{column} + coalesce(stored.{column}, 0)")
            for column in summed
        }
        merge_exprs |= {
            column: F.greatest(column, f"stored.{column}") for column in highest
        }
        previous_df = stored.select(*self.key, F.struct(*merge_exprs).alias("stored"))
        return (
            df.join(previous_df, list(self.key), "left")
            .withColumns(merge_exprs)
            .drop("stored")
        )

    def _stamped(self, txn: Transaction, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.table).withColumn(
            "revision", F.lit(txn.version).cast("bigint")
        )
