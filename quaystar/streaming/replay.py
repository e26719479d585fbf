"""Replay static tables into a streaming job, for backfills and testing."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently, stage
from quaystar.model.spec import Table
from quaystar.operators.relational import filter_new_rows, union_all
from quaystar.sources.archive import unpack
from quaystar.sources.files import FileSystem

DEFAULT_DELIVERY_COUNT = 3


def replay(
    spark: SparkSession,
    tables: Mapping[Table, DataFrame],
    replay_dir: str,
    order_col: str | None,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Iterator[str]:
    """Copy undelivered rows unchanged to an inbox folder in ``num_deliveries`` batches, yielding its path after each.

    Rows are split into consecutive ranges of ``order_col``, or by hash if it is None. An interrupted replay is resumed
    first, followed by any rows added to the tables since, so each row is delivered exactly once.
    """
    fs = FileSystem(spark, replay_dir)
    inbox_dir = f"{replay_dir}/inbox"

    def deliver_pending(pending_dir: str) -> Iterator[str]:
        for delivery_no in range(num_deliveries):
            partition_paths = {
                table: f"{pending_dir}/{table.name}/delivery={delivery_no}"
                for table in tables
            }
            if pending_tables := [
                table for table, path in partition_paths.items() if fs.exists(path)
            ]:
                for table in pending_tables:
                    fs.move(
                        partition_paths[table],
                        f"{inbox_dir}/{table.name}/{_run_number(pending_dir)}-{delivery_no}",
                    )
                yield inbox_dir

    run_no = 0
    if previous_run_dir := fs.last_match(f"{replay_dir}/waiting-*"):
        yield inbox_dir
        yield from deliver_pending(previous_run_dir)
        run_no = _run_number(previous_run_dir) + 1
        tables = {
            table: _undelivered_rows(df, f"{inbox_dir}/{table.name}")
            for table, df in tables.items()
        }
    temp_dir = f"{replay_dir}/{uuid.uuid4().hex}"
    pending_dir = f"{replay_dir}/waiting-{run_no:06d}"
    bucket = (
        _range_bucket(tables.values(), order_col, num_deliveries)
        if order_col
        else F.pmod(F.xxhash64("*"), F.lit(num_deliveries))
    )

    def write_deliveries(table: Table, df: DataFrame) -> None:
        df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(
            f"{temp_dir}/{table.name}"
        )
        fs.make_folder(f"{inbox_dir}/{table.name}")

    run_concurrently(
        spark, *[partial(write_deliveries, table, df) for table, df in tables.items()]
    )
    fs.move(temp_dir, pending_dir)
    yield from deliver_pending(pending_dir)


def _run_number(pending_dir: str) -> int:
    return int(pending_dir.rpartition("-")[2])


def _undelivered_rows(df: DataFrame, inbox_dir: str) -> DataFrame:
    """Return the rows not yet in the inbox. Duplicate rows, such as two identical fees, are counted separately."""
    delivered_df = (
        df.sparkSession.read.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )
    if "file" not in df.columns:
        return stage(df.exceptAll(delivered_df), "undelivered").rows
    # Match on stable columns only: appending to a CSV file changes the delivery date of its existing records.
    key_cols = [
        column for column in df.columns if column not in ("record_no", "received_on")
    ]
    return stage(filter_new_rows(df, delivered_df, *key_cols), "undelivered").rows


def replay_archive(
    archive: DataFrame,
    kind: str,
    landing_dir: str,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Iterator[str]:
    """Unpack archived files of one kind into ``landing_dir`` in ``num_deliveries`` batches, yielding it after each."""
    bucket = _range_bucket([archive], "file_no", num_deliveries)
    for delivery_no in range(num_deliveries):
        unpack(archive.where(bucket == delivery_no), landing_dir, [kind])
        yield landing_dir


def _range_bucket(dfs: Iterable[DataFrame], order_col: str, num_buckets: int) -> Column:
    """Return an expression for each row's zero-based bucket index, using approximate quantiles of ``order_col``."""
    values_df = union_all(df.select(order_col) for df in dfs)
    bounds = (
        values_df.agg(
            F.percentile_approx(
                order_col, [index / num_buckets for index in range(1, num_buckets + 1)]
            )
        ).first()[0]
        or []
    )
    return sum(
        ((F.col(order_col) > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
