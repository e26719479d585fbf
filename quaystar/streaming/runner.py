"""Run streaming queries with exactly-once writes to a table store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quaystar.execution import is_local, scratch_scope
from quaystar.model.spec import Feed, Table, TableReader
from quaystar.site import Site
from quaystar.sources.files import require_path
from quaystar.sources.keyed import KeyedTable
from quaystar.sources.store import Transaction, TableStore
from quaystar.streaming.replay import replay

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# By default, Spark lists a stream's new files with one task per file and adds a 4 MB open cost to each when scanning.
_BULK_FILE_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "256k",
}


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


@contextmanager
def files_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small files per task. Explicit session settings are kept.

    Each task result adds several kilobytes of overhead, about the size of a small file. Keep the context open until
    the stream stops, because the file source reads its config from the session rather than from the query's copy.
    """
    with _temporary_config(spark, _missing_defaults(spark, _BULK_FILE_CONFIG)):
        yield


def watch_records(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Read the Parquet files under ``<inbox>/<table>`` as a stream."""
    reader = file_stream_reader(spark, table.schema).option("recursiveFileLookup", True)
    return reader.parquet(require_path(spark, f"{inbox}/{table.name}"))


@dataclass(frozen=True)
class Stream:
    """A streaming job.

    ``watch`` reads each of the ``inputs`` as a stream, ``transform`` combines them into one streaming DataFrame, and
    ``apply`` writes each micro-batch. ``order`` names the column that input must be ordered by, if order matters.
    """

    name: str
    inputs: Sequence[Table]
    transform: Callable[[TableReader], DataFrame]
    apply: Callable[[Transaction, DataFrame], object]
    order: str | None = None
    output_mode: str = "append"
    watch: Callable[[SparkSession, str, Table], DataFrame] = watch_records

    def start(
        self,
        inbox: str,
        store: TableStore,
        follow: bool = False,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. It stops after processing the available inbox files unless ``follow`` is set.

        ``state_partitions`` is fixed when the stream first starts and defaults to the session's number of shuffle
        partitions.
        """
        writer = (
            self.transform(partial(self.watch, store.spark, inbox))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_progress/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_no: self.commit(store, batch_df, batch_no)
            )
        )
        with _temporary_config(
            store.spark, _state_store_config(store, state_partitions)
        ):
            return (writer if follow else writer.trigger(availableNow=True)).start()

    def commit(self, store: TableStore, batch_df: DataFrame, batch_no: int) -> None:
        """Commit a micro-batch atomically with its batch number, so that a replay after a crash is idempotent."""
        last_batch_key = f"last_batch_of_{self.name}"
        store.refresh()
        if batch_no <= store.notes.get(last_batch_key, -1):
            # Evaluate the replayed batch anyway: stateful operators only save their state when it is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.change() as txn:
            self.apply(txn, batch_df)
            txn.notes[last_batch_key] = batch_no

    def run(self, ctx: Site, store: TableStore) -> None:
        """Process the configured inbox. If there is none, replay the input tables, restarting after each delivery."""
        start_query = partial(
            self.start, store=store, state_partitions=ctx.settings.state_partitions
        )
        if ctx.settings.inbox:
            start_query(
                ctx.settings.inbox, follow=ctx.settings.follow
            ).awaitTermination()
            return
        input_dfs = {
            table: ctx.feed(table) if isinstance(table, Feed) else ctx.source(table)
            for table in self.inputs
        }
        for inbox in replay(
            ctx.spark, input_dfs, f"{store.root}/_replay/{self.name}", self.order
        ):
            start_query(inbox).awaitTermination()


def maintain_table(ctx: Site, stream: Stream, table: KeyedTable) -> DataFrame:
    """Run a stream that maintains one table in a dedicated output store, and return that table."""
    store = ctx.output(stream.name)
    stream.run(ctx, store)
    return table.read(store)


def _state_store_config(
    store: TableStore, num_partitions: int | None
) -> dict[str, str]:
    """Build the state store config. Defaults to RocksDB because the state for all voyages would not fit on the heap."""
    spark = store.spark
    streaming_config = {"noDataMicroBatches.enabled": "false"}
    if (
        spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
        )
        == _ROCKSDB_PROVIDER
    ):
        streaming_config["stateStore.providerClass"] = _ROCKSDB_PROVIDER
        streaming_config["stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    if store.root.startswith("file:"):
        # On a mounted file system, the default checkpoint file manager spawns several processes per rename.
        streaming_config["checkpointFileManagerClass"] = _FS_CHECKPOINT_MANAGER
    defaults = {
        f"spark.sql.streaming.{key}": value for key, value in streaming_config.items()
    }
    if is_local(spark):
        # The number of cores is only fixed in local mode.
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    settings = _missing_defaults(spark, defaults)
    return (
        settings | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
        if num_partitions
        else settings
    )


def _missing_defaults(spark: SparkSession, defaults: dict[str, str]) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_config(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query started inside the context keeps its own copy of them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
