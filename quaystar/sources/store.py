"""A Parquet table store with atomic multi-table commits.

Spark cannot update Parquet in place or commit two tables at once, so every write goes to a new
folder, and a transaction commits by publishing a small versioned manifest that lists each table's
paths. Readers use the latest manifest and never see uncommitted writes.
Files are never overwritten or deleted. Only one writer at a time is supported.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import WriteResult, write
from quaystar.operators.relational import empty_dataframe
from quaystar.sources.files import FileSystem

# Frequent appends accumulate small files, so they are compacted once a table has more than this many.
MAX_SMALL_FILES = 64
SMALL_FILE_BYTES = 8 * 1024 * 1024

# Metadata column containing the path of each row's data file.
FILE_PATH_COLUMN = "file_path"


class Snapshot:
    """A store's tables at one version, plus the small JSON metadata (``notes``) that jobs commit with them."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self._manifest = manifest
        self._listed: dict[str, tuple[dict, DataFrame]] = {}

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        return self._manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def paths(self, name: str) -> list[str]:
        """Return a table's folder and file paths, for tools that read Parquet directly."""
        manifest_paths = self._manifest["tables"][name]["paths"]
        return [
            path if ":/" in path else f"{self.root}/{path}" for path in manifest_paths
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, reusing its cached file listing until its manifest entry changes."""
        entry = self._manifest["tables"][name]
        if name not in self._listed or self._listed[name][0] != entry:
            self._listed[name] = entry, self._read_paths(name, self.paths(name))
        return self._listed[name][1]

    def read_own(self, name: str) -> DataFrame:
        """Read only the files written by the store, skipping any registered external files."""
        return self._read_paths(
            name,
            [path for path in self.paths(name) if path.startswith(f"{self.root}/")],
        )

    def read_located(self, name: str) -> DataFrame:
        """Read a table with an added ``file_path`` column."""
        file_path = (
            F.col(f"_metadata.{FILE_PATH_COLUMN}")
            if self.paths(name)
            else F.lit(None).cast("string")
        )
        return self.read(name).withColumn(FILE_PATH_COLUMN, file_path)

    def _read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self._manifest["tables"][name]["schema"]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads see the transaction's own writes."""

    def declare(self, name: str, schema: str, external_path: str | None = None) -> None:
        """Create an empty table, or register the Parquet data at ``external_path`` without copying or modifying it."""
        self._set(
            name,
            schema,
            (
                [FileSystem(self.spark, external_path).qualified(external_path)]
                if external_path
                else []
            ),
        )

    def append(self, name: str, df: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows to a table, creating it if it does not exist."""
        if name in self and len(self.paths(name)) > MAX_SMALL_FILES:
            self._merge_small_files(name)
        return self._write(name, df, self.paths(name) if name in self else [], metrics)

    def replace(self, name: str, df: DataFrame, **metrics: Column) -> WriteResult:
        """Replace the entire contents of a table with ``df``."""
        return self._write(name, df, [], metrics)

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> WriteResult:
        """Apply ``transform`` to the files containing any of the distinct ``keys``, leaving other files unchanged.

        If ``keys`` includes ``file_path`` from :meth:`read_located`, no table scan is needed to find the files.
        """
        existing_df = self.read(name)
        if len(existing_df.inputFiles()) <= 1:
            return self.replace(name, transform(existing_df))
        if FILE_PATH_COLUMN not in keys.columns:
            keys = existing_df.select(
                *keys.columns, f"_metadata.{FILE_PATH_COLUMN}"
            ).join(keys, keys.columns, "left_semi")
        return self._swap(name, _distinct_file_paths(keys), transform)

    def _merge_small_files(self, name: str) -> None:
        small_files = _distinct_file_paths(
            self.read(name)
            .select("_metadata.*")
            .where(F.col("file_size") < SMALL_FILE_BYTES)
        )
        if len(small_files) > MAX_SMALL_FILES:
            self._swap(name, small_files, lambda df: df.hint("rebalance"))

    def _swap(
        self,
        name: str,
        stale_files: set[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> WriteResult:
        """Rewrite ``stale_files``. The manifest then lists the remaining files of affected folders individually."""
        affected_dirs = tuple(
            f"{path}/"
            for path in set(self.paths(name))
            & {parent for file in stale_files for parent in _parent_folders(file)}
        )
        other_paths = [
            path for path in self.paths(name) if f"{path}/" not in affected_dirs
        ]
        expanded_files = [
            file
            for file in map(_uri_to_path, self.read(name).inputFiles())
            if file.startswith(affected_dirs)
        ]
        retained_paths = [
            path for path in other_paths + expanded_files if path not in stale_files
        ]
        return self._write(
            name,
            transform(self._read_paths(name, sorted(stale_files))),
            retained_paths,
            {},
        )

    def _arranged(self, name: str, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Subclasses can override this to partition or sort rows before writing."""
        return df

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_paths: list[str],
        metrics: dict[str, Column],
    ) -> WriteResult:
        output_path = f"{self.root}/{name}/{self.version:06d}-{uuid.uuid4().hex[:12]}"
        result = write(self._arranged(name, df), output_path, **metrics)
        schema = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema
        )
        self._set(
            name,
            schema,
            [*retained_paths, output_path] if result.count else retained_paths,
        )
        return result

    def _set(self, name: str, schema: str, paths: list[str]) -> None:
        # Paths under the root are stored as relative paths so that the store can be moved or copied.
        relative_paths = [path.removeprefix(f"{self.root}/") for path in paths]
        self._manifest["tables"][name] = {"schema": schema, "paths": relative_paths}


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _distinct_file_paths(df: DataFrame) -> set[str]:
    """Collect the distinct ``file_path`` values. The result is no larger than the listing already on the driver."""
    return {
        _uri_to_path(uri) for (uri,) in df.select(FILE_PATH_COLUMN).distinct().collect()
    }


def _parent_folders(path: str) -> list[str]:
    return [path[:index] for index, char in enumerate(path) if char == "/"]


class TableStore(Snapshot):
    """The latest version of the store at ``root``. A missing folder is treated as an empty store."""

    change_type = Transaction

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._files = FileSystem(spark, root)
        super().__init__(
            spark,
            self._files.qualified(root),
            {"version": 0, "tables": {}, "notes": {}},
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        if manifest_path := self._files.last_match(f"{self.root}/_versions/*.json"):
            self._manifest = json.loads(self._files.read_text(manifest_path))

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        manifest = {**copy.deepcopy(self._manifest), "version": self.version + 1}
        yield self.change_type(self.spark, self.root, manifest)
        temp_path = f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        try:
            self._files.move(
                temp_path, f"{self.root}/_versions/{manifest['version']:012d}.json"
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another job changed {self.root} meanwhile; run this one again"
            ) from error
        self._manifest = manifest

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return the written rows."""
        with self.change() as txn:
            return txn.replace(name, df).rows
