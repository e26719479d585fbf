"""Job execution helpers: checkpointing to shared storage, observed metrics and concurrent Spark actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaystar.sources.files import FileSystem

_setup_lock = threading.Lock()
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="quaystar-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if urlsplit(checkpoint_dir).path.rstrip("/") not in (
            sc.getCheckpointDir() or ""
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, for data that must survive executor loss."""
    path = f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch directories created in the block. DataFrames backed by them may become unreadable."""
    paths: list[str] = []
    reset_token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(reset_token)
        for path in paths:
            FileSystem(spark, path).remove_scratch(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a reliable checkpoint, so later steps see the same rows without recomputing them."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return checkpointed_df, observation.get


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame read back from storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def write(
    df: DataFrame, path: str, *partition_by: str, **metrics: Column
) -> WriteResult:
    """Write ``df`` as Parquet to a path that does not exist yet."""
    observation = Observation()
    metric_exprs = [
        metric.alias(name)
        for name, metric in {"_rows": F.count("*"), **metrics}.items()
    ]
    df.observe(observation, *metric_exprs).write.parquet(
        path, partitionBy=list(partition_by) or None
    )
    observed = dict(observation.get)
    return WriteResult(
        df.sparkSession.read.schema(df.schema).parquet(path),
        observed.pop("_rows"),
        observed,
    )


def stage(
    df: DataFrame, label: str, *partition_by: str, **metrics: Column
) -> WriteResult:
    """Write an intermediate table. Unlike :func:`checkpoint`, this allows column pruning on later reads."""
    return write(df, scratch_path(df.sparkSession, label), *partition_by, **metrics)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Failures are raised only after all steps have finished, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, step: Callable[[], Any]
) -> Iterator[Callable[[], Any]]:
    """Run ``step`` in a background thread and yield a blocking getter for its result. Joins the thread on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step)
        ).result
