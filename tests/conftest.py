from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quaystar.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run many short queries, which finish sooner with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # One test injects repeated stage failures.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure) -> None:
    """Disable automatic broadcast joins and shuffle partition coalescing to simulate running on large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def losing_shuffle_files(spark, spread_out) -> Iterator[None]:
    """Drop all shuffle output once a second to simulate repeated executor loss."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(1):
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )

    threading.Thread(target=drop_shuffle_output, daemon=True).start()
    yield
    stop_event.set()


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the path to a realistic dataset of a few thousand voyages."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def harbour(tmp_path_factory) -> Path:
    return datasets.write_harbour(tmp_path_factory.mktemp("harbour"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data(request) -> Path:
    return request.getfixturevalue(request.param)
