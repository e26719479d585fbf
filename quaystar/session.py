"""SparkSession factory with defaults tuned for these jobs. Jobs can also run on an externally created session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default codegen cache holds, so every later batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quaystar", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``config`` and ``spark-submit`` options override the defaults."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # spark-submit options are only readable after connecting to the JVM that it launched.
        SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name).setAll(list((config or {}).items()))
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
