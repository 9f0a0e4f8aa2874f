"""Create a Spark session tuned for vault loads. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96 encoding, this lets load time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap file listing parallelism; by default a stream launches one task per new file.
    LISTING_PARALLELISM_SETTING: "64",
    # The JVM does not JIT-compile larger methods; above this limit Spark falls back to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse generated code: a load has many small stages, and a stream repeats them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Artifact isolation gives each restarted stream a new class loader and an empty codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or start one with :data:`DEFAULTS` and ``settings``."""
    builder = SparkSession.builder.appName("vaultloom")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()
