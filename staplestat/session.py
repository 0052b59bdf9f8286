"""SparkSession defaults, library configuration, and concurrent execution of independent Spark jobs."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Static settings that cannot be changed after the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The analysis runs far more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reduce per-stage overhead, which dominates the runtime of short jobs in local mode.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    SHUFFLE_PARTITIONS: str(os.cpu_count()),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}

# Defaults that apply unless overridden by the cluster configuration.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A price row takes under ten bytes in a file or a shuffle, so even small inputs benefit from more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Size thresholds. Each selects between two exact execution plans, so none of them affects results.
MAX_GROUP_ROWS = "spark.staplestat.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.staplestat.maxBroadcastBytes"
MAX_SYNOPSIS_BYTES = "spark.staplestat.maxSynopsisBytes"
MAX_DENSE_LEVELS = "spark.staplestat.maxDenseLevels"
MAX_WHOLE_FILE_BYTES = "spark.staplestat.maxWholeFileBytes"

_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 100_000,
    MAX_BROADCAST_BYTES: 32 * 1024 * 1024,
    # A Bloom filter or dictionary avoids much of a full-table shuffle, which justifies a larger broadcast.
    MAX_SYNOPSIS_BYTES: 64 * 1024 * 1024,
    MAX_DENSE_LEVELS: 2000,
    MAX_WHOLE_FILE_BYTES: 16 * 1024 * 1024,
}


def is_local(master: str) -> bool:
    """Return whether the master URL specifies local (single-process) mode."""
    return master.split("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults; `settings` take precedence over them."""
    local_settings = LOCAL_SETTINGS if is_local(master or "") else {}
    builder = SparkSession.builder.appName("staplestat").config(
        map={**STARTUP_SETTINGS, **local_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_settings = spark.conf.getAll
    for key, value in SESSION_DEFAULTS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the size threshold configured for `config_key`, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster: several per core, and at least the shuffle partition count."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool, so that the small stages of one overlap the large stages of another.

    Returns results in submission order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
