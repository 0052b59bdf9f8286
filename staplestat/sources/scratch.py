"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staplestat.session import MAX_GROUP_ROWS, is_local, get_size_limit
from staplestat.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def _create_local_temp_folder() -> str:
    """Create a local temporary folder that is removed when Python exits."""
    folder = tempfile.mkdtemp(prefix="staplestat-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    A local session falls back to a temporary folder if the setting is missing. On a cluster the setting is
    required, because a driver-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_folder and not is_local(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_folder or _create_local_temp_folder())
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return files.join(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows and coalesce based on the row count, so that downstream stages avoid excess tasks."""
    materialized_df, n_rows = materialize_with_count(rows)
    return materialized_df.coalesce(
        1 + n_rows // get_size_limit(rows.sparkSession, MAX_GROUP_ROWS)
    )


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, which is far smaller than a checkpoint for text and supports column pruning."""
    folder = folder or new_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_partitioned(
    rows: DataFrame, folder: str, by: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` in a single write, partitioned on the `by` column to enable partition pruning.

    Also returns the aggregate metrics observed during the write.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    observed_df.write.partitionBy(by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), observation.get


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `new_folder` and delete it on exit."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = files.resolve(spark, folder)
        file_system.delete(path, True)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet and delete the files on exit. Useful for large tables and long-running streams."""
    with temporary_folder(rows.sparkSession, "table") as folder:
        yield stage(rows, folder)
