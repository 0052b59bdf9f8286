"""Incrementally load new and changed archives into the raw table.

Each run writes to its own `load_run` partition, then commits by adding its datasets to the load history. If a run
fails before committing, the next run reuses its number and overwrites its partial output. Superseded rows and
quarantine entries of changed and withdrawn datasets are deleted after the commit. The next run retries that cleanup
if needed, so a failure at any point neither loses nor duplicates rows.
"""

import logging
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.operators.contracts import FAILURE_REASONS_DDL
from staplestat.operators.joins import broadcast_if_small, materialize_lookup, union_all
from staplestat.session import run_concurrently
from staplestat.sources import archives, files, tables
from staplestat.sources.archives import archive_problems
from staplestat.sources.delivery import Delivery, opened
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize, materialize_with_count
from staplestat.sources.upsert import PartitionedTable

LOAD_HISTORY_SCHEMA = (
    "dataset_id bigint, path string, sha256 string, status string, reason string, row_count bigint, "
    "rejected_rows bigint, load_run bigint"
)

# Each task writes its own shard, so replacing a dataset rewrites only the shards that contain its rows.
_SHARDED_PRICES_SCHEMA = f"{tables.INGESTED_PRICES}, shard int"

_REJECTED_RECORDS_SCHEMA = (
    f"{tables.INGESTED_PRICES}, reasons {FAILURE_REASONS_DDL}, load_run bigint"
)
_BAD_ARCHIVES_SCHEMA = "dataset_id bigint, path string, sha256 string, status string, reason string, load_run bigint"

logger = logging.getLogger(__name__)


def run_incremental_ingest(
    spark: SparkSession, landing: str, registry_path: str, output: str
) -> DataFrame:
    """Load changes from `landing` into the raw table under `output`; return the result of `read_loaded_datasets`."""
    registry_df = tables.read(spark, registry_path, tables.SOURCE_REGISTRY)
    ingest_changes(registry_df, archives.read_landing(spark, landing), output)
    return read_loaded_datasets(spark, output)


def ingest_changes(registry_df: DataFrame, landing_df: DataFrame, output: str) -> int:
    """Load archives whose checksum differs from their dataset's latest load; return the number of changed datasets.

    As in a full ingest, a dataset's rows are deleted if its archive becomes unreadable or it is removed from the
    registry. They are retained if the archive was only removed from the landing directory.
    """
    spark = registry_df.sparkSession
    layout = OutputLayout(output)
    if files.exists(spark, layout.manifest):
        raise ValueError(
            f"{output} holds a full ingest; give the incremental one a folder of its own."
        )
    last_run = _get_last_committed_run(spark, layout)
    _remove_superseded_rows(spark, layout, last_run)

    active_loads_df = _get_latest_loads(
        _read_load_history(spark, layout, last_run)
    ).filter("status != 'withdrawn'")
    checksums_df = materialize_lookup(active_loads_df.select("dataset_id", "sha256"))
    pending_df = archives.get_registered_archives(registry_df, landing_df).join(
        checksums_df, checksums_df.columns, "left_anti"
    )
    withdrawn_df = active_loads_df.join(registry_df, "dataset_id", "left_anti").select(
        "dataset_id", "path", F.lit("withdrawn").alias("status")
    )
    with opened(pending_df) as delivery:
        loads_df, changed_count = materialize_with_count(
            union_all(
                [
                    delivery.manifest(registry_df).filter("status != 'missing'"),
                    withdrawn_df,
                ]
            )
        )
        if not changed_count and not files.exists(
            spark, _run_partition_path(layout.raw, last_run + 1)
        ):
            return 0
        inputs = {layout.loaded_archives: archives.LOADED_ARCHIVES_SCHEMA}
        with logged_run(
            spark,
            layout.run_log,
            "ingest",
            inputs,
            {layout.raw: tables.INGESTED_PRICES},
        ):
            _write_run(layout, last_run + 1, delivery, loads_df)
    _remove_superseded_rows(spark, layout, last_run + 1)
    logger.info(
        "Run %d changed %d datasets of %s", last_run + 1, changed_count, layout.raw
    )
    return changed_count


def read_loaded_datasets(spark: SparkSession, output: str) -> DataFrame:
    """Return each readable dataset with its checksum, the run that loaded it and its row count in the raw table."""
    layout = OutputLayout(output)
    loads_df = _get_latest_loads(
        _read_load_history(spark, layout, _get_last_committed_run(spark, layout))
    ).filter("status = 'ok'")
    raw_df = tables.read_or_empty(spark, layout.raw, tables.INGESTED_PRICES)
    counts_df = raw_df.groupBy(F.col("source_dataset_id").alias("dataset_id")).agg(
        F.count("*").alias("stored_rows")
    )
    datasets_df = loads_df.select(
        "dataset_id", "sha256", F.col("load_run").alias("loaded_in_run")
    )
    return datasets_df.join(counts_df, "dataset_id", "left").fillna({"stored_rows": 0})


def _run_partition_path(table_path: str, load_run: int, *parts: str) -> str:
    return files.join(table_path, f"load_run={load_run}", *parts)


def _get_last_committed_run(spark: SparkSession, layout: OutputLayout) -> int:
    return next(
        run
        for run in count()
        if not files.exists(
            spark, _run_partition_path(layout.load_history, run + 1, "_COMMITTED")
        )
    )


def _read_load_history(
    spark: SparkSession, layout: OutputLayout, last_run: int
) -> DataFrame:
    return tables.read_or_empty(spark, layout.load_history, LOAD_HISTORY_SCHEMA).filter(
        F.col("load_run") <= last_run
    )


def _get_latest_loads(history_df: DataFrame) -> DataFrame:
    return (
        history_df.groupBy("dataset_id")
        .agg(F.max_by(F.struct("*"), "load_run").alias("load"))
        .select("load.*")
    )


def _write_run(
    layout: OutputLayout, load_run: int, delivery: Delivery, loads_df: DataFrame
) -> None:
    sharded_df = delivery.accepted.withColumn("shard", F.spark_partition_id())
    run_concurrently(
        loads_df.sparkSession,
        lambda: tables.overwrite(
            sharded_df,
            _run_partition_path(layout.raw, load_run),
            ["shard"],
            rebalance=False,
        ),
        lambda: tables.overwrite(
            delivery.rejected, _run_partition_path(layout.rejected_records, load_run)
        ),
        lambda: tables.overwrite(
            archive_problems(loads_df),
            _run_partition_path(layout.bad_archives, load_run),
        ),
        lambda: tables.overwrite(
            archives.loaded_archives(loads_df),
            _run_partition_path(layout.loaded_archives, load_run),
        ),
        lambda: tables.overwrite(
            loads_df, _run_partition_path(layout.load_history, load_run)
        ),
    )
    files.write_text(
        loads_df.sparkSession,
        _run_partition_path(layout.load_history, load_run, "_COMMITTED"),
        "",
    )


def _remove_superseded_rows(
    spark: SparkSession, layout: OutputLayout, load_run: int
) -> None:
    """Delete datasets that `load_run` reloaded or withdrew from earlier runs' raw shards and audit tables."""
    done_marker = _run_partition_path(
        layout.load_history, load_run, "_SUPERSEDED_ROWS_REMOVED"
    )
    if load_run < 2 or files.exists(spark, done_marker):
        return
    reloaded_df = _read_load_history(spark, layout, load_run).filter(
        F.col("load_run") == load_run
    )
    superseded_df = materialize(
        _get_latest_loads(_read_load_history(spark, layout, load_run - 1)).join(
            reloaded_df, "dataset_id", "left_semi"
        )
    )
    load_keys_df = broadcast_if_small(superseded_df.select("dataset_id", "load_run"))
    record_keys_df = load_keys_df.withColumnRenamed("dataset_id", "source_dataset_id")
    for (earlier_run,) in superseded_df.select("load_run").distinct().collect():
        sharded_table = PartitionedTable(
            spark,
            _run_partition_path(layout.raw, earlier_run),
            _SHARDED_PRICES_SCHEMA,
            "shard",
        )
        sharded_table.delete(record_keys_df.drop("load_run"))
    if not superseded_df.isEmpty():
        audit_tables = (
            (layout.rejected_records, _REJECTED_RECORDS_SCHEMA, record_keys_df),
            (layout.bad_archives, _BAD_ARCHIVES_SCHEMA, load_keys_df),
            (
                layout.loaded_archives,
                f"{archives.LOADED_ARCHIVES_SCHEMA}, load_run bigint",
                load_keys_df,
            ),
        )
        delete_tasks = [
            partial(PartitionedTable(spark, path, schema, "load_run").delete, keys_df)
            for path, schema, keys_df in audit_tables
        ]
        run_concurrently(spark, *delete_tasks)
    files.write_text(spark, done_marker, "")
