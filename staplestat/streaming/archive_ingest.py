"""Ingest archives as they land and maintain running totals for the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staplestat.jobs.layout import OutputLayout
from staplestat.session import run_concurrently
from staplestat.sources import archives, files, tables
from staplestat.sources.delivery import Delivery, opened
from staplestat.sources.run_log import logged_run
from staplestat.streaming.runtime import get_source_folder, start_foreach_batch

TOTALS_SCHEMA = "commodity string, market string, n_rows bigint, n_missing bigint, n_datasets bigint"


def start_archive_ingest(
    landed_df: DataFrame,
    registry_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Add the accepted records of each new archive to the raw table under `output`, and quarantine the rest.

    Each micro-batch overwrites its own `batch` partition of every table, so replays are idempotent. An archive is
    delivered once, so each dataset belongs to one batch and distinct dataset counts are additive across batches.
    Empty files do not trigger a batch, so pending datasets are checked for them at startup and after every batch.
    Any that are found are quarantined under `batch=-1`.
    """
    spark = landed_df.sparkSession
    layout = OutputLayout(output)
    landing_dir = get_source_folder(landed_df)
    inputs = {layout.loaded_archives: archives.LOADED_ARCHIVES_SCHEMA}
    outputs = {layout.raw: tables.INGESTED_PRICES}

    def get_unreadable_archives(delivery: Delivery) -> DataFrame:
        return archives.archive_problems(delivery.statuses(registry_df)).filter(
            "status = 'unreadable'"
        )

    def quarantine_empty_files() -> None:
        if landing_dir:
            loaded_df = tables.read_or_empty(
                spark, layout.loaded_archives, archives.LOADED_ARCHIVES_SCHEMA
            )
            pending_df = registry_df.join(loaded_df, "dataset_id", "left_anti").select(
                F.col("zip_path").alias("path")
            )
            empty_files_df = archives.get_registered_archives(
                registry_df, archives.find_empty_files_by_path(pending_df, landing_dir)
            )
            with opened(empty_files_df) as delivery:
                tables.overwrite(
                    get_unreadable_archives(delivery),
                    files.join(layout.bad_archives, "batch=-1"),
                )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table_path: str) -> None:
            tables.overwrite(df, files.join(table_path, f"batch={batch_id}"))

        with (
            logged_run(spark, layout.run_log, "ingest", inputs, outputs),
            opened(
                archives.get_registered_archives(
                    registry_df, tables.spread(batch_df, "path")
                )
            ) as delivery,
        ):
            run_concurrently(
                spark,
                lambda: write_partition(delivery.accepted, layout.raw),
                lambda: write_partition(delivery.rejected, layout.rejected_records),
                lambda: write_partition(
                    get_unreadable_archives(delivery), layout.bad_archives
                ),
                lambda: write_partition(
                    archives.loaded_archives(delivery.statuses(registry_df)),
                    layout.loaded_archives,
                ),
            )
        quarantine_empty_files()
        ingested_df = tables.read(
            spark, files.join(layout.raw, f"batch={batch_id}"), tables.INGESTED_PRICES
        )
        write_partition(_aggregate_totals(ingested_df), layout.raw_totals_by_batch)
        sums = [
            F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_datasets")
        ]
        totals_df = (
            tables.read(spark, layout.raw_totals_by_batch, TOTALS_SCHEMA)
            .groupBy("commodity", "market")
            .agg(*sums)
        )
        tables.overwrite(totals_df, layout.raw_totals)

    quarantine_empty_files()
    return [start_foreach_batch(landed_df, ingest_batch, layout.raw, interval)]


def raw_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw table's row, missing price and dataset counts per commodity and market, as of the last batch."""
    return tables.read_or_empty(spark, OutputLayout(output).raw_totals, TOTALS_SCHEMA)


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("commodity", "market").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("price")).alias("n_missing"),
        F.count_distinct("source_dataset_id").alias("n_datasets"),
    )
