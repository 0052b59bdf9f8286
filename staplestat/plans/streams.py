"""Queries that run a streaming job over all available input in a new directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from staplestat.plans.inputs import load_panel, load_registry
from staplestat.sources import tables
from staplestat.sources.scratch import new_folder
from staplestat.streaming import archive_ingest, monitors, prices
from staplestat.streaming.runtime import await_all, read_table_stream


def _open_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_table_stream(
        spark, tables.location(data_dir, table_name), tables.STANDARD_TABLES[table_name]
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed archives into a raw table and return its running totals."""
    output_dir = new_folder(spark, "archive-stream")
    landed_df = _open_input_stream(spark, data_dir, "landed_archives")
    await_all(
        archive_ingest.start_archive_ingest(
            landed_df, load_registry(spark, data_dir), output_dir
        )
    )
    return archive_ingest.raw_totals(spark, output_dir)


def stream_margin_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide margin panel, updated incrementally from individual price reports."""
    output_dir = new_folder(spark, "panel-stream")
    await_all(
        prices.start_margin_panel(
            _open_input_stream(spark, data_dir, "price_feed"), output_dir
        )
    )
    return prices.live_panel(spark, output_dir)


def stream_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wholesale price per state and commodity, with its change from the previous price."""
    output_dir = new_folder(spark, "latest-stream")
    await_all(
        prices.start_latest_change(
            _open_input_stream(spark, data_dir, "price_feed"), output_dir
        )
    )
    return prices.latest_changes(spark, output_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed quality metrics: duplicates, invalid reports, missing prices and late arrivals."""
    output_dir = new_folder(spark, "quality-stream")
    await_all(
        monitors.start_quality_monitor(
            _open_input_stream(spark, data_dir, "price_feed"), output_dir
        )
    )
    return monitors.feed_quality(spark, output_dir)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming price outside the historical outlier fences for its commodity and market."""
    output_dir = new_folder(spark, "alert-stream")
    feed_df = _open_input_stream(spark, data_dir, "price_feed")
    await_all(
        monitors.start_outlier_alerts(feed_df, load_panel(spark, data_dir), output_dir)
    )
    return monitors.outlier_alerts(spark, output_dir)


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest status and last completed run, updated incrementally from the run log."""
    output_dir = new_folder(spark, "status-stream")
    await_all(
        monitors.start_job_status(
            _open_input_stream(spark, data_dir, "lineage_log"), output_dir
        )
    )
    return monitors.job_status(spark, output_dir)
