"""Check that streaming output is independent of micro-batch boundaries and restarts."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from staplestat.jobs.ingest import run_ingest
from staplestat.jobs.layout import OutputLayout
from staplestat.plans import streams, streams_sql
from staplestat.plans.inputs import load_panel, load_registry
from staplestat.sources import tables
from staplestat.streaming import archive_ingest, monitors, prices
from staplestat.streaming.runtime import (
    await_all,
    read_landing_stream,
    read_table_stream,
)
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    land_archives,
    run_sql,
    settings,
    stopped_at,
    write_file,
    write_tables,
)


def _delete_last_checkpoint_commits(output):
    """Simulate each query crashing after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(output).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def test_feed_streams_match_reference_sql_after_each_delivery_and_replay(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", price_panel=awkward_tables.price_panel())
    output = str(tmp_path / "out")
    reports = awkward_tables.price_feed()
    feed_dir = tables.location(data_dir, "price_feed")
    reference_queries = {
        prices.live_panel: streams_sql.STREAM_MARGIN_PANEL,
        prices.latest_changes: streams_sql.STREAM_LATEST_CHANGE,
        monitors.feed_quality: streams_sql.STREAM_QUALITY_MONITOR,
        monitors.outlier_alerts: streams_sql.STREAM_OUTLIER_ALERTS,
    }
    with settings(
        spark,
        {"spark.sql.session.timeZone": "Asia/Tokyo", "spark.sql.shuffle.partitions": 2},
    ):
        for delivery in ([0], [1, 2], [3]):
            for part in delivery:
                write_file(
                    f"{feed_dir}/{part}.parquet", reports[part::4], tables.PRICE_FEED
                )
            feed_df = read_table_stream(
                spark, feed_dir, tables.PRICE_FEED, files_per_batch=1
            )
            await_all(
                prices.start_margin_panel(feed_df, output)
                + prices.start_latest_change(feed_df, output)
                + monitors.start_quality_monitor(feed_df, output)
                + monitors.start_outlier_alerts(
                    feed_df, load_panel(spark, data_dir), output
                )
            )
            for read_table, query in reference_queries.items():
                assert_same_rows(read_table(spark, output), run_sql(data_dir, query))
            _delete_last_checkpoint_commits(output)
    assert list(
        Path(output).glob("feed_quality.progress/state/*/*/*.changelog")
    ), "state is kept in RocksDB"
    quarantined_df = (
        spark.read.parquet(f"{output}/quarantine/streamed_reports")
        .select("report_id")
        .distinct()
    )
    assert quarantined_df.count() == sum(
        row.n_unusable for row in monitors.feed_quality(spark, output).collect()
    )


def test_earlier_reports_with_null_prices_retract_latest_prices(spark, tmp_path):
    output = str(tmp_path / "out")
    feed_dir = str(tmp_path / "feed")

    def process_batch(received_day, prices_by_month):
        received_at = datetime(2025, 1, received_day, tzinfo=UTC)
        reports = [
            (
                100 * received_day + month,
                received_at,
                date(2024, month, 1),
                "A",
                "Wholesale",
                "p",
                price,
                "kg",
            )
            for month, price in prices_by_month.items()
        ]
        write_file(f"{feed_dir}/{received_day}.parquet", reports, tables.PRICE_FEED)
        await_all(
            prices.start_latest_change(
                read_table_stream(spark, feed_dir, tables.PRICE_FEED), output
            )
        )
        return [
            (row.wholesale_price, row.previous_price, row.pct_change)
            for row in prices.latest_changes(spark, output).collect()
        ]

    assert process_batch(9, {1: 100.0, 2: 200.0, 3: 400.0, 4: 500.0}) == [(5, 4, 0.25)]
    with stopped_at(tables, "read", "latest_changes/_pending"):
        process_batch(8, {3: None, 4: None})
    assert process_batch(7, {}) == [(2, 1, 1)]
    assert process_batch(6, {1: None}) == [(2, None, None)]
    assert process_batch(5, {2: None}) == []


def test_job_status_handles_out_of_order_events(spark, tmp_path):
    output = str(tmp_path / "out")
    log_dir = tables.location(tmp_path, "lineage_log")
    lines = awkward_tables.lineage_log()
    for part in range(3):
        write_file(f"{log_dir}/{part}.parquet", lines[part::3], tables.LOG_LINES)
        await_all(
            monitors.start_job_status(
                read_table_stream(spark, log_dir, tables.LOG_LINES), output
            )
        )
        assert_same_rows(
            monitors.job_status(spark, output),
            run_sql(tmp_path, streams_sql.STREAM_JOB_STATUS),
        )
        _delete_last_checkpoint_commits(output)


@pytest.mark.parametrize("stop_at", ["raw_totals_by_batch", "quarantine/records"])
def test_streaming_archive_ingest_matches_batch_ingest(
    spark, awkward_dir, tmp_path, stop_at
):
    output = str(tmp_path / "out")
    batch_output = str(tmp_path / "full")
    all_archives = awkward_tables.build_registry_and_archives()[1]

    def ingest(archives):
        landing_dir = land_archives(
            tmp_path / "landing zone", {path: content for path, _, content in archives}
        )
        await_all(
            archive_ingest.start_archive_ingest(
                read_landing_stream(spark, landing_dir),
                load_registry(spark, awkward_dir),
                output,
            )
        )

    ingest(all_archives[0::2])
    with stopped_at(tables, "overwrite", stop_at):
        ingest(all_archives[1::2])
    ingest([])

    run_ingest(
        spark,
        *[
            tables.location(awkward_dir, name)
            for name in ("landed_archives", "source_registry")
        ],
        batch_output,
    )
    for table in ("raw", "rejected_records", "loaded_archives"):
        assert_same_rows(
            *[
                spark.read.parquet(getattr(OutputLayout(root), table)).drop(
                    "ingested_at", "batch"
                )
                for root in (output, batch_output)
            ]
        )
    unreadable_df = spark.read.parquet(OutputLayout(batch_output).bad_archives).filter(
        "status = 'unreadable'"
    )
    assert_same_rows(
        spark.read.parquet(OutputLayout(output).bad_archives).drop("batch"),
        unreadable_df,
    )
    assert_same_rows(
        archive_ingest.raw_totals(spark, output),
        streams.stream_archive_ingest(spark, awkward_dir),
    )
