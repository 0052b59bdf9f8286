"""Tests for partition pruning and predicate pushdown in warehouse selections, and the dashboard's explore tables."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staplestat import cli
from staplestat.jobs import warehouse as warehouse_job
from staplestat.jobs.explore import run_explore
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.merge import run_merge
from staplestat.jobs.serving import EXPORT_SCHEMA, run_selection_export
from staplestat.jobs.warehouse import Warehouse, run_warehouse
from staplestat.plans import warehouse_sql
from staplestat.sources import tables
from staplestat.sources.csv_files import read_csv
from tests.helpers import assert_same_rows, metered, records, run_sql, write_file

_DAYS = [date(2021, 1, 1) + timedelta(offset) for offset in range(90)]
_STATES = [f"state {i}" for i in range(35)]
_CROPS = [f"crop {i:02}" for i in range(24)]


@pytest.fixture
def large(spark, tmp_path):
    """Build a warehouse with three monthly partitions of four buckets each. Crop n has commodity ID n + 1."""
    panel = [
        (state, crop, day, 5.0, 4.0)
        for day in _DAYS
        for state in _STATES
        for crop in _CROPS
    ]
    run_warehouse(
        spark,
        write_file(tmp_path / "panel.parquet", panel, tables.PRICE_PANEL),
        str(tmp_path),
        buckets=4,
    )
    return Warehouse(spark, str(tmp_path))


def _get_commodity_ids_by_fact_file(warehouse):
    """Map each fact table file to the commodity IDs it contains."""
    paths = Path(warehouse.facts.path).glob("year_month=*/*/*.parquet")
    return {
        path: pq.ParquetFile(path).read()["commodity_id"].to_pylist() for path in paths
    }


def _corrupt_fact_files_except(warehouse, *keys):
    """Corrupt every fact file containing none of the (month, commodity ID) keys and return the number corrupted."""
    paths_to_corrupt = [
        path
        for path, ids in _get_commodity_ids_by_fact_file(warehouse).items()
        if not any(
            f"year_month={month}" in path.parts and commodity_id in ids
            for month, commodity_id in keys
        )
    ]
    for path in paths_to_corrupt:
        path.write_bytes(b"?" * path.stat().st_size)
    return len(paths_to_corrupt)


def _merge_feed(warehouse, report_id, day):
    report = (
        report_id,
        datetime(2022, 1, 1, tzinfo=UTC),
        day,
        "state 3",
        "Retail",
        "crop 07",
        6.0,
        "kg",
    )
    feed_path = write_file(
        f"{warehouse.output}/feed {report_id}.parquet", [report], tables.PRICE_FEED
    )
    run_merge(warehouse.spark, feed_path, warehouse.output)


def test_narrow_selections_prune_files_and_pages(spark, large, tmp_path, monkeypatch):
    selections = [
        (1, ["state 3"], ["crop 07", "unknown"], date(2021, 2, 3), date(2021, 2, 9)),
        (2, _STATES, ["crop 20"], date(2021, 3, 31), date(9999, 1, 1)),
        (3, [], _CROPS, date.min, date.max),
    ]
    path = write_file(tmp_path / "selections.parquet", selections, tables.SELECTIONS)
    assert _corrupt_fact_files_except(large, ("2021-02", 8), ("2021-03", 21)) == 10

    def measure_rows_read():
        with metered(spark) as metrics:
            exported_df = run_selection_export(spark, path, large.output)
        assert dict(exported_df.groupBy("selection_id").count().collect()) == {
            1: 7,
            2: 35,
        }
        return metrics["rows_read"]

    rows_read_with_pushdown = measure_rows_read()
    monkeypatch.setattr(warehouse_job, "_MAX_PUSHED_IDS", 1)
    assert rows_read_with_pushdown < 0.6 * measure_rows_read()


def test_incremental_merge_reads_only_affected_file_and_preserves_sort_order(large):
    _merge_feed(large, 1, date(2021, 1, 5))
    assert all(
        ids == sorted(ids) for ids in _get_commodity_ids_by_fact_file(large).values()
    )
    assert _corrupt_fact_files_except(large, ("2021-02", 8)) == 11
    _merge_feed(large, 2, date(2021, 2, 5))
    selection = (1, ["state 3"], ["crop 07"], date(2021, 2, 4), date(2021, 2, 5))
    selected_df = large.selected(
        tables.from_rows(large.spark, [selection], tables.SELECTIONS)
    )
    assert sorted(row.retail_price for row in selected_df.collect()) == [5.0, 6.0]


def _read_exploration_tables(spark, explore_dir):
    dataframes = {
        name: spark.read.parquet(f"{explore_dir}/{name}")
        for name in ("summary", "points", "histograms")
    }
    dataframes["downloads"] = read_csv(
        spark, f"{explore_dir}/downloads", EXPORT_SCHEMA
    ).fillna("")
    return {name: records(df) for name, df in dataframes.items()}


def test_explore_output_matches_for_single_and_batch_selections(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path)
    export_sql = warehouse_sql.JOB_SELECTION_EXPORT
    run_warehouse(spark, tables.location(awkward_dir, "price_panel"), output, buckets=3)
    run_explore(spark, tables.location(awkward_dir, "selections"), output)
    selection_args = "--states Alder Nowhere --commodities Onion --start 2020-11-29 --end 2021-01-01 --selection-id 2"
    assert cli.main(["select", "--output", output, *selection_args.split()]) == 0

    reference_queries = {
        "summary": warehouse_sql.JOB_DASHBOARD_EXPLORE,
        "points": f"SELECT * EXCLUDE (margin_pct) FROM ({export_sql}) WHERE retail_price > 0 AND wholesale_price > 0",
        "histograms": warehouse_sql.SELECTION_HISTOGRAMS,
        "downloads": export_sql,
    }
    layout = OutputLayout(output)
    batch_tables = _read_exploration_tables(spark, layout.explored)
    single_tables = _read_exploration_tables(spark, f"{layout.single_selections}/2")
    for name, query in reference_queries.items():
        assert_same_rows(batch_tables[name], run_sql(awkward_dir, query))
        assert single_tables[name]
        assert_same_rows(
            single_tables[name],
            [row for row in batch_tables[name] if row["selection_id"] == 2],
        )


def test_explore_raises_when_warehouse_is_missing(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No warehouse is stored below"):
        run_explore(spark, tables.location(awkward_dir, "selections"), str(tmp_path))
    assert not list(tmp_path.iterdir())
