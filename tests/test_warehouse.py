"""Tests for the persisted star schema: SQL access, merges and dashboard exports."""

import csv
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.merge import read_merged_facts, run_merge
from staplestat.jobs.serving import run_overview, run_selection_export
from staplestat.jobs.warehouse import DIMENSIONS, Warehouse, run_warehouse
from staplestat.operators import dashboard
from staplestat.plans import streams_sql, warehouse_sql
from staplestat.sources import files, tables
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    stopped_at,
    write_file,
)


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    run_warehouse(
        spark, tables.location(awkward_dir, "price_panel"), str(tmp_path / "out")
    )
    return Warehouse(spark, str(tmp_path / "out"))


def test_tables_and_view_are_queryable_by_name(warehouse):
    join_sql = """
        SELECT date, year, month, year_month, state, commodity, retail_price, wholesale_price, margin_pct
        FROM fact_price JOIN dim_state USING (state_id) JOIN dim_commodity USING (commodity_id)
        JOIN dim_date USING (date) WHERE state = :state
    """
    view_df = warehouse.open().sql(
        "SELECT * FROM fact_price_view WHERE state = ?", ["d'Elm"]
    )
    assert not view_df.isEmpty()
    assert_same_rows(warehouse.open().sql(join_sql, {"state": "d'Elm"}), view_df)


def test_published_warehouse_is_visible_to_other_sessions(
    spark, warehouse, awkward_dir
):
    spark.sql("CREATE DATABASE IF NOT EXISTS prices")
    warehouse.publish("prices")
    run_merge(spark, tables.location(awkward_dir, "price_feed"), warehouse.output)
    warehouse.publish("prices")
    assert_same_rows(
        spark.newSession().table("prices.fact_price_view"), warehouse.open().view()
    )


def test_filter_facts_matches_batch_selection_export(warehouse, awkward_dir):
    export_sql = (
        f"SELECT * EXCLUDE (selection_id) FROM ({warehouse_sql.JOB_SELECTION_EXPORT})"
    )
    for selection_id, *selection in awkward_tables.selections():
        query = f"{export_sql} WHERE selection_id = {selection_id}"
        assert_same_rows(
            dashboard.filter_facts(warehouse.open().view(), *selection),
            run_sql(awkward_dir, query),
        )


def test_exports_parse_with_standard_csv_reader(spark, warehouse, awkward_dir):
    run_selection_export(
        spark, tables.location(awkward_dir, "selections"), warehouse.output
    )
    paths = Path(OutputLayout(warehouse.output).exports, "selection_id=1").glob("*.csv")
    rows = [
        row
        for path in paths
        for row in csv.DictReader(path.open(encoding="utf-8", newline=""))
    ]
    assert tuple(rows[0]) == dashboard.EXPORT_COLUMNS
    assert {row["state"] for row in rows} == {
        *awkward_tables.STATES,
        "",
        "Line\r\nbreak",
    }
    assert {row["commodity"] for row in rows} >= set(awkward_tables.COMMODITIES)
    assert [
        list(row.values())[3:] for row in rows if row["commodity"] == "Unpriced"
    ] == [["", "", ""]]


def test_overview_by_state_matches_overview_matrix(spark, warehouse):
    matrix_df = run_overview(spark, warehouse.output)
    cells = {row[:2]: row.median_margin for row in matrix_df.collect()}
    state_rows = spark.read.parquet(
        OutputLayout(warehouse.output).overview_by_state
    ).collect()
    assert sorted(row.state for row in state_rows) == sorted(
        {state for state, _ in cells}
    )
    assert {
        (row.state, cell.commodity): cell.median_margin
        for row in state_rows
        for cell in row.cells
    } == cells


def test_matrix_has_one_row_per_state_with_high_commodity_cardinality(spark):
    cells_df = spark.range(10_001).selectExpr(
        "string(id % 2) AS state",
        "string(id) AS commodity",
        "1L AS n",
        "id / 10 AS median_margin",
    )
    rows = dashboard.matrix_rows(dashboard.overview_matrix(cells_df)).collect()
    assert sorted((row.state, len(row.cells)) for row in rows) == [
        ("0", 10_001),
        ("1", 10_001),
    ]


def test_merge_is_idempotent_and_independent_of_batch_boundaries(
    spark, warehouse, awkward_dir, tmp_path
):
    dimensions_before = {
        name: set(warehouse.table(name).collect()) for name in DIMENSIONS
    }
    feed = awkward_tables.price_feed()
    for part in (2, 0, 1, 2):
        merged_df = run_merge(
            spark,
            write_file(tmp_path / f"{part}.parquet", feed[part::3], tables.PRICE_FEED),
            warehouse.output,
        )
    assert_same_rows(merged_df, run_sql(awkward_dir, warehouse_sql.STAR_UPSERT))
    assert (
        spark.read.parquet(warehouse.location("fact_price")).count()
        == merged_df.count()
    )

    for name, members_before in dimensions_before.items():
        members = warehouse.table(name).collect()
        assert members_before < set(members) and len(
            {row[0] for row in members}
        ) == len(members)
    n_unusable = (
        run_sql(awkward_dir, streams_sql.STREAM_QUALITY_MONITOR)
        .to_pandas()
        .n_unusable.sum()
    )
    assert (
        spark.read.parquet(OutputLayout(warehouse.output).unusable_reports).count()
        == n_unusable
    )

    rebuilt = run_warehouse(
        spark, tables.location(awkward_dir, "price_panel"), warehouse.output
    )
    assert_same_rows(
        rebuilt.joined(), run_sql(awkward_dir, warehouse_sql.JOB_STAR_SCHEMA)
    )
    assert read_merged_facts(warehouse).where("origin != 'kept'").isEmpty()


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(spark, tmp_path):
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    panel_path = write_file(
        tmp_path / "panel.parquet",
        [("A", "p", january, 5.0, 4.0), ("A", "p", february, 5.0, None)],
        tables.PRICE_PANEL,
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    run_warehouse(spark, panel_path, warehouse.output)
    january_mtimes = get_file_mtimes(Path(warehouse.facts.path, "year_month=2021-01"))

    def merge_retail(report_id, price):
        report = (
            report_id,
            datetime(2021, 3, report_id, tzinfo=UTC),
            february,
            "A",
            "Retail",
            "p",
            price,
            "kg",
        )
        return run_merge(
            spark,
            write_file(tmp_path / f"{report_id}.parquet", [report], tables.PRICE_FEED),
            warehouse.output,
        )

    merge_retail(2, None)
    merge_retail(1, 6.0)
    assert [row.date for row in warehouse.table("fact_price").collect()] == [january]
    assert sorted(
        (row.retail_price, row.origin) for row in merge_retail(3, 7.0).collect()
    ) == [(5.0, "kept"), (7.0, "updated")]
    assert (
        january_mtimes
        and get_file_mtimes(Path(warehouse.facts.path, "year_month=2021-01"))
        == january_mtimes
    )


def test_late_report_rewrites_only_affected_bucket(spark, tmp_path):
    day = date(2021, 1, 1)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    panel = [("A", f"crop {i}", day, 5.0, 4.0) for i in range(40)]
    run_warehouse(
        spark,
        write_file(tmp_path / "panel.parquet", panel, tables.PRICE_PANEL),
        warehouse.output,
        buckets=4,
    )
    files_before = set(
        Path(warehouse.facts.path).glob("year_month=2021-01/bucket=*/*.parquet")
    )
    report = (
        1,
        datetime(2023, 1, 1, tzinfo=UTC),
        day,
        "A",
        "Retail",
        "crop 7",
        6.0,
        "kg",
    )
    merged_df = run_merge(
        spark,
        write_file(tmp_path / "feed.parquet", [report], tables.PRICE_FEED),
        warehouse.output,
    )
    assert sorted(row.retail_price for row in merged_df.collect()) == [5.0] * 39 + [6.0]
    assert sorted(path.exists() for path in files_before) == [False, True, True, True]


@pytest.mark.parametrize(
    "stop",
    [
        (tables, "overwrite", "dim_commodity"),
        (tables, "overwrite", "merge_ledger"),
        (files, "write_text", "fact_price/_pending"),
        (tables, "read", "fact_price/_pending/rows"),
    ],
    ids=lambda stop: stop[2],
)
def test_interrupted_merge_recovers_on_retry(spark, warehouse, awkward_dir, stop):
    feed_path = tables.location(awkward_dir, "price_feed")
    with stopped_at(*stop):
        run_merge(spark, feed_path, warehouse.output)
    if stop[1] == "read":
        # Simulate the worst case: a partition's old rows are deleted but its new rows are not yet written.
        tables.overwrite(
            tables.from_rows(spark, [], "date date"),
            f"{warehouse.facts.path}/year_month=2020-11/bucket=0",
        )
    assert_same_rows(
        run_merge(spark, feed_path, warehouse.output),
        run_sql(awkward_dir, warehouse_sql.STAR_UPSERT),
    )
