"""Tests for raw table revisions, feed append validation and constant-border regions, using synthetic archives."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.revisions import run_revisions
from staplestat.operators.borders import constant_border_panel
from staplestat.operators.contracts import ContractError
from staplestat.operators.feed import validate_append
from staplestat.sources import tables
from tests.awkward_tables import HEADER, archive_path, export
from tests.helpers import (
    assert_same_rows,
    land_archives,
    records,
    stopped_at,
    write_file,
)


def _retail_export(*prices):
    return export(
        "\n".join(
            [
                HEADER,
                *(
                    f"0{day}-01-2021,A,Retail,{crop},{price},kg,"
                    for crop, day, price in prices
                ),
            ]
        )
    )


def test_delivery_replaces_keeps_and_withdraws_datasets(spark, tmp_path):
    archives = {
        1: _retail_export(
            ("p", 1, 11), ("p", 2, 20), ("p", 4, 40), ("p", 5, 55), ("p", 6, "-1")
        ),
        2: _retail_export(("q", 1, 999)),
        3: b"cut short",
        5: _retail_export(),
    }
    existing = [
        (1, "p", 1, 10),
        (1, "p", 2, 20),
        (1, "p", 3, 30),
        (1, "p", 5, 50),
        (2, "q", 1, 7),
        (3, "p", 5, 53),
    ]
    existing += [(4, "r", 1, 8), (5, "s", 1, 9), (6, "t", 1, 1)]
    checksums = {2: hashlib.sha256(archives[2]).hexdigest()}
    raw_rows = [
        (
            10 * n,
            f"0{day}-01-2021",
            "A",
            "Retail",
            crop,
            str(price),
            "kg",
            None,
            dataset_id,
            checksums.get(dataset_id, "0" * 64),
            "then",
        )
        for n, (dataset_id, crop, day, price) in enumerate(existing)
    ]
    registry = [
        (dataset_id, "label", archive_path(dataset_id)) for dataset_id in range(1, 6)
    ]
    raw_path = write_file(tmp_path / "raw.parquet", raw_rows, tables.RAW_PRICES)
    output = str(tmp_path / "out")
    delivery_paths = (
        land_archives(
            tmp_path / "landing",
            {archive_path(dataset_id): data for dataset_id, data in archives.items()},
        ),
        write_file(tmp_path / "registry.parquet", registry, tables.SOURCE_REGISTRY),
    )
    layout = OutputLayout(output)

    with stopped_at(tables, "overwrite", "wide_prices"):
        run_revisions(spark, raw_path, *delivery_paths, output)
    first_attempt_rows = records(spark.read.parquet(layout.raw))
    changes = run_revisions(spark, raw_path, *delivery_paths, output).collect()
    assert sorted(
        (row.commodity, row.date.day, row.change, row.old_retail, row.new_retail)
        for row in changes
    ) == [
        ("p", 1, "revised", 10, 11),
        ("p", 3, "removed", 30, None),
        ("p", 4, "added", None, 40),
        ("p", 5, "revised", 50, 53),
        ("s", 1, "removed", 9, None),
    ]
    actions = spark.read.parquet(layout.dataset_actions).orderBy("dataset_id").collect()
    assert [row.action for row in actions] == [
        "replaced",
        "kept",
        "kept",
        "kept",
        "replaced",
        "withdrawn",
    ]
    bad_archives = spark.read.parquet(layout.bad_archives).collect()
    assert {row.dataset_id: row.status for row in bad_archives} == {
        3: "unreadable",
        4: "missing",
    }
    assert [
        row.price for row in spark.read.parquet(layout.rejected_records).collect()
    ] == ["-1"]

    assert run_revisions(
        spark, layout.raw, *delivery_paths, str(tmp_path / "again")
    ).isEmpty()
    assert_same_rows(
        spark.read.parquet(OutputLayout(tmp_path / "again").raw), first_attempt_rows
    )


@pytest.mark.parametrize(
    ("column", "kind", "check"),
    [
        ("wholesale_price", None, "missing_column"),
        ("retail_price", "float", "type"),
        ("retail_price", "string", "type"),
        ("date", "string", "type"),
    ],
)
def test_validate_append_reports_panel_contract_violations(spark, column, kind, check):
    panel_df = tables.from_rows(
        spark, [("A", "p", date(2021, 1, 1), 5.0, 4.0)] * 2, tables.PRICE_PANEL
    )
    panel_df = (
        panel_df.withColumn(column, F.col(column).cast(kind))
        if kind
        else panel_df.drop(column)
    )
    feed_df = tables.from_rows(spark, [], tables.PRICE_FEED)
    failed_checks = validate_append(panel_df, feed_df).filter("n_failed > 0").collect()
    expected = (
        {(column, check)}
        if column in tables.PANEL_KEY
        else {(column, check), ("state,commodity,date", "unique")}
    )
    assert {row[:2] for row in failed_checks} == expected
    with pytest.raises(ContractError) as exc_info:
        validate_append(panel_df, feed_df, strict=True)
    assert all(" fails ".join(failure) in str(exc_info.value) for failure in expected)


def test_regions_are_connected_components_of_linked_states(spark):
    day = date(2021, 1, 1)
    links = [
        ("D", "C", None),
        ("C", None, "E"),
        ("E", "A gone", "D"),
        ("F", "F", None),
        ("G", None, None),
    ]
    register_df = tables.from_rows(
        spark,
        [(state, day, None, *linked) for state, *linked in links],
        tables.STATE_REGISTER,
    )
    prices = {
        "C": (6.0, 4.0),
        "D": (10.0, 6.0),
        "E": (99.0, 0.0),
        "F": (3.0, 2.0),
        "Unlisted": (5.0, 4.0),
    }
    panel_df = tables.from_rows(
        spark,
        [(state, "p", day, *pair) for state, pair in prices.items()],
        tables.PRICE_PANEL,
    )
    assert sorted(
        (row.region, *row[3:])
        for row in constant_border_panel(panel_df, register_df).collect()
    ) == [
        ("A gone", 2, 8, 5, 0.6),
        ("F", 1, 3, 2, 0.5),
        ("Unlisted", 1, 5, 4, 0.25),
    ]
