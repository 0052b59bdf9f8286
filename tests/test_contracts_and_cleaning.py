"""Tests for data contracts, individual cleaning steps and the transform job."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staplestat.functions.prices import parse_day_first, per_unit_price
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.transform import run_transform
from staplestat.operators import contracts
from staplestat.operators.cleaning import deduplicate, parse_types
from staplestat.operators.contracts import ContractError, Rule
from staplestat.operators.outliers import fences, flag_outliers
from staplestat.operators.panel import pivot_wide, with_margin
from staplestat.operators.routing import RoutedRows
from staplestat.plans import cleaning, cleaning_sql
from staplestat.plans.inputs import load_panel
from staplestat.sources import tables
from staplestat.sources.tables import from_rows
from tests.helpers import assert_same_rows, read_table, records, run_sql


def test_contract_accepts_valid_table_and_enforces_custom_rules(spark, awkward_dir):
    wide_df = with_margin(load_panel(spark, awkward_dir))
    assert contracts.wide_contract().enforce(wide_df) is wide_df
    with pytest.raises(ContractError, match="margin_pct fails plausible"):
        contracts.wide_contract().plus(
            Rule("margin_pct", "plausible", F.col("margin_pct") < 5)
        ).enforce(wide_df)


def test_contract_error_lists_schema_rule_and_uniqueness_violations(spark):
    day = date(2021, 1, 1)
    rows = [
        ("A", "p", day, "1", -1.0, 0),
        ("A", "p", day, "1", 1.0, 0),
        (None, "p", day, "1", 1.0, 0),
    ]
    invalid_df = from_rows(
        spark,
        rows,
        "state string, commodity string, date date, retail_price string, wholesale_price double, extra int",
    )
    with pytest.raises(ContractError) as exc_info:
        contracts.wide_contract().enforce(invalid_df)
    assert [
        line.split(" time")[0].strip() for line in str(exc_info.value).splitlines()[1:]
    ] == [
        "extra fails unexpected_column 1",
        "margin_pct fails missing_column 1",
        "retail_price fails type 1",
        "state fails not_null 1",
        "state,commodity,date fails unique 2",
        "wholesale_price fails non_negative 1",
    ]


def test_parse_day_first_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        "29-02-2000": date(2000, 2, 29),
        "10-10-1582": date(1582, 10, 10),
        "31-12-9999": date(9999, 12, 31),
    }
    invalid = [
        "29-02-1900",
        "01-01-0000",
        "1-1-2020",
        "01/01/2020",
        "1 -01-2020",
        "01-01-2020 ",
        "2020-01-01",
        "",
        None,
    ]
    df = from_rows(spark, [(text,) for text in [*valid, *invalid]], "text string")
    assert dict(df.select("text", parse_day_first("text")).collect()) == {
        **valid,
        **dict.fromkeys(invalid),
    }


@pytest.mark.parametrize("row", [("31-02-2020", "1"), ("01-02-2020", "one")])
def test_strict_parsing_rejects_malformed_values_and_preserves_nulls(spark, row):
    assert tuple(
        parse_types(
            from_rows(spark, [(None, None)], "date string, price string")
        ).first()
    ) == (None, None)
    with pytest.raises(Exception, match="Cannot read"):
        parse_types(from_rows(spark, [row], "date string, price string")).collect()


def test_deduplicate_keeps_first_row_and_pivot_uses_first_non_null_price(spark):
    rows = [
        (2, 1, "Retail", 30.0),
        (1, 9, "Retail", 25.0),
        (1, 2, "Retail", None),
        (3, 1, "Wholesale", 2000.0),
        (3, 2, "Farm", 1.0),
    ]
    long_df = from_rows(
        spark, rows, "file int, line int, market string, price double"
    ).withColumns(
        {
            "state": F.lit("A"),
            "commodity": F.lit("p"),
            "date": F.lit(date(2021, 1, 1)),
            "price_normalized": per_unit_price(),
        }
    )
    deduplicated_rows = deduplicate(long_df, ["market"], ["file", "line"]).collect()
    assert {
        row.market: (row.price_normalized, row.n_dropped) for row in deduplicated_rows
    } == {
        "Retail": (None, 2),
        "Wholesale": (20.0, 0),
        "Farm": (None, 0),
    }
    assert pivot_wide(long_df, order_by=["file", "line"]).first()[3:] == (
        25.0,
        20.0,
        0.25,
    )


def test_flags_only_prices_strictly_outside_iqr_fences(spark):
    values = [
        91.75,
        98.0,
        99.0,
        100.0,
        100.0,
        100.0,
        101.0,
        102.0,
        103.0,
        100_000.0,
        None,
        float("nan"),
    ]
    prices_df = from_rows(
        spark,
        [("p", "Retail", value) for value in values],
        "commodity string, market string, price double",
    )
    assert fences(prices_df).first()[2:] == (10, 99.25, 101.75, 91.75, 109.25)
    assert [
        row.price
        for row in flag_outliers(prices_df).collect()
        if row.price_outlier is not False
    ] == [100_000.0]


def test_raw_profile_has_exact_counts_and_approximate_cardinality(spark, data_dir):
    raw = read_table(data_dir, "raw_prices").drop_columns("row_id")
    profile = cleaning.approx_raw_profile(spark, data_dir).collect()
    assert [row[:3] for row in profile] == [
        (name, len(raw), raw[name].null_count) for name in raw.column_names
    ]
    for row in profile:
        assert row.approx_distinct == pytest.approx(
            len(raw[row.column_name].drop_null().unique()), rel=0.03
        )


def _get_input_locations(data_dir):
    return tables.location(data_dir, "raw_prices"), tables.location(
        data_dir, "source_registry"
    )


def test_transform_writes_tables_quarantine_and_quality_report(
    spark, awkward_dir, tmp_path
):
    layout = OutputLayout(tmp_path)
    for _ in range(2):
        run_transform(spark, *_get_input_locations(awkward_dir), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(layout.long), run_sql(awkward_dir, cleaning_sql.CLEAN_LONG)
    )
    assert_same_rows(
        spark.read.parquet(layout.wide), run_sql(awkward_dir, cleaning_sql.PIVOT_WIDE)
    )

    report = json.loads(Path(layout.quality_report).read_text(encoding="utf-8"))
    row_counts = run_sql(awkward_dir, cleaning_sql.ROW_RECONCILIATION).to_pandas().sum()
    assert report["dropped_rows"] == {
        "invalid": row_counts.invalid_rows,
        "duplicates": row_counts.duplicate_rows,
    }
    assert (
        spark.read.parquet(layout.invalid_raw_rows).where("size(reasons) > 0").count()
        == row_counts.invalid_rows
    )
    assert [report["long_table"]] == json.loads(
        json.dumps(
            records(run_sql(awkward_dir, cleaning_sql.QUALITY_LONG)), default=str
        )
    )
    failure_cases = records(run_sql(awkward_dir, cleaning_sql.RAW_FAILURE_CASES))
    assert Counter(report["rule_failures"]) == Counter(
        f"{row['column_name']}.{row['check_name']}" for row in failure_cases
    )
    quarantined_df = spark.read.parquet(layout.invalid_raw_rows)
    assert_same_rows(
        quarantined_df.select("row_id", F.inline("reasons"), "source_dataset_id"),
        failure_cases,
    )
    raw_rows_by_id = {
        row["row_id"]: row for row in records(read_table(awkward_dir, "raw_prices"))
    }
    assert all(
        row == raw_rows_by_id[row["row_id"]]
        for row in records(quarantined_df.drop("reasons"))
    )
    assert report["wide_table"]["total_rows"] == spark.read.parquet(layout.wide).count()
    assert_same_rows(
        report["per_commodity_market"],
        run_sql(awkward_dir, cleaning_sql.QUALITY_BY_GROUP),
    )


@pytest.mark.parametrize(
    ("table", "price"), [("long", "price"), ("wide", "retail_price")]
)
def test_contract_violation_prevents_both_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch, table, price
):
    original_method = getattr(RoutedRows, table)
    monkeypatch.setattr(
        RoutedRows,
        table,
        lambda routed: original_method(routed).withColumn(price, -F.col(price)),
    )
    with pytest.raises(
        ContractError, match=f"(?s){table} table.*{price} fails non_negative"
    ):
        run_transform(spark, *_get_input_locations(awkward_dir), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["run_log"]


def test_transform_fails_before_writing_on_strict_violation_or_schema_mismatch(
    spark, awkward_dir, tmp_path
):
    raw_path, registry_path = _get_input_locations(awkward_dir)
    with pytest.raises(
        ContractError, match="(?s)date fails real_date.*source_dataset_id fails allowed"
    ):
        run_transform(
            spark, raw_path, registry_path, str(tmp_path / "out"), strict=True
        )
    spark.read.parquet(raw_path).withColumn("price", F.lit(1.0)).write.parquet(
        str(tmp_path / "retyped")
    )
    with pytest.raises(ContractError, match="price fails type"):
        run_transform(
            spark, str(tmp_path / "retyped"), registry_path, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
