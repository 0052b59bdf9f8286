"""Tests for the analysis results document and the end-to-end pipeline run from source archives."""

import json
import statistics
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staplestat import cli
from staplestat.jobs.analysis import run_analysis, read_state_effects
from staplestat.jobs.end_to_end import STAGES, run_stages
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.lineage import run_lineage_graph, trace_archives
from staplestat.jobs.merge import run_merge
from staplestat.jobs.serving import run_evidence
from staplestat.jobs.warehouse import Warehouse
from staplestat.operators.outliers import outlier_sensitivity
from staplestat.plans import description, dynamics, inference, model
from staplestat.session import MAX_WHOLE_FILE_BYTES
from staplestat.sources import files, run_log, tables
from staplestat.sources.documents import read_records, write_document
from staplestat.sources.failures import RejectedInputError
from tests.awkward_tables import HEADER, archive_path, export
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    land_archives,
    records,
    settings,
    stopped_at,
    write_file,
)


def _document(output_dir):
    return json.loads(
        Path(OutputLayout(output_dir).results).read_text(encoding="utf-8")
    )


def test_result_sections_match_standalone_queries(spark, awkward_dir, tmp_path):
    (summary,) = records(
        run_analysis(spark, tables.location(awkward_dir, "price_panel"), str(tmp_path))
    )
    eda, checks, primary, fit, secondary, robustness = _document(tmp_path).values()

    def assert_matches_query(section, query, condition="true"):
        rows = section if isinstance(section, list) else [section]
        result = query(spark, awkward_dir).filter(condition)
        common_columns = [name for name in result.columns if name in rows[0]]
        assert len(common_columns) > 1
        assert_same_rows(
            [{name: row[name] for name in common_columns} for row in rows],
            result.select(common_columns),
        )

    assert_matches_query(eda, description.overall_summary)
    assert_matches_query(eda["state_summary"], description.summary_by_state)
    assert_matches_query(eda["commodity_summary"], description.summary_by_commodity)
    assert_matches_query(checks["normality"], inference.normality_test)
    assert_matches_query(
        checks["normality"], description.shape_moments, "scope = 'all'"
    )
    assert_matches_query(
        checks["equal_variance_across_states"],
        inference.levene_test,
        "group_col = 'state'",
    )
    assert_matches_query(primary["results"], inference.kruskal_wallis)
    assert_matches_query(
        [row for row in primary["results"] if row["achieved_power"]],
        inference.achieved_power,
    )
    assert_matches_query(
        [row for row in primary["results"] if row["mde_cohens_f"]],
        inference.min_detectable_effect,
    )
    assert_matches_query(fit, model.fixed_effects_fit)
    assert_matches_query(fit["state_effects"], model.state_effects)
    assert_matches_query(
        {f"vif_{name}": value for name, value in fit["state_vif_summary"].items()},
        model.state_vif,
        "state = 'Alder'",
    )
    assert_matches_query(secondary["volatility"], dynamics.cohort_volatility)
    assert_matches_query(
        secondary["monthly_dispersion"],
        dynamics.dispersion_over_time,
        "commodity = 'Onion'",
    )
    assert_matches_query(robustness["bootstrap_median"], inference.bootstrap_median)
    assert_matches_query(
        robustness["outlier_sensitivity"], description.outlier_sensitivity
    )

    significant = [
        row["commodity"] for row in primary["results"] if row["significant_bh"]
    ]
    assert (
        len(significant)
        > 3
        == len(list(Path(OutputLayout(tmp_path).posthoc).glob("*/*/*.csv")))
    )
    assert summary == {
        "n_margins": eda["n_margins"],
        "median_margin": eda["median_margin"],
        "n_significant": len(significant),
        "top_commodities": significant[:3],
        "r_squared": fit["r_squared"],
        "variance_ratio": secondary["volatility"]["variance_ratio"],
        "median_without_outliers": robustness["outlier_sensitivity"][
            "median_without_outliers"
        ],
    }
    assert_same_rows(
        read_state_effects(spark, OutputLayout(tmp_path).results),
        model.state_effects(spark, awkward_dir).drop("effect_rank"),
    )

    evidence = {
        **{
            name: summary[name]
            for name in (
                "n_margins",
                "median_margin",
                "n_significant",
                "r_squared",
                "variance_ratio",
            )
        },
        **{
            name: robustness["bootstrap_median"][name] for name in ("ci_low", "ci_high")
        },
        "n_commodities": len(eda["commodity_summary"]),
        "condition_number": fit["condition_number"],
        "vif_mean": fit["state_vif_summary"]["mean"],
        "levene_p": secondary["volatility"]["levene_p"],
    }
    months = [
        {name: row[name] for name in ("year_month", "cv_across_states")}
        for row in secondary["monthly_dispersion"]
    ]
    assert_same_rows(
        run_evidence(spark, str(tmp_path)), [{**month, **evidence} for month in months]
    )
    assert_same_rows(
        run_evidence(spark, str(tmp_path), "Unheard of"),
        [{**dict.fromkeys(months[0]), **evidence}],
    )
    with pytest.raises(FileNotFoundError, match="Run the analysis first"):
        run_evidence(spark, str(tmp_path / "elsewhere"))


def test_empty_panel_returns_null_summary_metrics(spark, empty_dir):
    assert tuple(inference.job_analysis(spark, empty_dir).first()) == (
        0,
        None,
        0,
        [],
        None,
        None,
        None,
    )


def test_write_document_preserves_order_of_large_record_list(spark, tmp_path):
    df = spark.range(50_001, numPartitions=13).select(
        "id", F.when(F.col("id") == 0, float("inf")).alias("value")
    )
    write_document(
        spark, str(tmp_path / "report.json"), {"before": 1, "rows": df, "after": {}}
    )
    expected = {
        "before": 1,
        "rows": [{"id": i, "value": None} for i in range(50_001)],
        "after": {},
    }
    assert json.loads((tmp_path / "report.json").read_text()) == expected


def test_record_lists_round_trip(spark, tmp_path):
    path = str(tmp_path / "report.json")
    schema = "name string, value double"
    df = tables.from_rows(
        spark, [('Maté "x"', 0.1 + 0.2), ("", None), (None, 1e-300)], schema
    )
    write_document(
        spark,
        path,
        {"outer": {"rows": df, "none": df.limit(0), "undefined": float("nan")}},
    )
    assert_same_rows(
        read_records(spark, path, "outer.rows", schema), df, rel=0, absolute=0
    )
    assert read_records(spark, path, "outer.none", schema).isEmpty()
    assert (
        json.loads(Path(path).read_text(encoding="utf-8"))["outer"]["undefined"] is None
    )


@pytest.mark.parametrize("share_bytes", [7, 1000])
def test_read_records_splits_large_list_across_partitions(spark, tmp_path, share_bytes):
    path = tmp_path / "report é.json"
    name = F.repeat(F.lit('é\n",'), (F.col("id") % 9).cast("int")).alias("name")
    df = spark.range(300, numPartitions=3).select("id", name)
    write_document(
        spark,
        str(path),
        {"näme": df.limit(5), "outer": {"rows": df, "none": df.limit(0)}},
    )
    assert json.loads(path.read_text("utf-8"))["outer"]["rows"] == records(df)
    with settings(spark, {MAX_WHOLE_FILE_BYTES: share_bytes}):
        result = read_records(spark, str(path), "outer.rows", "id long, name string")
        assert (
            records(result) == records(df)
            and result.select(F.spark_partition_id()).distinct().count() > 8
        )
        assert read_records(spark, str(path), "outer.none", "id long").isEmpty()

        files.write_text(
            spark, str(path), json.dumps({"outer": {"rows": [{"id": 7}] * 200}})
        )
        assert (
            read_records(spark, str(path), "outer.rows", "id long").collect()
            == [(7,)] * 200
        )


def _make_prices(state, day):
    """Return (retail, wholesale) prices. One retail price is missing, and margins do not overlap across states."""
    return "" if (state, day) == (2, 0) else 22 + 2 * state + day / 4, 2000 + 10 * day


def _make_archive(commodity, days=4, last_date="31-02-2021"):
    lines = [
        f'0{day + 1}-01-2021,State {state},{market},"{commodity}",{price},kg,'
        for state in range(3)
        for day in range(days)
        for market, price in zip(("Retail", "Wholesale"), _make_prices(state, day))
    ]
    return export(
        "\n".join([HEADER, *lines, f'{last_date},State 0,Retail,"{commodity}",1,kg,'])
    )


@pytest.fixture
def locations(tmp_path):
    """Return the paths of a landing directory of synthetic archives, its registry and an output directory."""
    overlapping = export(HEADER + "\n01-01-2021,State 2,Retail,Onion,999,kg,")
    archives = {
        archive_path(9): _make_archive("Onion"),
        archive_path(10): overlapping,
        archive_path(11): _make_archive("Oil, Packed"),
    }
    registry = [
        (dataset_id, "label", archive_path(dataset_id))
        for dataset_id in (11, 10, 9, 12)
    ]
    return (
        land_archives(tmp_path / "in", archives),
        write_file(tmp_path / "registry.parquet", registry, tables.SOURCE_REGISTRY),
        str(tmp_path / "out"),
    )


def test_pipeline_resumes_after_failure_and_skips_unchanged_stages(spark, locations):
    landing, _, output = locations
    layout = OutputLayout(output)
    with stopped_at(tables, "overwrite", "fact_price"):
        run_stages(spark, *locations)
    assert not Path(layout.results).exists()
    assert run_stages(spark, *locations) == ["warehouse", "analysis"]

    expected = []
    for state in range(3):
        price_pairs = [_make_prices(state, day) for day in range(4)] * 2
        margins = [
            (retail - wholesale / 100) / (wholesale / 100)
            for retail, wholesale in price_pairs
            if retail
        ]
        agg_funcs = {
            "mean_margin": statistics.mean,
            "median_margin": statistics.median,
            "std_margin": statistics.stdev,
            "n": len,
        }
        expected.append(
            {
                "state": f"State {state}",
                "state_rank": 3 - state,
                **{name: fn(margins) for name, fn in agg_funcs.items()},
            }
        )
    assert_same_rows(_document(output)["eda"]["state_summary"], expected)
    sensitivity = outlier_sensitivity(spark.read.parquet(layout.wide))
    assert_same_rows(
        [_document(output)["robustness"]["outlier_sensitivity"]], sensitivity
    )

    mtimes_before = get_file_mtimes(output)
    land_archives(
        landing,
        {archive_path(9): _make_archive("Onion"), "unregistered.zip": b"ignored"},
    )
    assert run_stages(spark, *locations) == []
    assert get_file_mtimes(output) == mtimes_before

    events = (
        run_log.events(run_log.read_lines(spark, layout.run_log))
        .orderBy("line_no")
        .collect()
    )
    assert [event.job_name for event in events[::2]] == [
        "ingest",
        "transform",
        "warehouse",
        "warehouse",
        "analysis",
    ]
    assert [event.event_type for event in events[3:7]] == [
        "COMPLETE",
        "START",
        "FAIL",
        "START",
    ]
    assert [
        tuple(field) for field in events[3].outputs[1].facets["schema"].fields
    ] == spark.read.parquet(layout.wide).dtypes
    graph = {
        (row.source, row.job_name, row.target)
        for row in run_lineage_graph(spark, layout.run_log, output).collect()
    }
    assert {
        (landing, "ingest", layout.raw),
        (layout.raw, "transform", layout.wide),
        (layout.long, "analysis", layout.results),
        (layout.wide, "analysis", layout.results),
    } < graph

    lineage_rows = trace_archives(spark, output).collect()
    assert {(row.dataset_id, row.path) for row in lineage_rows} == {
        (key, archive_path(key)) for key in (9, 10, 11)
    }
    assert sorted(row[3:] for row in lineage_rows if row.dataset_id == 9) == [
        *[
            (name, "warehouse", 3, None)
            for name in ("dim_commodity", "dim_date", "dim_state")
        ],
        ("fact_price", "warehouse", 3, 23),
        ("long", "transform", 2, 24),
        ("raw", "ingest", 1, 25),
        ("results", "analysis", 3, 22),
        ("wide", "transform", 2, 23),
    ]
    assert {
        row.target: row.n_records
        for row in lineage_rows
        if row.dataset_id == 10 and row.n_records != 0
    } == {
        "raw": 1,
        **dict.fromkeys(["dim_commodity", "dim_date", "dim_state"]),
    }

    feed_row = (
        1,
        datetime(2021, 3, 1, tzinfo=UTC),
        date(2021, 2, 1),
        "State 0",
        "Retail",
        "Onion",
        30.0,
        "kg",
    )
    run_merge(
        spark,
        write_file(Path(output).parent / "feed.parquet", [feed_row], tables.PRICE_FEED),
        output,
    )
    with pytest.raises(RejectedInputError, match=archive_path(12)):
        run_stages(spark, *locations, strict=True)
    assert run_stages(spark, *locations) == []
    assert Warehouse(spark, output).table("fact_price").count() == 24 + 1

    land_archives(landing, {archive_path(12): _make_archive("Rice", days=3)})
    assert run_stages(spark, *locations, only="ingest") == ["ingest"]
    assert run_stages(spark, *locations) == list(STAGES[1:])
    assert _document(output)["eda"]["n_margins"] == 11 + 11 + 8


def test_strict_mode_fails_at_first_stage_with_invalid_input(spark, locations):
    landing, _, output = locations
    layout = OutputLayout(output)

    def run_and_collect_failures():
        with pytest.raises(RejectedInputError, match=layout.failure_report) as exc_info:
            run_stages(spark, *locations, strict=True)
        return {row[:6] for row in exc_info.value.failures.collect()}

    land_archives(
        landing,
        {
            archive_path(10): export(
                HEADER
                + "\n01-01-2021,A,Retail,Onion,1,kg,\n2021-01-01,,retail,Onion,1,kg,"
            )
        },
    )
    assert run_and_collect_failures() == {
        ("ingest", 12, None, None, "missing", None),
        ("ingest", 10, 2, "date", "pattern", "2021-01-01"),
        ("ingest", 10, 2, "state", "not_null", None),
        ("ingest", 10, 2, "market", "allowed", "retail"),
    }
    assert not any(
        Path(path).exists() for path in (layout.raw, layout.manifest, layout.run_log)
    )

    land_archives(landing, {archive_path(key): export(HEADER) for key in (10, 12)})
    assert run_and_collect_failures() == {
        ("transform", key, 25, "date", "real_date", "31-02-2021") for key in (9, 11)
    }
    assert Path(layout.raw).exists() and not Path(layout.long).exists()

    land_archives(
        landing,
        {
            archive_path(key): _make_archive(f"Crop {key}", last_date="28-02-2021")
            for key in (9, 11)
        },
    )
    assert run_stages(spark, *locations, strict=True) == list(STAGES)


def test_cli_runs_jobs(spark, locations, awkward_dir, tmp_path, capsys):
    landing, registry, output = locations
    source_args = ["--landing", landing, "--registry", registry]
    output_args = ["--output", output]
    assert cli.main(["run", *source_args, *output_args, "--strict"]) == 1
    assert archive_path(12) in capsys.readouterr().err
    assert cli.main(["run", *source_args, *output_args]) == 0
    assert cli.main(["brief", *output_args]) == 0
    assert (
        cli.main(
            [
                "sql",
                *output_args,
                "--statement",
                "SELECT count(*) * 1000 FROM fact_price_view",
            ]
        )
        == 0
    )
    assert "24000" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "--name",
                "quality_wide",
                "--data-dir",
                awkward_dir,
                "--save-to",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 1
