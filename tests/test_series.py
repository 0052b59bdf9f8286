"""Tests for the panel bucketed by series, and for wholesale price pass-through against a NumPy reference."""

from datetime import date

import numpy as np
import pytest

from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.series import run_series
from staplestat.operators.series import price_changes, reporting_gaps
from staplestat.plans import cleaning_sql, dynamics, dynamics_sql
from staplestat.sources import tables
from staplestat.sources.bucketed import read_bucketed
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql, write_tables


def test_window_functions_on_bucketed_panel_avoid_shuffle(
    spark, awkward_dir, empty_dir, tmp_path, capsys
):
    layout = OutputLayout(tmp_path / "out é")
    tables_before = spark.catalog.listTables()
    for data_dir in (empty_dir, awkward_dir, awkward_dir):
        changes_df = run_series(
            spark, tables.location(data_dir, "price_panel"), str(tmp_path / "out é")
        )
        assert_same_rows(changes_df, run_sql(data_dir, dynamics_sql.PCT_CHANGE))
    assert_same_rows(
        spark.read.parquet(layout.reporting_gaps),
        run_sql(awkward_dir, cleaning_sql.REPORTING_GAPS),
    )

    bucketed_df = read_bucketed(spark.newSession(), layout.panel_by_series)
    for report in (price_changes, reporting_gaps):
        report(bucketed_df).explain()
    plans = capsys.readouterr().out
    assert plans.count("Window") == 2 and "Exchange" not in plans
    assert_same_rows(price_changes(bucketed_df), changes_df)
    assert spark.catalog.listTables() == tables_before


def _expected_pass_through(series):
    medians = (
        series.groupby("year_month")[["retail_price", "wholesale_price"]]
        .median()
        .to_numpy()
    )
    retail_change, wholesale_change = (medians[1:] / medians[:-1] - 1).T
    direction_masks = np.column_stack(
        [wholesale_change > 1e-9, wholesale_change < -1e-9]
    )
    if not direction_masks.any(axis=0).all():
        return None
    has_changed = direction_masks.any(axis=1)
    design = (direction_masks * wholesale_change[:, None])[has_changed]
    residual_dof = has_changed.sum() - 2
    slopes = np.linalg.lstsq(design, retail_change[has_changed])[0]
    rss = np.sum((retail_change[has_changed] - design @ slopes) ** 2)
    p_value = None
    if residual_dof and rss >= 1e-12:
        variance = rss / residual_dof * np.trace(np.linalg.inv(design.T @ design))
        p_value = brute_force.f_tail(
            (slopes[0] - slopes[1]) ** 2 / variance, 1, residual_dof
        )
    columns = "n_rises", "n_falls", "pass_through_up", "pass_through_down", "p_value"
    return dict(zip(columns, (*direction_masks.sum(axis=0).tolist(), *slopes, p_value)))


def test_pass_through_matches_per_series_regression(spark, data_dir):
    panel = brute_force.panel(data_dir).query(
        "retail_price > 0 and wholesale_price > 0"
    )
    fits = {
        key: _expected_pass_through(series)
        for key, series in panel.groupby(["state", "commodity"])
    }
    expected = brute_force.benjamini_hochberg(
        [
            {"state": state, "commodity": commodity, **fit}
            for (state, commodity), fit in fits.items()
            if fit
        ]
    )
    for row in expected:
        del row["significant_bh"]
    assert_same_rows(dynamics.price_pass_through(spark, data_dir), expected, 1e-6, 1e-9)


def test_p_values_are_null_for_exact_fit_or_zero_degrees_of_freedom(spark, tmp_path):
    prices = {
        "exact": [(10, 4), (20, 8), (17.5, 4), (17.5, 4), (35, 8)],
        "lone": [(10, 4), (None, 9), (15, 8), (7, 0), (15, 6)],
        "only rises": [(10, 4), (11, 5), (12, 6)],
    }
    panel = [
        ("A", name, date(2020 + n, 1, 1), *pair)
        for name, pairs in prices.items()
        for n, pair in enumerate(pairs)
    ]
    actual = dynamics.price_pass_through(
        spark, write_tables(tmp_path, price_panel=panel)
    ).collect()
    assert {row.commodity: row[2:] for row in actual} == {
        "exact": pytest.approx((2, 1, 1.0, 0.25, None, None)),
        "lone": pytest.approx((1, 1, 0.5, 0.0, None, None)),
    }
