"""Compare the fixed-effects model with OLS on the full dense design matrix."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staplestat.operators import diagnostics, effects, ranking, regression
from staplestat.operators.gaps import adjusted_gaps
from staplestat.operators.model_bootstrap import bootstrap_effects, draw_counts
from staplestat.plans import model
from staplestat.plans.inputs import load_margins, load_panel
from staplestat.session import MAX_DENSE_LEVELS
from tests import brute_force
from tests.helpers import assert_same_rows, records, settings, write_tables


def _block(states, commodities, months, days=4, seed=0):
    rng = random.Random(seed)
    return [
        (
            state,
            commodity,
            date(2021, month, day),
            11 + ord(state[0]) % 5 + rng.gauss(0, 1),
            10.0,
        )
        for state in states
        for commodity in commodities
        for month in months
        for day in range(1, rng.randint(2, days + 1))
    ]


DESIGNS = {
    "separate islands": _block("AB", "pq", [1, 2])
    + _block("CD", "rs", [3, 4], seed=1)
    + _block("E", "t", [1, 2], seed=2),
    "baseline cut off": _block("A", "p", [1]) + _block("BCD", "qr", [1, 2, 3]),
    "one commodity": _block("ABC", "p", [1, 2]),
    "tiny commodity": _block("ABC", "p", [1, 2], days=28)
    + [("A", "q", date(2021, 1, 1), 12.0, 10.0)],
    "dominant commodity": _block("ABC", "q", [1, 2], days=28)
    + [("A", "p", date(2021, 1, 1), 12.0, 10.0)],
    "many commodities": _block(
        "ABC", [f"crop {n}" for n in range(150)], [1, 2], days=2
    ),
    "outlying baseline": _block("BCD", "pq", [1, 2])
    + [("A", "p", date(2021, 1, 1), 900.0, 10.0)],
}


@pytest.fixture(scope="module", params=["sample", "awkward", *DESIGNS])
def case(request, tmp_path_factory):
    """Return a data directory, its margins and their dense OLS fit."""
    if request.param in DESIGNS:
        data_dir = write_tables(
            tmp_path_factory.mktemp("design"), price_panel=DESIGNS[request.param]
        )
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    margins = brute_force.margins(data_dir)
    return data_dir, margins, brute_force.fit_dense_ols(margins)


def _expected_coefficients(ols):
    t_critical = brute_force.f_critical(1, ols.degrees) ** 0.5
    for term in ols.terms:
        coef = ols.coefficients[term]
        std_error = ols.std_errors[term]
        yield {
            "factor": term[0],
            "level": term[1],
            "coefficient": coef,
            "std_error": std_error,
            "ci_low": coef - t_critical * std_error,
            "ci_high": coef + t_critical * std_error,
            "p_value": brute_force.f_tail((coef / std_error) ** 2, 1, ols.degrees),
        }


def _residual_ss(design, y):
    coefficients, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-10)
    return float(((y - design @ coefficients) ** 2).sum()), rank


def _expected_diagnostics(margins, ols):
    return {
        "n_obs": len(margins),
        "n_params": len(ols.terms),
        "baseline_state": min(margins.state),
        "r_squared": 1 - ols.residuals.var() / margins.margin_pct.var(ddof=0),
        "condition_number": (
            brute_force.condition_number(ols) if ols.rank == len(ols.terms) else None
        ),
    }


def test_fit_diagnostics(spark, case):
    data_dir, margins, ols = case
    assert_same_rows(
        model.fixed_effects_fit(spark, data_dir),
        [_expected_diagnostics(margins, ols)],
        1e-8,
    )


def test_coefficients_match_pseudoinverse_solution(spark, case):
    data_dir, _, ols = case
    assert_same_rows(
        model.model_coefficients(spark, data_dir),
        _expected_coefficients(ols),
        1e-7,
        1e-11,
    )


def test_state_effects_and_chart_data_match_dense_fit(spark, case):
    data_dir, _, ols = case
    state_coefs = sorted(
        (row for row in _expected_coefficients(ols) if row["factor"] == "state"),
        key=lambda row: row["coefficient"],
    )
    estimates = [
        {"state": row["level"], "coef_vs_reference": row["coefficient"]}
        for row in state_coefs
    ]
    expected = [
        {
            **effect,
            **{name: row[name] for name in ("ci_low", "ci_high", "p_value")},
            "effect_rank": len(estimates) - i,
        }
        for i, (effect, row) in enumerate(zip(estimates, state_coefs))
    ]
    assert_same_rows(model.state_effects(spark, data_dir), expected, 1e-7, 1e-11)

    ci_half_widths = [row["ci_high"] - row["coefficient"] for row in state_coefs]
    bars = [
        {
            **effect,
            "err_low": half_width,
            "err_high": half_width,
            "is_positive": effect["coef_vs_reference"] >= 0,
        }
        for effect, half_width in zip(estimates, ci_half_widths)
    ]
    assert_same_rows(
        model.ranked_effects(spark, data_dir),
        [{**bar, "position": n} for n, bar in enumerate(bars, 1)],
        1e-7,
    )
    sides = {"low": bars[:5], "high": bars[-5:]}
    extremes = [
        {**bar, "side": side, "position": n}
        for side, group in sides.items()
        for n, bar in enumerate(group, 1)
    ]
    assert_same_rows(model.job_brief_extremes(spark, data_dir), extremes, 1e-7)


def test_vif_matches_auxiliary_regressions(spark, case):
    data_dir, margins, ols = case
    # The R factor of the QR decomposition has the same Gram matrix as the design matrix, with far fewer rows.
    r_matrix = np.linalg.qr(ols.design, mode="r")
    vifs = {}
    for index, (factor, level) in enumerate(ols.terms):
        if factor == "state":
            rss, _ = _residual_ss(
                np.delete(r_matrix, index, axis=1), r_matrix[:, index]
            )
            vifs[level] = (
                len(margins) * ols.design[:, index].var() / rss if rss > 1e-9 else None
            )
    defined_vifs = [value for value in vifs.values() if value is not None]
    summary = {
        f"vif_{agg}": getattr(np, agg)(defined_vifs) if defined_vifs else None
        for agg in ("min", "max", "mean")
    }
    assert_same_rows(
        model.state_vif(spark, data_dir),
        [{"state": state, "vif": vif, **summary} for state, vif in vifs.items()],
    )


def test_factor_f_tests_match_reduced_model_refits(spark, case):
    data_dir, margins, ols = case
    full_rss = ols.residuals @ ols.residuals
    expected = []
    for factor in ("state", "commodity", "year_month"):
        reduced_rss, rank = _residual_ss(
            ols.design[:, [term[0] != factor for term in ols.terms]], margins.margin_pct
        )
        factor_dof = ols.rank - rank
        f_statistic = (
            (reduced_rss - full_rss) / factor_dof / (full_rss / ols.degrees)
            if factor_dof
            else None
        )
        expected.append(
            {
                "factor": factor,
                "df_factor": factor_dof,
                "df_residual": ols.degrees,
                "partial_r_squared": (reduced_rss - full_rss) / reduced_rss,
                "f_statistic": f_statistic,
                "p_value": (
                    brute_force.f_tail(f_statistic, factor_dof, ols.degrees)
                    if factor_dof
                    else None
                ),
            }
        )
    assert_same_rows(model.factor_f_tests(spark, data_dir), expected, 1e-7)


def test_fitted_values(spark, case):
    data_dir, margins, ols = case
    is_unusual = np.abs(ols.residuals) > 3 * np.sqrt(
        ols.residuals @ ols.residuals / ols.degrees
    )
    expected = margins[["state", "commodity", "date", "margin_pct"]].assign(
        fitted=margins.margin_pct - ols.residuals, is_unusual=is_unusual
    )
    assert_same_rows(
        model.margin_residuals(spark, data_dir),
        expected.to_dict("records"),
        absolute=1e-10,
    )


def test_state_effects_by_commodity_match_separate_fits(spark, case):
    data_dir, margins, _ = case
    expected = []
    for commodity, group in margins.groupby("commodity"):
        ols = brute_force.fit_dense_ols(group)
        if ols.rank == len(ols.terms) and ols.degrees:
            is_constant = group.margin_pct.nunique() == 1
            expected += [
                {
                    "commodity": commodity,
                    "state": row["level"],
                    "baseline_state": min(group.state),
                    "n": sum(group.state == row["level"]),
                    "coef_vs_reference": row["coefficient"],
                    "std_error": row["std_error"],
                    "p_value": None if is_constant else row["p_value"],
                }
                for row in _expected_coefficients(ols)
                if row["factor"] == "state"
            ]
    assert_same_rows(
        model.state_effects_by_commodity(spark, data_dir), expected, 1e-7, 1e-11
    )


def test_effects_without_outliers(spark, case):
    data_dir, margins, _ = case
    trimmed = margins[~margins.has_outlier]
    baseline = min(trimmed.state)
    main_coefs, trimmed_coefs = (
        brute_force.fit_dense_ols(df, baseline).determined for df in (margins, trimmed)
    )
    expected = [
        {
            "state": state,
            "coef_main": main_coefs.get(("state", state)),
            "coef_without_outliers": trimmed_coefs.get(("state", state)),
            "n_dropped": group.has_outlier.sum(),
        }
        for state, group in margins.groupby("state")
        if state != baseline
    ]
    assert_same_rows(
        model.state_effects_without_outliers(spark, data_dir), expected, absolute=1e-11
    )


def test_saturated_fit_has_coefficients_but_no_inference(spark, tmp_path):
    day = date(2021, 1, 1)
    data_dir = write_tables(
        tmp_path, price_panel=[("A", "p", day, 11.0, 10.0), ("B", "p", day, 14.0, 10.0)]
    )
    null_stats = dict.fromkeys(["ci_low", "ci_high", "p_value"])
    assert_same_rows(
        model.state_effects(spark, data_dir),
        [{"state": "B", "coef_vs_reference": 0.3, **null_stats, "effect_rank": 1}],
    )
    assert [
        row.is_unusual for row in model.margin_residuals(spark, data_dir).collect()
    ] == [False, False]
    assert [row.p_value for row in model.factor_f_tests(spark, data_dir).collect()] == [
        None
    ] * 3
    assert model.ranked_effects(spark, data_dir).first().err_low is None
    assert model.state_effects_by_commodity(spark, data_dir).isEmpty()


def test_constant_margins_give_zero_effects_and_null_r_squared(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        price_panel=[(*row[:3], 11.3, 10.1) for row in _block("ABC", "pq", [1, 2])],
    )
    assert model.fixed_effects_fit(spark, data_dir).first().r_squared is None
    assert [
        row.partial_r_squared for row in model.factor_f_tests(spark, data_dir).collect()
    ] == [None] * 3
    assert [row[:2] for row in model.state_effects(spark, data_dir).collect()] == [
        ("B", 0),
        ("C", 0),
    ]
    assert model.margin_residuals(spark, data_dir).filter("is_unusual").isEmpty()


def test_panel_without_margins_gives_empty_results(spark, empty_dir):
    assert tuple(model.fixed_effects_fit(spark, empty_dir).first()) == (
        0,
        1,
        None,
        None,
        None,
    )
    assert [
        row.df_factor for row in model.factor_f_tests(spark, empty_dir).collect()
    ] == [0, 0, 0]
    for query in (
        model.state_effects,
        model.adjusted_state_gaps,
        model.state_vif,
        model.state_effects_by_commodity,
        model.state_effects_without_outliers,
        model.margin_residuals,
        model.bootstrap_state_effects,
        model.ranked_effects,
        model.job_brief_extremes,
    ):
        assert query(spark, empty_dir).collect() == []


def test_balanced_design_vif_matches_closed_form(spark):
    id_col = F.col("id")
    plots_df = spark.range(60).select(
        (id_col % 3).alias("seed"),
        (id_col % 4).alias("field"),
        (id_col % 3 * 2.0 + F.sin(id_col)).alias("crop"),
    )
    fit = regression.fit_fixed_effects(
        plots_df, ["seed"], absorbed="field", value="crop"
    )
    assert [
        row.vif for row in diagnostics.variance_inflation(fit, "seed").collect()
    ] == pytest.approx([4 / 3] * 2)
    assert [row.seed for row in effects.factor_effects(fit, "seed").collect()] == [
        "2",
        "1",
    ]


def _assert_matches_dense_fit(spark, data_dir):
    """Check one sparse fit's coefficients, intervals, VIFs and diagnostics against dense OLS, and return the fit."""
    margins = brute_force.margins(data_dir)
    ols = brute_force.fit_dense_ols(margins)
    fit = effects.fit_margin_model(load_panel(spark, data_dir))
    assert fit.is_sparse and fit.rank == ols.rank
    assert_same_rows(
        effects.coefficient_table(fit), _expected_coefficients(ols), 1e-6, 1e-9
    )
    assert_same_rows(
        diagnostics.fit_summary(fit), [_expected_diagnostics(margins, ols)], 1e-7
    )
    variance = ols.residuals @ ols.residuals / ols.degrees
    counts = margins.state.value_counts()
    for state, vif, *_ in diagnostics.variance_inflation(fit).collect():
        expected = (
            ols.std_errors["state", state] ** 2
            / variance
            * counts[state]
            * (1 - counts[state] / len(margins))
        )
        assert vif == (
            pytest.approx(expected) if ("state", state) in ols.determined else None
        )
    return fit


@pytest.mark.parametrize("design", ["separate islands", "many months"])
def test_sparse_solver_matches_dense_solver(spark, tmp_path, design):
    panel = DESIGNS.get(design) or [
        (state, commodity, day.replace(year=year), *prices)
        for year in range(2016, 2020)
        for state, commodity, day, *prices in _block(
            "ABC", "pq", range(1, 13), seed=year
        )
    ]
    data_dir = write_tables(tmp_path, price_panel=panel)
    dense_fit = effects.fit_margin_model(load_panel(spark, data_dir))
    expected = [
        records(report(dense_fit))
        for report in (diagnostics.factor_f_tests, adjusted_gaps)
    ]
    with settings(spark, {MAX_DENSE_LEVELS: dense_fit.design.width - 1}):
        sparse_fit = _assert_matches_dense_fit(spark, data_dir)
        for report, expected_rows in zip(
            (diagnostics.factor_f_tests, adjusted_gaps), expected
        ):
            assert_same_rows(report(sparse_fit), expected_rows, 1e-7)


@pytest.mark.parametrize("crowded", ["months and commodities", "states"])
def test_fits_high_cardinality_factors(spark, tmp_path, crowded):
    rng = random.Random(5)
    if crowded == "states":
        panel = _block("ABC", "pqr", [1, 2, 3])
        keys = [
            (f"Misspelt {n}", rng.choice("pqr"), date(2021, 1 + n % 3, 1))
            for n in range(2000)
        ]
    else:
        panel = []
        months = [date(1800 + n // 12, n % 12 + 1, 1) for n in range(2101)]
        keys = [
            (state, f"crop {n}", day)
            for n in range(2100)
            for state in "AB"
            for day in months[n : n + 2]
        ]
    panel += [(*key, 12 + rng.gauss(0, 1), 10.0) for key in keys]
    _assert_matches_dense_fit(spark, write_tables(tmp_path, price_panel=panel))


def test_adjusted_gaps_match_refits_with_different_baselines(spark, case):
    data_dir, margins, _ = case
    gaps = records(model.adjusted_state_gaps(spark, data_dir))
    states = sorted(set(margins.state))
    assert sorted((row["state_a"], row["state_b"]) for row in gaps) == list(
        combinations(states, 2)
    )
    for baseline in states[-3:]:
        ols = brute_force.fit_dense_ols(margins, baseline)
        estimates = {
            row["level"]: row
            for row in _expected_coefficients(ols)
            if (row["factor"], row["level"]) in ols.determined
        }
        for row in (row for row in gaps if row["state_b"] == baseline):
            expected = [
                estimates.get(row["state_a"], {}).get(name)
                for name in ("coefficient", "ci_low", "ci_high", "p_value")
            ]
            assert [
                row[name] for name in ("gap", "ci_low", "ci_high", "p_value")
            ] == pytest.approx(expected)
    tested = sorted(
        (row for row in gaps if row["gap"] is not None), key=lambda row: -row["p_value"]
    )
    adjusted = np.minimum.accumulate(
        [
            row["p_value"] * len(tested) / (len(tested) - n)
            for n, row in enumerate(tested)
        ]
    )
    assert [row["p_value_bh"] for row in tested] == pytest.approx(adjusted)
    assert [row for row in gaps if row["is_widest"]] == [
        max(tested, key=lambda row: abs(row["gap"]))
    ]


def test_resamples_preserve_row_count():
    counts = np.hstack(
        [draw_counts(chunk, 10_000, 200, seed=1) for chunk in range(3)]
    ).T
    assert counts.shape == (10_000, 200)
    assert set(counts.sum(axis=0)) == {10_000}
    assert (counts == 0).mean() == pytest.approx(np.exp(-1), abs=0.002)
    assert counts[:4096].sum(axis=0).var() == pytest.approx(
        10_000 * 0.4096 * 0.5904, rel=0.3
    )


def _assert_bootstrap_matches_refits(spark, data_dir, max_levels):
    margins = brute_force.margins(data_dir).sort_values(
        ["commodity", "state", "year_month", "margin_pct"]
    )
    refits = []
    for counts in draw_counts(0, len(margins), 30, seed=7):
        resample = margins.loc[margins.index.repeat(counts.astype(int))]
        refits.append(
            brute_force.fit_dense_ols(
                resample, baseline_state=min(margins.state)
            ).determined
        )

    observations_df = regression.with_month(load_margins(spark, data_dir)).repartition(
        3
    )
    fit = regression.fit_fixed_effects(observations_df)
    with settings(spark, {MAX_DENSE_LEVELS: max_levels}):
        actual = bootstrap_effects(observations_df, fit, resamples=30, seed=7).collect()
    assert len(actual) == margins.state.nunique() - 1
    for row in actual:
        estimates = [
            refit["state", row.state]
            for refit in refits
            if ("state", row.state) in refit
        ]
        assert [row.ci_low, row.ci_high] == pytest.approx(
            np.percentile(estimates, [2.5, 97.5]), abs=1e-9
        )


@pytest.mark.parametrize("max_levels", [2000, 40], ids=["one by one", "together"])
def test_bootstrap_matches_refitting_each_resample(
    spark, awkward_dir, either_plan, max_levels
):
    _assert_bootstrap_matches_refits(spark, awkward_dir, max_levels)


def test_bootstrap_handles_commodities_within_and_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "_MIN_ROWS_PER_RANGE", 300)
    _assert_bootstrap_matches_refits(
        spark, write_tables(tmp_path, price_panel=DESIGNS["many commodities"]), 2000
    )


def test_bootstrap_intervals_agree_with_robust_standard_errors(spark, sample_dir):
    margins = brute_force.margins(sample_dir)
    ols = brute_force.fit_dense_ols(margins)
    large_states = [
        row
        for row in records(model.bootstrap_state_effects(spark, sample_dir))
        if row["n"] >= 1000
    ]
    assert large_states
    for row in large_states:
        term = ("state", row["state"])
        assert row["n"] == sum(margins.state == row["state"])
        assert (
            row["ci_low"]
            < row["coef_vs_reference"]
            == pytest.approx(ols.coefficients[term])
        )
        assert row["ci_high"] > row["coef_vs_reference"]
        assert row["ci_high"] - row["ci_low"] == pytest.approx(
            3.92 * ols.robust_errors[term], rel=0.2
        )
