"""Tests for the normality and equal-variance checks."""

import numpy as np
import pandas as pd
import pytest

from staplestat.operators.normality import normality_by_group, normality_of_sample
from staplestat.operators.variance_tests import levene_test
from staplestat.plans import dynamics, inference
from staplestat.plans.inputs import load_margins
from staplestat.sources.tables import from_rows
from tests import brute_force
from tests.helpers import assert_same_rows, read_table, records


def _run_shapiro(spark, samples):
    samples_pdf = pd.DataFrame(
        [(name, float(value)) for name, values in samples.items() for value in values],
        columns=["name", "x"],
    )
    return {
        row.name: row
        for row in normality_by_group(
            spark.createDataFrame(samples_pdf), ["name"], "x"
        ).collect()
    }


def test_shapiro_wilk_reproduces_published_results(spark):
    # The weights of eleven men from Shapiro and Wilk's paper, and the mileages of the 1974 Motor Trend cars.
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    mileages = """21.0 21.0 22.8 21.4 18.7 18.1 14.3 24.4 22.8 19.2 17.8 16.4 17.3 15.2 10.4 10.4
                  14.7 32.4 30.4 33.9 21.5 15.5 15.2 13.3 19.2 27.3 26.0 30.4 15.8 19.7 15.0 21.4""".split()
    results = _run_shapiro(
        spark,
        {
            "men": weights,
            "cars": mileages,
            "three": [1, 2, 4],
            "five": range(5),
            "even": [1, 2, 3],
        },
    )
    published = {
        "men": (0.78881, 0.006704),
        "cars": (0.94756, 0.1229),
        "three": (0.96429, 0.6369),
        "five": (0.98676, 0.9672),
    }
    for name, (statistic, p_value) in {**published, "even": (1, 1)}.items():
        assert results[name].shapiro_stat == pytest.approx(statistic, abs=1e-5)
        assert results[name].shapiro_p == pytest.approx(p_value, rel=5e-4)
        assert results[name].is_normal == (p_value > 0.05)


def test_shapiro_wilk_controls_type_i_error_and_skips_unsupported_samples(spark):
    rng = np.random.default_rng(0)
    normal = {
        f"normal {n} {draw}": rng.normal(size=n)
        for n in (4, 6, 11, 12, 80)
        for draw in range(400)
    }
    unsupported = {"two": [1, 2], "equal": [0.1] * 9, "too many": rng.normal(size=5001)}
    results = _run_shapiro(
        spark, {**normal, **unsupported, "skewed": rng.exponential(size=5000)}
    )
    assert np.mean([not results[name].is_normal for name in normal]) == pytest.approx(
        0.05, abs=0.015
    )
    assert results["skewed"].shapiro_p == 0
    assert [results[name][1:] for name in unsupported] == [
        (n, None, None, None) for n in (2, 9, 5001)
    ]


def test_normality_by_cell_uses_all_margins(spark, data_dir):
    cells = brute_force.samples_by_group(
        brute_force.margins(data_dir), ["state", "commodity"]
    )
    actual = {
        row[:2]: (row.n, row.shapiro_stat is not None)
        for row in inference.normality_by_cell(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(values), len(values) >= 3 and np.ptp(values) > 0)
        for key, values in cells.items()
    }


def test_normality_sample_is_representative_and_deterministic(spark, data_dir):
    margins = np.sort(brute_force.margins(data_dir).margin_pct)
    (result,) = records(inference.normality_test(spark, data_dir))
    sample = result["sample_values"]
    assert (result["n_margins"], result["shapiro_n"], len(sample)) == (
        len(margins),
        *[min(5000, len(margins))] * 2,
    )
    assert records(
        normality_of_sample(load_margins(spark, data_dir).repartition(7))
    ) == [result]
    if sample:
        ecdf_diffs = np.searchsorted(sample, margins, "right") / len(
            sample
        ) - np.searchsorted(margins, margins, "right") / len(margins)
        assert np.abs(ecdf_diffs).max() < 0.03
        assert (
            result["shapiro_stat"]
            == _run_shapiro(spark, {"sample": sample})["sample"].shapiro_stat
        )
    assert result["is_normal"] is (False if sample else None)


def test_levene_across_states_and_commodities(spark, data_dir):
    margins = brute_force.margins(data_dir)
    expected = []
    for group_col in ("state", "commodity"):
        result = brute_force.levene(
            brute_force.samples_by_group(margins, group_col).values()
        )
        equal_variance = (
            None if result["levene_p"] is None else result["levene_p"] > 0.05
        )
        expected.append(
            {
                "group_col": group_col,
                "n": len(margins),
                "k_groups": margins[group_col].nunique(),
                **result,
                "equal_variance": equal_variance,
            }
        )
    assert_same_rows(inference.levene_test(spark, data_dir), expected, 1e-7, 1e-100)


def test_levene_is_undefined_for_single_group_or_constant_deviations(spark):
    rows = [("one group", "A", x) for x in (0.1, 0.2, 0.7)] + [
        ("pairs", "AABB"[i], x) for i, x in enumerate((0.1, 0.7, 0.3, 1.9))
    ]
    results_df = levene_test(
        from_rows(spark, rows, "family string, state string, margin_pct double"),
        by=["family"],
    )
    assert [
        (row.levene_stat, row.levene_p, row.equal_variance)
        for row in results_df.collect()
    ] == [(None, None, None)] * 2


def test_cohort_volatility(spark, data_dir):
    changes = brute_force.price_changes(data_dir)
    intervened, other = (
        changes.change[mask].to_numpy()
        for mask in (changes.commodity == "Onion", changes.commodity != "Onion")
    )
    variances = [
        sample.var(ddof=1) if len(sample) > 1 else None
        for sample in (intervened, other)
    ]
    result = brute_force.levene([intervened, other])
    expected = {
        "n_intervened": len(intervened),
        "n_other": len(other),
        "intervened_variance": variances[0],
        "other_variance": variances[1],
        "variance_ratio": variances[1] and variances[0] / variances[1],
        **result,
        "different_variance": (
            None if result["levene_p"] is None else result["levene_p"] < 0.05
        ),
    }
    assert_same_rows(dynamics.cohort_volatility(spark, data_dir), [expected], 1e-7)


def test_intervention_volatility(spark, data_dir):
    interventions = read_table(data_dir, "interventions").to_pylist()
    expected = []
    for commodity, changes in brute_force.price_changes(data_dir).groupby("commodity"):
        periods = [
            row
            for row in interventions
            if row["commodity"] == commodity and row["start_date"]
        ]
        in_intervention = np.array(
            [
                any(p["start_date"] <= day <= (p["end_date"] or day) for p in periods)
                for day in changes.date
            ]
        )
        samples = {
            "inside": changes.change[in_intervention].to_numpy(),
            "outside": changes.change[~in_intervention].to_numpy(),
        }
        if min(map(len, samples.values())) >= 2:
            expected.append(
                {
                    "commodity": commodity,
                    **{f"n_{name}": len(sample) for name, sample in samples.items()},
                    **{
                        f"variance_{name}": sample.var(ddof=1)
                        for name, sample in samples.items()
                    },
                    **brute_force.levene(samples.values()),
                }
            )
    assert_same_rows(dynamics.intervention_volatility(spark, data_dir), expected, 1e-7)
