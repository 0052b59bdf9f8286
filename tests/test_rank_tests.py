"""Check rank tests and power analysis against brute-force implementations and published values."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staplestat.functions import f_distribution
from staplestat.functions.tails import f_tail
from staplestat.jobs.analysis import export_posthoc, read_posthoc
from staplestat.operators import pairwise, power, rank_tests
from staplestat.plans import inference
from staplestat.sources import files
from staplestat.sources.tables import from_rows
from tests import brute_force
from tests.helpers import assert_same_rows, records


def test_kruskal_wallis(spark, data_dir):
    tests = brute_force.sort_by_effect_size(
        brute_force.tests_by_commodity(brute_force.margins(data_dir))
    )
    actual = records(inference.kruskal_wallis(spark, data_dir))
    assert [row["effect_rank"] for row in actual] == list(range(1, len(tests) + 1))
    assert_same_rows(
        actual,
        [{**test, "effect_rank": rank} for rank, test in enumerate(tests, 1)],
        1e-7,
        1e-100,
    )

    top_significant = [test for test in tests if test["significant_bh"]][:3]
    expected = [
        {**test, "top_rank": rank} for rank, test in enumerate(top_significant, 1)
    ]
    assert_same_rows(inference.top_significant(spark, data_dir), expected, 1e-7)


def test_kruskal_wallis_by_year(spark, data_dir):
    margins_by_year = brute_force.margins(data_dir).groupby("year")
    expected = [
        {"year": year, **test}
        for year, pdf in margins_by_year
        for test in brute_force.tests_by_commodity(pdf)
    ]
    assert_same_rows(inference.kruskal_wallis_by_year(spark, data_dir), expected, 1e-7)


def test_pairwise_mann_whitney(spark, data_dir):
    expected = brute_force.pairwise_tests(brute_force.margins(data_dir))
    assert_same_rows(
        inference.pairwise_mann_whitney(spark, data_dir), expected, absolute=1e-100
    )


def test_posthoc_covers_top_commodities(spark, data_dir):
    pdf = brute_force.margins(data_dir)
    tests = brute_force.sort_by_effect_size(brute_force.tests_by_commodity(pdf))
    top_commodities = [test["commodity"] for test in tests if test["significant_bh"]][
        :3
    ]
    labels = {
        name: {
            "top_rank": rank,
            "slug": name.lower().translate(str.maketrans(" /", "_-")),
        }
        for rank, name in enumerate(top_commodities, 1)
    }
    expected = [
        {**test, **labels[test["commodity"]]}
        for test in brute_force.pairwise_tests(pdf[pdf.commodity.isin(top_commodities)])
    ]
    assert_same_rows(inference.posthoc_top_commodities(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("has_utf8", "folder"),
    [(True, "slug=maté-leaf_mix"), (False, "slug=mat%25C3%25A9-leaf_mix")],
)
def test_posthoc_export_is_sorted_and_handles_slug_collisions(
    spark, tmp_path, monkeypatch, has_utf8, folder
):
    monkeypatch.setattr(files, "allows_any_name", lambda spark: has_utf8)
    commodities = ["Maté/Leaf Mix", "maté-leaf mix", "007"]
    rows = [
        (name, f"S{state}", (-2.0) ** state + day / 10)
        for name in commodities
        for state in range(5)
        for day in range(4)
    ]
    tests_df = from_rows(
        spark,
        [(name, 0.5 - rank / 10, True) for rank, name in enumerate(commodities)],
        "commodity string, epsilon_squared double, significant_bh boolean",
    )
    margins_df = from_rows(
        spark, rows, "commodity string, state string, margin_pct double"
    )
    assert export_posthoc(margins_df, tests_df, str(tmp_path)) == commodities

    csv_paths = sorted(Path(tmp_path).glob("*/*/*.csv"))
    assert [path.parent.name for path in csv_paths] == [folder, folder, "slug=007"]
    for path in csv_paths:
        abs_diffs = [
            abs(float(row["median_diff"]))
            for row in csv.DictReader(path.open(encoding="utf-8"))
        ]
        assert len(abs_diffs) == 10 and abs_diffs == sorted(abs_diffs, reverse=True)
    exported_rows = read_posthoc(spark, str(tmp_path)).collect()
    assert {row.slug for row in exported_rows} == {"maté-leaf_mix", "007"}
    # Exact p-value: two samples of size four are fully separated in 2 of the 70 possible rank assignments.
    assert [row.p_value for row in exported_rows] == pytest.approx([2 / 70] * 30)


def test_hotspots(spark, data_dir):
    tests = []
    for commodity, pdf in brute_force.margins(data_dir).groupby("commodity"):
        for state, state_margins in brute_force.samples_by_group(pdf, "state").items():
            other_margins = pdf.margin_pct[pdf.state != state].to_numpy()
            if len(other_margins):
                u, p = brute_force.mann_whitney(
                    state_margins, other_margins, allow_exact=False
                )
                keys = {"commodity": commodity, "state": state}
                tests.append(
                    {
                        **keys,
                        "n": len(state_margins),
                        "prob_higher": u / len(state_margins) / len(other_margins),
                        "p_value": p,
                    }
                )
    expected = brute_force.benjamini_hochberg(tests)
    for test in expected:
        test["is_hotspot"] = test.pop("significant_bh") and test["prob_higher"] > 0.5
    assert_same_rows(
        inference.margin_hotspots(spark, data_dir), expected, absolute=1e-100
    )


def test_rank_tests_accept_any_columns_and_are_invariant_to_increasing_transforms(
    spark, either_plan
):
    scores_df = spark.range(90).select(
        (F.col("id") % 3).alias("arm"),
        (F.col("id") % 7 + F.col("id") % 3 * 1.0).alias("score"),
    )
    exp_scores_df = scores_df.withColumn("score", F.exp("score")).repartition(5)
    for rank_test in (rank_tests.kruskal_wallis, pairwise.pairwise_mann_whitney):
        baseline_df, transformed_df = (
            rank_test(df, [], "arm", "score").drop("median_diff")
            for df in (scores_df, exp_scores_df)
        )
        assert_same_rows(baseline_df, transformed_df)
        assert not baseline_df.isEmpty()


def test_achieved_power(spark, data_dir):
    expected = []
    for test in brute_force.tests_by_commodity(brute_force.margins(data_dir)):
        if test["epsilon_squared"] is not None:
            effect_size = max(test["epsilon_squared"], 1e-6)
            f = math.sqrt(effect_size / (1 - effect_size))
            design = {
                name: test[name]
                for name in ("commodity", "n", "k_states", "epsilon_squared")
            }
            expected.append(
                {
                    **design,
                    "cohens_f": f,
                    "achieved_power": brute_force.anova_power(
                        test["n"], test["k_states"], f
                    ),
                }
            )
    assert_same_rows(inference.achieved_power(spark, data_dir), expected, 1e-7)


def test_min_detectable_effect_achieves_target_power(spark, data_dir):
    designs = (
        brute_force.margins(data_dir)
        .groupby("commodity")
        .state.agg(["size", "nunique"])
    )
    actual = inference.min_detectable_effect(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (name, n, k) for name, n, k in designs.itertuples() if n > k >= 2
    }
    for row in actual:
        assert brute_force.anova_power(
            row.n, row.k_states, row.mde_cohens_f
        ) == pytest.approx(0.8, abs=1e-8)
        assert row.mde_eta_squared == pytest.approx(
            row.mde_cohens_f**2 / (1 + row.mde_cohens_f**2)
        )


def test_power_matches_known_values_and_is_null_when_undefined(spark):
    rows = [
        (159, 3, 1 / 17),
        (30, 3, 0.001),
        (10_000, 3, 0.5),
        (10**12, 35, 0.3),
        (50, 3, -0.2),
        (9, 3, 1.0),
        (9, 1, None),
    ]
    tests_df = from_rows(
        spark, rows, "n bigint, k_states bigint, epsilon_squared double"
    )
    result = power.with_min_detectable_effect(
        power.with_achieved_power(tests_df)
    ).collect()
    assert [row.achieved_power for row in result] == pytest.approx(
        [0.8049, 0.052024, 1, 1, 0.05, None, None], abs=5e-5
    )
    assert result[2].cohens_f == 1
    assert (
        result[1].mde_cohens_f
        > result[0].mde_cohens_f
        > result[2].mde_cohens_f
        > result[3].mde_cohens_f
    )
    assert result[-1].mde_cohens_f is None


@pytest.mark.parametrize(("n", "k"), [(3, 2), (38, 37), (12, 4), (60_000, 35)])
def test_critical_values_and_power_match_numerical_integration(n, k):
    assert f_distribution.f_critical(k - 1, n - k, 0.05) == pytest.approx(
        brute_force.f_critical(k - 1, n - k), rel=1e-8
    )
    f = math.sqrt(f_distribution.required_noncentrality(k - 1, n - k, 0.05, 0.8) / n)
    assert brute_force.anova_power(n, k, f) == pytest.approx(0.8, abs=1e-8)


def test_t_quantiles_match_published_values_and_converge_to_normal():
    quantiles = [f_distribution.t_critical(dof, 0.05) for dof in (1, 10, 10**9, 10**13)]
    assert quantiles == pytest.approx(
        [12.706204736, 2.228138852, 1.959963987, 1.959963985], rel=1e-8
    )


def test_f_tail_is_accurate_for_large_degrees_of_freedom(spark):
    """With two numerator degrees of freedom, the tail probability has a closed form for any sample size."""
    cases = [
        (statistic, dof) for statistic in (0.5, 3.0, 30.0, 200.0) for dof in (2e9, 1e13)
    ]
    p_values = (
        spark.range(1)
        .select(*[f_tail(F.lit(f), F.lit(2), F.lit(dof)) for f, dof in cases])
        .first()
    )
    for p_value, (statistic, dof) in zip(p_values, cases):
        expected = math.exp(-dof / 2 * math.log1p(2 * statistic / dof))
        assert p_value == pytest.approx(
            expected, rel=1e-5 if statistic < 100 else 1e-4, abs=0
        )
