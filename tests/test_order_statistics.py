"""Tests for quantiles, ranks, sampling and the median bootstrap on regular and heavily skewed input."""

import math
import weakref
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staplestat.operators import bootstrap
from staplestat.operators.bootstrap import bootstrap_median
from staplestat.operators.panel import price_pairs
from staplestat.operators.quantiles import exact_quantiles
from staplestat.operators.ranking import (
    with_false_discovery_control,
    with_midranks,
    with_row_number,
)
from staplestat.operators.sampling import seeded_sample
from staplestat.operators.slicing import SLICE, slice_large_groups
from staplestat.plans import cleaning, description, inference
from staplestat.plans.inputs import load_margins, load_panel
from staplestat.session import MAX_GROUP_ROWS
from staplestat.sources.tables import PANEL_KEY, SERIES_KEY, from_rows
from tests import brute_force
from tests.helpers import assert_same_rows, records, settings


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: one hot key whose values are one-third zeros, plus small, constant, all-NaN and null-key groups."""
    rng = np.random.default_rng(5)
    groups = {
        "hot": np.concatenate(
            [
                rng.lognormal(0, 3, 40_000) - 1,
                np.zeros(15_000),
                -np.zeros(5_000),
                [np.nan] * 9,
            ]
        ),
        "coarse": rng.integers(0, 4, 500).astype(float),
        "constant": np.full(300, 0.1),
        "elsewhere": rng.normal(1e9, 1, 301),
        "missing": np.full(50, np.nan),
        "single": np.array([3.0]),
        None: rng.normal(size=100),
    }
    pdf = pd.DataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        columns=["name", "x"],
    )
    return pdf.sample(frac=1, random_state=0).reset_index(names="id")


def _to_spark_df(spark, pdf):
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(pdf[name].to_numpy(), from_pandas=False) for name in pdf}
        )
    )


def _to_records_with_nulls(pdf):
    return pdf.astype(object).where(pdf.notna(), None).to_dict("records")


def test_exact_quantiles(spark, skewed, either_plan):
    quantiles = {"least": 0, "low": 0.013, "median": 0.5, "high": 0.95, "greatest": 1}
    groups = skewed.groupby("name", dropna=False).x
    expected = pd.DataFrame(
        {
            "n": groups.count(),
            "rows": groups.size(),
            **{name: groups.quantile(q) for name, q in quantiles.items()},
        }
    )
    actual = exact_quantiles(
        _to_spark_df(spark, skewed),
        ["name"],
        "x",
        quantiles,
        [F.count("*").alias("rows")],
    )
    assert_same_rows(actual, _to_records_with_nulls(expected.reset_index()), rel=1e-13)


def test_midranks(spark, skewed, either_plan):
    pdf = skewed.dropna(subset="x")
    groups = pdf.groupby("name", dropna=False).x
    tie_size = (groups.rank("max") - groups.rank("min") + 1).astype(int)
    expected = pdf.assign(
        midrank=groups.rank(), tie_size=tie_size, group_size=groups.transform("size")
    )
    assert_same_rows(
        with_midranks(_to_spark_df(spark, skewed), ["name"], "x"),
        _to_records_with_nulls(expected),
        rel=0,
    )


def test_slices_with_multiple_distinct_values_have_bounded_size(spark, skewed):
    pdf = skewed.dropna(subset="x")
    with settings(spark, {MAX_GROUP_ROWS: 10_000}):
        sliced_df = slice_large_groups(_to_spark_df(spark, pdf), ["name"], "x")
    assert sliced_df.where(
        F.isnotnull(SLICE) != F.col("name").eqNullSafe("hot")
    ).isEmpty()
    multi_value_slices_df = (
        sliced_df.groupBy(SLICE)
        .agg(F.count("*").alias("n"), F.count_distinct("x").alias("values"))
        .where("values > 1")
    )
    assert multi_value_slices_df.agg(F.max("n")).first()[0] < len(pdf) / 8


def test_false_discovery_control_with_ties_and_null_p_values(spark, either_plan):
    rng = np.random.default_rng(6)
    families = {
        "large": [*rng.beta(0.3, 1, 900).round(3).tolist(), *[0.0] * 300, None, 1.0],
        "small": [0.01, 0.04, 0.04, None],
        "untested": [None],
    }
    tests = {
        name: [{"family": name, "id": i, "p_value": p} for i, p in enumerate(p_values)]
        for name, p_values in families.items()
    }
    tests_df = from_rows(
        spark,
        [test.values() for family in tests.values() for test in family],
        "family string, id int, p_value double",
    )
    expected = [
        test
        for family in tests.values()
        for test in brute_force.benjamini_hochberg(family)
    ]
    assert_same_rows(with_false_discovery_control(tests_df, ["family"]), expected)


def test_row_numbers_follow_sort_order_across_partitions(spark, either_plan):
    df = spark.range(0, 500_000, numPartitions=6).select(
        F.pmod(F.col("id") * 7919, F.lit(500_000)).alias("x")
    )
    numbered_df = with_row_number(df, [F.desc("x")], "number")
    assert numbered_df.where("x + number = 500000").count() == 500_000


def _is_close_in_rank(estimate, values, q):
    sorted_values, n = np.sort(values), len(values)
    low, high = np.clip(
        [math.floor((q - 0.001) * n), math.ceil((q + 0.001) * n) + 1], 1, n
    )
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_approximate_margin_quantiles(spark, data_dir):
    margins_pdf = brute_force.margins(data_dir)
    groups = {
        ("all", ""): margins_pdf.margin_pct,
        **{
            ("state", name): x
            for name, x in brute_force.samples_by_group(margins_pdf, "state").items()
        },
    }
    actual = {
        row[:2]: row
        for row in description.approx_margin_quantiles(spark, data_dir).collect()
    }
    assert {key: row.n for key, row in actual.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for (key, row), percentile in product(actual.items(), (25, 50, 75, 95)):
        estimate = row[f"p{percentile}"]
        assert (
            _is_close_in_rank(estimate, groups[key], percentile / 100)
            if row.n
            else estimate is None
        )


def test_approximate_outlier_fences(spark, data_dir):
    panel_pdf = brute_force.panel(data_dir).rename(
        columns={"retail_price": "Retail", "wholesale_price": "Wholesale"}
    )
    prices_pdf = panel_pdf.melt(
        "commodity", ["Retail", "Wholesale"], "market", "price"
    ).dropna()
    groups = brute_force.samples_by_group(prices_pdf, ["commodity", "market"], "price")
    actual = {
        row[:2]: row
        for row in cleaning.approx_outlier_fences(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = groups[key]
        fence_offset = 3 * (row.q3 - row.q1)
        assert _is_close_in_rank(row.q1, values, 0.25) and _is_close_in_rank(
            row.q3, values, 0.75
        )
        assert (row.n, row.low_fence, row.high_fence) == (
            len(values),
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.n_outliers == sum(
            (values < row.low_fence) | (values > row.high_fence)
        )


def test_price_pair_sample_is_uniform_and_deterministic(spark, data_dir):
    pairs_df = price_pairs(load_panel(spark, data_dir))
    population = pairs_df.collect()
    sample = description.price_pair_sample(spark, data_dir).collect()
    assert len(sample) == len(set(sample)) == min(20_000, len(population)) and set(
        sample
    ) <= set(population)
    for state in {row.state for row in population}:
        expected_count = len(sample) * np.mean(
            [row.state == state for row in population]
        )
        assert abs(
            sum(row.state == state for row in sample) - expected_count
        ) <= 4 * math.sqrt(expected_count)

    baseline, repartitioned, reseeded = (
        set(seeded_sample(df, 50, PANEL_KEY, seed).collect())
        for df, seed in ((pairs_df, 1), (pairs_df.repartition(9), 1), (pairs_df, 2))
    )
    assert baseline == repartitioned and len(baseline) == min(50, len(population))
    assert baseline != reseeded or not population


def _assert_median_confidence_interval(row, values):
    n = len(values)
    assert (row.n, row.n_boot, row.point_estimate) == (n, 500, np.median(values))
    assert min(values) <= row.ci_low <= row.ci_high <= max(values)
    if n >= 100:
        # The median's rank has a standard deviation of sqrt(n)/2, so the CI bounds lie near quantiles 0.5 +- 0.98/sqrt(n).
        bounds = np.quantile(
            values, 0.5 + np.array([-1.45, -0.6, 0.6, 1.45]) / math.sqrt(n)
        )
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_bootstrap_overall_median(spark, data_dir):
    values, (row,) = (
        brute_force.margins(data_dir).margin_pct,
        inference.bootstrap_median(spark, data_dir).collect(),
    )
    if len(values):
        _assert_median_confidence_interval(row, values)
    else:
        assert tuple(row) == (0, 500, None, None, None)


def test_bootstrap_cell_medians(spark, data_dir):
    cells = brute_force.samples_by_group(
        brute_force.margins(data_dir), list(SERIES_KEY)
    )
    actual = {
        row[:2]: row
        for row in inference.bootstrap_cell_medians(spark, data_dir).collect()
    }
    assert actual.keys() == cells.keys()
    for key, row in actual.items():
        _assert_median_confidence_interval(row, cells[key])


def test_bootstrap_is_independent_of_partitioning_and_plan(spark, awkward_dir, request):
    margins_df = load_margins(spark, awkward_dir)
    expected = records(bootstrap_median(margins_df, ["commodity"]))
    request.getfixturevalue("low_limits")
    assert_same_rows(
        bootstrap_median(margins_df.repartition(5), ["commodity"]),
        expected,
        rel=0,
        absolute=0,
    )


def test_bootstrap_draws_are_seeded_per_group_with_bounded_memory(spark, monkeypatch):
    original_draw = bootstrap._middle_positions
    live_refs = []

    def draw_with_memory_check(*args):
        positions = original_draw(*args)
        live_refs[:] = [
            ref for ref in (*live_refs, weakref.ref(positions)) if ref() is not None
        ]
        if sum(ref().nbytes for ref in live_refs) > 2 << 20:
            raise MemoryError(f"A task holds the draws of {len(live_refs)} groups.")
        return positions

    monkeypatch.setattr(bootstrap, "_middle_positions", draw_with_memory_check)
    groups_df = spark.range(1500, numPartitions=1).withColumn("n", F.col("id") % 40)
    seed_col = F.shiftrightunsigned(F.xxhash64(F.lit(7), "id"), 1)
    draws = groups_df.select(
        "n", seed_col, bootstrap.middle_ranks(F.lit(500), ["id"], seed=7)
    ).collect()
    assert len(draws) == 1500
    for n, seed, ranks in draws:
        assert ranks == original_draw(n, 500, np.random.default_rng(seed)).tolist()


@pytest.mark.parametrize("values", [(1.0, 2.0, 7.0, 20.0), (1.0, 2.0, 7.0, 20.0, 50.0)])
def test_bootstrap_matches_exact_resampling_distribution(spark, values):
    medians = np.median(list(product(values, repeat=len(values))), axis=1)
    df = from_rows(spark, [(value,) for value in values], "margin_pct double")
    for alpha in (0.05, 0.3, 0.7):
        row = bootstrap_median(df, resamples=100_000, alpha=alpha).first()
        assert [row.ci_low, row.ci_high] == list(
            np.quantile(medians, [alpha / 2, 1 - alpha / 2])
        )
