"""Tests for price convergence trends and shock detection."""

import math
import random
from datetime import date

import numpy as np

from staplestat.plans import dynamics, dynamics_sql
from tests import brute_force
from tests.helpers import assert_same_rows, read_table, run_sql, write_tables


def test_dispersion_trend_matches_least_squares_fit(spark, data_dir):
    monthly = run_sql(data_dir, dynamics_sql.DISPERSION_OVER_TIME).to_pandas().dropna()
    expected = []
    for commodity, rows in monthly.groupby("commodity"):
        if len(rows) < 3:
            continue
        x = np.array(
            [12 * int(month[:4]) + int(month[5:]) for month in rows.year_month]
        )
        x = x - x.mean()
        y = (rows.cv_across_states - rows.cv_across_states.mean()).to_numpy()
        slope = x @ y / (x @ x)
        slope_variance = ((y - slope * x) ** 2).sum() / (len(x) - 2) / (x @ x)
        p_value = (
            brute_force.f_tail(slope**2 / slope_variance, 1, len(x) - 2)
            if slope_variance
            else None
        )
        trend = {
            "slope_per_month": slope,
            "p_value": p_value,
            "is_converging": slope < 0 and p_value < 0.05,
        }
        expected.append({"commodity": commodity, "n_months": len(x), **trend})
    assert_same_rows(dynamics.dispersion_trend(spark, data_dir), expected, 1e-7)


def _generate_monthly_prices(
    commodity, level=lambda month: 1.0, spread=lambda month: 1.0, skip=()
):
    """Yield monthly prices for 12 states with inflation, seasonality and noise, scaled by `level` and `spread`."""
    rng = random.Random(commodity)
    for month in set(range(48)) - set(skip):
        base_price = (
            50 * 1.004**month * (1 + 0.1 * math.sin(month * math.pi / 6)) * level(month)
        )
        for state in range(12):
            price = (
                base_price
                * (1 + 0.02 * (state - 5.5) * spread(month))
                * rng.gauss(1, 0.01)
            )
            yield f"State {state}", commodity, date(
                2020 + month // 12, month % 12 + 1, 15
            ), None, price


def test_detects_injected_shocks_without_false_positives(spark, tmp_path):
    def scale_during(months, factor):
        return lambda month: factor if month in months else 1.0

    two_shock_months = [7, 8, 9, 46, 47]
    gap_shock_months = [20, 21, 22]
    panel = [
        *_generate_monthly_prices(
            "Twice",
            scale_during(two_shock_months, 1.6),
            scale_during(two_shock_months, 2.2),
        ),
        *_generate_monthly_prices(
            "With a gap",
            scale_during(gap_shock_months, 1.6),
            scale_during(gap_shock_months, 2.2),
            skip=[21],
        ),
        *_generate_monthly_prices("Calm"),
        *_generate_monthly_prices("Even surcharge", level=scale_during([10, 11], 1.5)),
        *_generate_monthly_prices("Uneven only", spread=scale_during([18, 19], 2.5)),
        *_generate_monthly_prices("Converging", spread=lambda month: 2 - month / 40),
    ]
    input_dir = write_tables(tmp_path, price_panel=panel)
    assert sorted(
        row[:4] for row in dynamics.detect_shock_periods(spark, input_dir).collect()
    ) == [
        ("Twice", date(2020, 8, 1), date(2020, 10, 31), 3),
        ("Twice", date(2023, 11, 1), date(2023, 12, 31), 2),
        ("With a gap", date(2021, 9, 1), date(2021, 11, 30), 3),
    ]
    event_studies = dynamics.detected_shock_event_study(spark, input_dir).collect()
    assert len(event_studies) == 3 and all(
        row.cv_during > 2 * row.cv_before for row in event_studies
    )
    assert "Converging" in [
        row.commodity
        for row in dynamics.dispersion_trend(spark, input_dir)
        .where("is_converging")
        .collect()
    ]


def test_detected_shocks_overlap_held_out_interventions(spark, sample_dir):
    shocks = dynamics.detect_shock_periods(spark, sample_dir).collect()
    commodities = set(brute_force.panel(sample_dir).commodity)
    interventions = (
        read_table(sample_dir, "interventions")
        .to_pandas()
        .dropna(subset=["start_date", "end_date"])
    )
    interventions = interventions[
        interventions.commodity.isin(commodities)
        & (interventions.start_date <= interventions.end_date)
    ]
    overlaps_shock = [
        any(
            shock.commodity == row.commodity
            and shock.start_date <= row.end_date
            and row.start_date <= shock.end_date
            for shock in shocks
        )
        for row in interventions.itertuples()
    ]
    assert np.mean(overlaps_shock) >= 0.9
    assert (
        sum(shock.n_months for shock in shocks)
        < 0.1 * dynamics.dispersion_over_time(spark, sample_dir).count()
    )


def test_shock_periods_do_not_overlap(spark, data_dir):
    shocks = sorted(dynamics.detect_shock_periods(spark, data_dir).collect())
    assert all(
        a.commodity != b.commodity or a.end_date < b.start_date
        for a, b in zip(shocks, shocks[1:])
    )
