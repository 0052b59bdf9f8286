"""Wholesale price dynamics: volatility, convergence across states, and shocks."""

from pyspark.sql import DataFrame, SparkSession

from staplestat.operators import borders, dispersion, series, variance_tests
from staplestat.operators.pass_through import pass_through
from staplestat.plans.inputs import load_panel
from staplestat.sources import tables
from staplestat.sources.scratch import materialize


def _compute_monthly_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispersion.monthly_dispersion(load_panel(spark, data_dir))


def constant_border_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the margin panel with split or merged states averaged into regions with constant borders."""
    return borders.constant_border_panel(
        load_panel(spark, data_dir), tables.load(spark, data_dir, "state_register")
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change between consecutive wholesale prices per state and commodity."""
    return series.price_changes(load_panel(spark, data_dir))


def price_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pass-through of wholesale price increases and decreases to retail, per state and commodity."""
    return pass_through(load_panel(spark, data_dir))


def cohort_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volatility of commodities subject to government intervention with that of all others."""
    return variance_tests.cohort_volatility(load_panel(spark, data_dir))


def intervention_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commodity's volatility during and outside government intervention periods."""
    interventions = tables.load(spark, data_dir, "interventions")
    return variance_tests.intervention_volatility(
        load_panel(spark, data_dir), interventions
    )


def dispersion_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wholesale price dispersion across states, per commodity and month."""
    return dispersion.dispersion_series(_compute_monthly_dispersion(spark, data_dir))


def dispersion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each commodity's wholesale prices converge across states over time."""
    return dispersion.dispersion_trend(_compute_monthly_dispersion(spark, data_dir))


def shock_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dispersion before, during and after each recorded government intervention."""
    events = tables.load(spark, data_dir, "interventions").drop("kind")
    return dispersion.event_study(
        _compute_monthly_dispersion(spark, data_dir), events
    ).drop("start_date", "end_date")


def detect_shock_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect supply shocks from the price data, whether or not an intervention followed."""
    return dispersion.detect_shocks(_compute_monthly_dispersion(spark, data_dir))


def detected_shock_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dispersion before, during and after each detected shock to check whether state prices reconverge."""
    monthly_dispersion = materialize(_compute_monthly_dispersion(spark, data_dir))
    shocks = dispersion.detect_shocks(monthly_dispersion).select(
        "commodity", "start_date", "end_date"
    )
    return dispersion.event_study(monthly_dispersion, shocks)
