"""Queries for the margin model with state, commodity and month fixed effects."""

from pyspark.sql import DataFrame, SparkSession

from staplestat.jobs.analysis import publish_state_effects, read_state_effects
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.serving import run_brief_table
from staplestat.operators import diagnostics, effects, regression
from staplestat.operators.gaps import adjusted_gaps
from staplestat.operators.model_bootstrap import bootstrap_effects
from staplestat.plans.inputs import load_margins, load_panel
from staplestat.session import run_concurrently
from staplestat.sources import tables
from staplestat.sources.scratch import new_folder


def _fit_model(spark: SparkSession, data_dir: str) -> regression.FixedEffectsFit:
    return effects.fit_margin_model(load_panel(spark, data_dir))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.with_month(load_margins(spark, data_dir))


def fixed_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, write all its coefficients to a new directory, and return its diagnostics."""
    fit = _fit_model(spark, data_dir)
    path = OutputLayout(new_folder(spark, "model")).coefficients
    summary_df, _ = run_concurrently(
        spark,
        lambda: diagnostics.fit_summary(fit),
        lambda: tables.overwrite(effects.coefficient_table(fit), path),
    )
    return summary_df


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model coefficients by factor and level, with confidence intervals and p-values."""
    return effects.coefficient_table(_fit_model(spark, data_dir))


def state_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's margin relative to the reference state, adjusted for commodity and month."""
    return effects.factor_effects(_fit_model(spark, data_dir))


def adjusted_state_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the adjusted margin gap for each state pair, correcting for multiple comparisons, and flag the largest."""
    return adjusted_gaps(_fit_model(spark, data_dir))


def state_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each state effect to measure collinearity."""
    return diagnostics.variance_inflation(_fit_model(spark, data_dir))


def factor_f_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial F-test for each of state, commodity and month, controlling for the other two."""
    return diagnostics.factor_f_tests(_fit_model(spark, data_dir))


def state_effects_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one month-adjusted model per commodity to show which commodities drive each state's premium."""
    return regression.effects_per_group(_load_observations(spark, data_dir))


def state_effects_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the adjusted state effects are robust to excluding outlier prices."""
    return effects.effects_without_outliers(load_panel(spark, data_dir))


def margin_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed margin with its fitted value, flagging large residuals."""
    scored_df = regression.with_fitted(
        _load_observations(spark, data_dir), _fit_model(spark, data_dir)
    )
    return scored_df.select(*tables.PANEL_KEY, "margin_pct", "fitted", "is_unusual")


def bootstrap_state_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the state effects from 500 refits on resampled rows."""
    return bootstrap_effects(
        _load_observations(spark, data_dir), _fit_model(spark, data_dir)
    )


def ranked_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state effects to a results document and rank them for the dashboard, with sign and error bars."""
    results_path = OutputLayout(new_folder(spark, "effects")).results
    publish_state_effects(load_panel(spark, data_dir), results_path)
    ranked_df = effects.with_effect_rank(
        effects.with_error_bars(read_state_effects(spark, results_path))
    )
    return ranked_df.select(
        "state", "position", "coef_vs_reference", "err_low", "err_high", "is_positive"
    )


def job_brief_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state effects and return the five lowest and five highest as the brief's lead table."""
    output_dir = new_folder(spark, "brief")
    publish_state_effects(load_panel(spark, data_dir), OutputLayout(output_dir).results)
    return run_brief_table(spark, output_dir)
