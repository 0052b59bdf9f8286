"""Full statistical analysis of a wide panel, written as one results document and post-hoc tables.

The primary hypothesis is that margins differ between states. The assumption checks justify using a rank
test, the model adjusts for commodity and month, and the remaining sections are exploratory or check the
robustness of the overall median.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.functions.text import escape_non_ascii, slug
from staplestat.jobs.layout import OutputLayout
from staplestat.operators import diagnostics, dispersion, effects, power, summaries
from staplestat.operators.normality import normality_of_sample
from staplestat.operators.pairwise import pairwise_mann_whitney
from staplestat.operators.panel import margins
from staplestat.operators.rank_tests import kruskal_wallis, top_significant
from staplestat.operators.ranking import with_false_discovery_control, with_row_number
from staplestat.operators.shared_medians import SharedMedians
from staplestat.operators.variance_tests import (
    INTERVENED_COMMODITIES,
    cohort_volatility,
    levene_test,
)
from staplestat.session import run_concurrently
from staplestat.sources import files, tables
from staplestat.sources.csv_files import read_csv, write_csv
from staplestat.sources.documents import (
    read_document,
    read_records,
    record,
    write_document,
)
from staplestat.sources.run_log import logged_run
from staplestat.sources.scratch import materialize

POSTHOC_SCHEMA = (
    "commodity string, top_rank bigint, slug string, state_a string, state_b string, median_diff double, "
    "u_statistic double, p_value double, p_value_bh double, significant_bh boolean"
)
COEFFICIENTS_SCHEMA = "factor string, level string, coefficient double, std_error double, ci_low double, ci_high double, p_value double"

# Schemas for the sections of the results document that downstream jobs read.
_STATE_EFFECTS_SCHEMA = "state string, coef_vs_reference double, ci_low double, ci_high double, p_value double"
_STATE_SUMMARY_SCHEMA = "state string, n bigint, mean_margin double, median_margin double, std_margin double"
_KEY_METRICS_SCHEMA = """
    eda struct<n_margins: bigint, median_margin: double>,
    primary_hypothesis struct<n_significant: bigint, top_commodities: array<string>>,
    confounder_model struct<r_squared: double>,
    secondary_hypotheses struct<volatility: struct<variance_ratio: double>>,
    robustness struct<outlier_sensitivity: struct<median_without_outliers: double>>
"""


def run_analysis(
    spark: SparkSession,
    panel_path: str,
    output: str,
    intervened: Sequence[str] = INTERVENED_COMMODITIES,
    long_path: str | None = None,
) -> DataFrame:
    """Analyse the panel, write the results under `output`, and return the key metrics (see `read_key_metrics`).

    The exploratory sections cover the `intervened` commodities. If `long_path` points to the panel's long-format
    source table, the outlier check reuses its flags instead of recomputing the outlier bounds.
    """
    layout = OutputLayout(output)
    panel = tables.read(spark, panel_path, tables.PRICE_PANEL)
    long_df = tables.read(spark, long_path, tables.LONG_PRICES) if long_path else None
    outputs = {
        layout.results: _KEY_METRICS_SCHEMA,
        layout.posthoc: POSTHOC_SCHEMA,
        layout.coefficients: COEFFICIENTS_SCHEMA,
    }
    inputs = {
        str(path): schema
        for path, schema in (
            (long_path, tables.LONG_PRICES),
            (panel_path, tables.PRICE_PANEL),
        )
        if path
    }
    with logged_run(spark, layout.run_log, "analysis", inputs, outputs):
        write_document(
            spark,
            layout.results,
            _build_result_sections(panel, long_df, layout, intervened),
        )
    return read_key_metrics(spark, layout.results)


def state_difference_tests(panel_margins: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test per commodity, apply FDR correction across them, and sort by descending effect size."""
    test_results = with_false_discovery_control(kruskal_wallis(panel_margins))
    sort_keys = [F.desc_nulls_last("epsilon_squared"), "commodity"]
    return with_row_number(test_results, sort_keys, "effect_rank").orderBy(
        "effect_rank"
    )


def export_posthoc(
    panel_margins: DataFrame, test_results: DataFrame, path: str
) -> list[str]:
    """Write one CSV of pairwise state comparisons per `top_significant` commodity and return the commodity names.

    Output is partitioned as `top_rank=N/slug=NAME`, so names with the same slug do not collide, and is sorted by
    descending absolute median difference. A JVM without a UTF-8 locale cannot create non-ASCII paths, so in that
    case only, non-ASCII characters in the slug are percent-encoded.
    """
    top_commodities = [
        row.commodity
        for row in top_significant(test_results).orderBy("top_rank").collect()
    ]
    pairs = pairwise_mann_whitney(
        panel_margins.filter(F.col("commodity").isin(*top_commodities))
    )
    partition_cols = {
        "top_rank": F.array_position(
            F.lit(top_commodities).cast("array<string>"), F.col("commodity")
        ),
        "slug": (
            slug("commodity")
            if files.allows_any_name(test_results.sparkSession)
            else escape_non_ascii(slug("commodity"))
        ),
    }
    sort_keys = [*partition_cols, F.abs("median_diff").desc(), "state_a", "state_b"]
    write_csv(
        pairs.withColumns(partition_cols)
        .repartition("top_rank")
        .sortWithinPartitions(*sort_keys),
        path,
        list(partition_cols),
    )
    return top_commodities


def read_posthoc(spark: SparkSession, path: str) -> DataFrame:
    """Read all post-hoc CSV exports into one DataFrame."""
    return (
        read_csv(spark, path, POSTHOC_SCHEMA)
        .fillna("")
        .withColumn("slug", slug("commodity"))
    )


def read_key_metrics(spark: SparkSession, results_path: str) -> DataFrame:
    """Read the key metrics for the brief from a results document, as a single row."""
    return read_document(spark, results_path, _KEY_METRICS_SCHEMA).select(
        "eda.*",
        "primary_hypothesis.*",
        "confounder_model.*",
        "secondary_hypotheses.volatility.*",
        "robustness.outlier_sensitivity.*",
    )


def publish_state_effects(panel: DataFrame, results_path: str) -> None:
    """Write a results document containing only the state effects, for a quick refresh of their charts."""
    fit = effects.fit_margin_model(panel)
    model = {
        "n_obs": fit.n_obs,
        "r_squared": fit.r_squared,
        "state_effects": effects.factor_effects(fit),
    }
    write_document(panel.sparkSession, results_path, {"confounder_model": model})


def read_state_effects(spark: SparkSession, results_path: str) -> DataFrame:
    """Read the adjusted state effects from a results document."""
    return read_records(
        spark, results_path, "confounder_model.state_effects", _STATE_EFFECTS_SCHEMA
    )


def read_state_summary(spark: SparkSession, results_path: str) -> DataFrame:
    """Read the per-state margin summary from a results document."""
    return read_records(spark, results_path, "eda.state_summary", _STATE_SUMMARY_SCHEMA)


def _build_result_sections(
    panel: DataFrame,
    long_df: DataFrame | None,
    layout: OutputLayout,
    intervened: Sequence[str],
) -> dict:
    """Build the results document, computing independent sections concurrently."""
    median_stats, moments, normality, primary, model, secondary = run_concurrently(
        panel.sparkSession,
        lambda: _compute_median_based_stats(panel, long_df),
        lambda: record(summaries.overall_moments(panel)),
        lambda: record(normality_of_sample(margins(panel)).drop("sample_values")),
        lambda: _run_primary_hypothesis(margins(panel), layout.posthoc),
        lambda: _fit_confounder_model(panel, layout.coefficients),
        lambda: _run_secondary_hypotheses(panel, intervened),
    )
    descriptive_stats, levene, robustness = median_stats
    return {
        "eda": {**moments["summary"], **descriptive_stats},
        "assumption_checks": {
            "normality": {**normality, **moments["shape"]},
            "equal_variance_across_states": levene,
        },
        "primary_hypothesis": primary,
        "confounder_model": model,
        "secondary_hypotheses": secondary,
        "robustness": robustness,
    }


def _compute_median_based_stats(
    panel: DataFrame, long_df: DataFrame | None
) -> tuple[dict, dict, dict]:
    """Return the margin summaries, Levene's test and robustness checks, computing each median only once."""
    medians = SharedMedians(panel, long_df)
    state_summary = medians.summary("state")
    state_medians = state_summary.select(
        "state", F.col("median_margin").alias("median")
    )
    commodity_summary, levene, median_ci, sensitivity = run_concurrently(
        panel.sparkSession,
        lambda: medians.summary("commodity"),
        lambda: record(levene_test(margins(panel), medians=state_medians)),
        lambda: record(medians.interval()),
        lambda: record(medians.outlier_sensitivity()),
    )
    group_summaries = {
        "state_summary": state_summary,
        "commodity_summary": commodity_summary,
    }
    robustness = {"bootstrap_median": median_ci, "outlier_sensitivity": sensitivity}
    return (
        {"median_margin": median_ci["point_estimate"], **group_summaries},
        levene,
        robustness,
    )


def _run_primary_hypothesis(panel_margins: DataFrame, posthoc_path: str) -> dict:
    test_results = power.with_achieved_power(state_difference_tests(panel_margins))
    test_results = materialize(power.with_min_detectable_effect(test_results))
    return {
        "method": "Kruskal-Wallis test across states for each commodity, Benjamini-Hochberg adjusted",
        "n_significant": test_results.filter("significant_bh").count(),
        "top_commodities": export_posthoc(panel_margins, test_results, posthoc_path),
        "results": test_results.orderBy("effect_rank"),
    }


def _fit_confounder_model(panel: DataFrame, coefficients_path: str) -> dict:
    fit = effects.fit_margin_model(panel)
    tables.overwrite(effects.coefficient_table(fit), coefficients_path)
    vif_aggs = (
        F.min("vif").alias("min"),
        F.max("vif").alias("max"),
        F.avg("vif").alias("mean"),
    )
    return {
        "method": "Least squares of the margin on state, commodity and month indicators",
        **record(diagnostics.fit_summary(fit)),
        "state_vif_summary": record(diagnostics.variance_inflation(fit).agg(*vif_aggs)),
        "state_effects": effects.factor_effects(fit),
    }


def _run_secondary_hypotheses(panel: DataFrame, intervened: Sequence[str]) -> dict:
    monthly = materialize(
        dispersion.monthly_dispersion(
            panel.filter(F.col("commodity").isin(*intervened))
        )
    )
    return {
        "intervened_commodities": list(intervened),
        "volatility": record(cohort_volatility(panel, intervened)),
        "monthly_dispersion": dispersion.dispersion_series(monthly).orderBy(
            "commodity", "year_month"
        ),
    }
