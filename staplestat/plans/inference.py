"""Hypothesis tests, power analysis and confidence intervals for comparing margins across states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.jobs.analysis import (
    export_posthoc,
    read_posthoc,
    run_analysis,
    state_difference_tests,
)
from staplestat.jobs.serving import run_evidence
from staplestat.operators import (
    bootstrap,
    normality,
    pairwise,
    power,
    rank_tests,
    variance_tests,
)
from staplestat.operators.ranking import with_false_discovery_control
from staplestat.plans.inputs import apply_by_state_and_commodity, load_margins
from staplestat.sources import tables
from staplestat.sources.scratch import new_folder


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test margins for normality, using the largest sample size the test supports."""
    return normality.normality_of_sample(load_margins(spark, data_dir))


def normality_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test margins for normality per state and commodity."""
    return normality.normality_by_group(
        load_margins(spark, data_dir), tables.SERIES_KEY
    )


def levene_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test margins for equal variance across states and across commodities."""
    return apply_by_state_and_commodity(
        variance_tests.levene_test, load_margins(spark, data_dir)
    )


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each commodity for margin differences between states and report the effect size."""
    return state_difference_tests(load_margins(spark, data_dir))


def kruskal_wallis_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis test per year and commodity to check whether state differences persist over time."""
    margins = load_margins(spark, data_dir).withColumn(
        "year", F.year("date").cast("long")
    )
    return with_false_discovery_control(
        rank_tests.kruskal_wallis(margins, ["year", "commodity"]), ["year"]
    )


def top_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three commodities with the largest statistically significant state effects."""
    results = rank_tests.kruskal_wallis(load_margins(spark, data_dir))
    return rank_tests.top_significant(with_false_discovery_control(results))


def pairwise_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Mann-Whitney tests between states for each commodity."""
    return pairwise.pairwise_mann_whitney(load_margins(spark, data_dir))


def posthoc_top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post hoc state comparisons for the top three commodities to CSV and read them back."""
    margins = load_margins(spark, data_dir)
    path = new_folder(spark, "posthoc")
    export_posthoc(
        margins, with_false_discovery_control(rank_tests.kruskal_wallis(margins)), path
    )
    return read_posthoc(spark, path)


def margin_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the state and commodity pairs with unusual margins relative to other states."""
    return rank_tests.hotspots(load_margins(spark, data_dir))


def achieved_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistical power of each commodity's test at its observed effect size."""
    results = rank_tests.kruskal_wallis(load_margins(spark, data_dir))
    return power.with_achieved_power(
        results.select("commodity", "n", "k_states", "epsilon_squared").dropna()
    )


def min_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detectable state effect at 80% power for each commodity."""
    design_sizes = power.design_sizes(load_margins(spark, data_dir))
    return power.with_min_detectable_effect(design_sizes.filter(power.is_testable()))


def bootstrap_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the overall median margin."""
    return bootstrap.bootstrap_median(load_margins(spark, data_dir))


def bootstrap_cell_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the median margin per state and commodity."""
    return bootstrap.bootstrap_median(
        load_margins(spark, data_dir), tables.SERIES_KEY, small_groups=True
    )


def job_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job with a new output directory and return the key metrics from its results document."""
    return run_analysis(
        spark, tables.location(data_dir, "price_panel"), new_folder(spark, "analysis")
    )


def job_dashboard_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job with a new output directory and build the dashboard evidence from its results document."""
    output_dir = new_folder(spark, "evidence")
    run_analysis(spark, tables.location(data_dir, "price_panel"), output_dir)
    return run_evidence(spark, output_dir)
