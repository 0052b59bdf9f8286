"""Descriptive statistics for the panel's margins and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.operators import outliers, summaries
from staplestat.operators.panel import price_pairs
from staplestat.operators.quantiles import approximate_quantiles
from staplestat.operators.ranking import with_midranks
from staplestat.operators.sampling import seeded_sample
from staplestat.plans.inputs import (
    apply_by_state_and_commodity,
    load_margins,
    load_panel,
)
from staplestat.sources.tables import PANEL_KEY

SCATTER_POINTS = 20_000


def _union_groups_with_total(
    per_group: DataFrame, overall: DataFrame, group: str
) -> DataFrame:
    """Union the per-group rows with the overall row, which uses an empty string as its group name."""
    total = overall.withColumns({"scope": F.lit("all"), group: F.lit("")})
    return per_group.select(F.lit(group).alias("scope"), "*").unionByName(total)


def summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and rank retail margins by state, pooled over commodities and dates."""
    return summaries.margin_summary(load_margins(spark, data_dir), "state")


def summary_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and rank retail margins by commodity, pooled over states and dates."""
    return summaries.margin_summary(load_margins(spark, data_dir), "commodity")


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the whole panel."""
    return summaries.overall_summary(load_panel(spark, data_dir))


def price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between retail and wholesale prices per state and commodity."""
    return summaries.price_correlation(load_panel(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for margins by state and by commodity."""
    return apply_by_state_and_commodity(
        summaries.box_stats, load_margins(spark, data_dir)
    )


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of margins, per commodity and overall."""
    margins = load_margins(spark, data_dir)
    per_commodity, overall = (
        summaries.shape_moments(margins, by) for by in (["commodity"], [])
    )
    return _union_groups_with_total(per_commodity, overall, "commodity")


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate margin quantiles, per state and overall."""
    margins = load_margins(spark, data_dir)
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    per_state, overall = (
        approximate_quantiles(margins, by, "margin_pct", quantiles)
        for by in (["state"], [])
    )
    return _union_groups_with_total(per_state, overall, "state")


def midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact midrank of each margin within its commodity and across the whole panel."""
    margins = load_margins(spark, data_dir).select(*PANEL_KEY, "margin_pct")
    overall_ranks = with_midranks(margins, [], "margin_pct").withColumnRenamed(
        "midrank", "overall_midrank"
    )
    ranked = with_midranks(
        overall_ranks.drop("tie_size", "group_size"), ["commodity"], "margin_pct"
    )
    return ranked.select(*margins.columns, "tie_size", "midrank", "overall_midrank")


def cell_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median margin per state and commodity."""
    return summaries.cell_medians(load_margins(spark, data_dir))


def weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by the count-weighted mean of their per-commodity medians, matching the dashboard."""
    return summaries.weighted_ranking(cell_medians(spark, data_dir))


def state_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by median margin within each year and report the year-over-year rank change."""
    return summaries.state_rank_by_year(load_margins(spark, data_dir))


def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all margins with 60 equal-width bins, including empty bins."""
    return summaries.histogram(load_margins(spark, data_dir), keep_empty=True)


def price_pair_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of up to `SCATTER_POINTS` price pairs for a scatter plot."""
    return seeded_sample(
        price_pairs(load_panel(spark, data_dir)), SCATTER_POINTS, PANEL_KEY
    )


def outlier_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in the overall median margin when outlier prices are dropped."""
    return outliers.outlier_sensitivity(load_panel(spark, data_dir))
